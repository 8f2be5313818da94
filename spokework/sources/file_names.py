"""Encoding of file paths for storage, and detection of paths that Spark cannot read.

Spark's file sources skip names that start with ``_`` or ``.``, fail on colons, and decompress any
file with a codec suffix. This library therefore percent-encodes such characters and stores each
file in a bucket subfolder, ``~000`` to ``~fff``, chosen by a hash of its path. The subfolders also
allow file listing to run in parallel. Paths outside them are treated literally.
"""

import re
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_DIR_PATTERN = "~[0-9a-f]{3}"

_HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|\z)|:"
_SPECIAL_CHARS_PATTERN = re.compile(
    r"[%:\\*?\[\]{}\x00-\x1f]"
    r"|(?:\A|(?<=/))[_./]|/\Z"
    r"|\.(?=(?:deflate|bz2|lz4|snappy|zstd?|gzip|_COPYING_)(?:/|\Z))"
)

# File names are limited to 255 bytes. Longer names continue in a subfolder, after this marker.
_LONG_NAME_PATTERN = re.compile(r"(?:%[0-9A-F]{2}|[^/%]){60}(?=[^/]{4})")
_CONTINUATION_MARKER = "%/-"


def stored_path(file_path: str, num_buckets: int) -> str:
    """Return the encoded storage path of any file, in one of ``num_buckets`` (at most 4,096)."""
    escaped = _SPECIAL_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", file_path
    )
    segments = [
        (
            _LONG_NAME_PATTERN.sub(rf"\g<0>{_CONTINUATION_MARKER}", segment)
            if len(segment.encode()) > 240
            else segment
        )
        for segment in escaped.split("/")
    ]
    return f"~{zlib.crc32(file_path.encode()) % num_buckets:03x}/{'/'.join(segments) or _CONTINUATION_MARKER}"


def decode_stored_path(path: Column, *, in_uri: bool = False) -> Column:
    """Invert ``stored_path``. A path outside the bucket subfolders is treated literally.

    Set ``in_uri`` if ``path`` has an extra layer of percent-encoding. Scans evaluate this for every
    line, so paths without escapes skip decoding.
    """
    uri_decoded = _percent_decode(path) if in_uri else path
    escaped = F.replace(
        F.regexp_replace(uri_decoded, f"^{BUCKET_DIR_PATTERN}/", ""),
        F.lit(_CONTINUATION_MARKER),
    )
    return (
        F.when(
            ~path.contains("%"), F.regexp_replace(path, f"^{BUCKET_DIR_PATTERN}/", "")
        )
        .when(path.rlike(f"^{BUCKET_DIR_PATTERN}/"), _percent_decode(escaped))
        .otherwise(uri_decoded)
    )


def is_hidden(path: Column) -> Column:
    """Return whether Spark's file sources may skip or fail on a folder-relative path."""
    return path.rlike(_HIDDEN_PATH_PATTERN)


def _percent_decode(text: Column) -> Column:
    """Percent-decode ``text``, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
