"""Body text extraction from DOCX files. Only unzipping and XML traversal run in Python."""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokework.plans.batches import iter_row_batches

# XML cannot contain a form feed, so one in the output always marks a page break.
PAGE_BREAK = "\f"

# Markdown prefixes for the paragraph styles that have a Markdown equivalent.
_STYLE_MARKS = {
    "Heading1": "# ",
    "Heading2": "## ",
    "Heading3": "### ",
    "ListBullet": "- ",
}

_BLOCKS = ("p", "tbl")

# Errors raised by a corrupt or encrypted archive, or by malformed XML. MemoryError is excluded
# because it does not indicate a corrupt file.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def parse_docx_body(content: Column) -> Column:
    """Parse a document into ``struct<plain, markdown, reason>``; ``reason`` is any parse error.

    A small archive can expand to any amount of text, so the UDF batches results by output size.
    """

    @F.pandas_udf("plain string, markdown string, reason string")
    def read_docx(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bodies = (_read(content) for batch in batches for content in batch)
        for output_batch in iter_row_batches(
            bodies, lambda body: sum(map(sys.getsizeof, body))
        ):
            yield pd.DataFrame(output_batch, columns=["plain", "markdown", "reason"])

    return read_docx(content)


def _read(content: bytes) -> tuple[str | None, str | None, str | None]:
    plain, markdown = [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for element in _iter_completed_elements(archive.open("word/document.xml")):
                plain.append(_extract_text(element))
                markdown.append(
                    _block(element)
                    if _get_local_name(element) in _BLOCKS
                    else plain[-1]
                )
    except _DAMAGE as error:
        return None, None, f"{type(error).__name__}: {error}"
    return "".join(plain), "\n\n".join(filter(None, markdown)), None


def _iter_completed_elements(xml_stream: IO[bytes]) -> Iterator[Element]:
    """Yield each outermost paragraph or table, and each element outside them, at its end tag.

    Yielded elements are then removed from the tree, so only one block is in memory at a time,
    regardless of document length.
    """
    ancestors, block_depth = [Element("")], 0
    for event, element in ElementTree.iterparse(xml_stream, ("start", "end")):
        if event == "start":
            ancestors.append(element)
            block_depth += _get_local_name(element) in _BLOCKS
            continue
        ancestors.pop()
        block_depth -= _get_local_name(element) in _BLOCKS
        if _get_local_name(element) == "tabs":
            # Its children define tab stops and must not be read as tab characters.
            element.clear()
        if not block_depth:
            yield element
            del ancestors[-1][:1]


def _block(element: Element) -> str:
    if _get_local_name(element) == "tbl":
        return "\n".join(map(_format_table_row, _find_outermost(element, "tr")))
    style = element.find("{*}pPr/{*}pStyle")
    prefix = "" if style is None else _STYLE_MARKS.get(_get_attribute(style, "val"), "")
    parts = _extract_text(element).split(PAGE_BREAK)
    return PAGE_BREAK.join(prefix + part if part.strip() else "" for part in parts)


def _format_table_row(row: Element) -> str:
    cells = (
        " ".join(map(_extract_text, _find_outermost(cell, "p")))
        for cell in _find_outermost(row, "tc")
    )
    line = " | ".join(cell.replace("\n", " ").replace("|", r"\|") for cell in cells)
    return PAGE_BREAK.join(f"| {part} |" for part in line.split(PAGE_BREAK))


def _extract_text(element: Element) -> str:
    return "".join(map(_extract_direct_text, element.iter()))


def _extract_direct_text(element: Element) -> str:
    match _get_local_name(element):
        case "t":
            return element.text or ""
        case "tab":
            return "\t"
        case "br" | "cr":
            return PAGE_BREAK if _get_attribute(element, "type") == "page" else "\n"
    return ""


def _find_outermost(parent: Element, *local_names: str) -> Iterator[Element]:
    """Yield the outermost descendants matching any of ``local_names``, in document order."""
    stack = list(reversed(parent))
    while stack:
        if _get_local_name(element := stack.pop()) in local_names:
            yield element
        else:
            stack += reversed(element)


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _get_attribute(element: Element, name: str) -> str | None:
    return element.get(element.tag.removesuffix(_get_local_name(element)) + name)
