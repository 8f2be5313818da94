"""JSON parsing with Spark's variant type. The functions take and return SQL expression strings.

Spark's parsers stop after the first value and ignore the rest, so they would accept the first line
of a file as the whole file. To detect trailing content, the input is parsed as the first element
of a two-element array whose second element is a sentinel.
"""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from spokework.functions.conversions import cast_json_text
from spokework.functions.quoting import backticked
from spokework.plans.session import setting

VARIANT_LIMIT_ERROR = "well-formed JSON, but a value is more than a variant can hold"

_END_SENTINEL = "end of the JSON text"

# Accept only standard JSON, and lift the string and number length limits.
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxStringLen', '2147483647', 'maxNumLen', '2147483647')"
)


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow duplicate keys in variants for actions run in this context, keeping the last value."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def unwrap_json_string(text: str) -> str:
    """Return a single JSON value as text, unquoted if it is a string; null for other input."""
    return f"get({_parse_with_sentinel(text, 'string')}, 0)"


def is_valid_json(text: str) -> str:
    """Return whether ``text`` is exactly one JSON value, regardless of size or duplicate keys."""
    return f"({_parse_with_sentinel(text, 'string')} IS NOT NULL)"


def parse_json_strict(text: str) -> str:
    """Parse exactly one JSON value as a variant; null if invalid or beyond the variant limits."""
    return f"get({_parse_with_sentinel(text, 'variant')}, 0)"


def parse_json_array(text: str) -> str:
    """Parse exactly one JSON array as an array of variants; null for other input.

    Spark's variant size limit then applies to each element rather than to the whole array.
    """
    parsed = _parse_with_sentinel(
        text, "array<variant>", f'["{_END_SENTINEL}"]', "get(get(parts, 1), 0)"
    )
    return rf"if({text} RLIKE r'^\s*\[', get({parsed}, 0), NULL)"


def parse_object(text: str, keys: Iterable[str]) -> str:
    """Parse exactly one JSON object as a variant that includes at least ``keys``.

    Does not depend on session configuration. If the object is too large for a variant or has
    duplicate keys, falls back to extracting only the last value of each of ``keys``.
    """
    wrapped = elements(
        f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    )
    schema_ddl = ", ".join(f"{backticked(key)} string" for key in keys)
    fallback = f"if({is_valid_json(text)}, to_variant_object({parse_fields(text, schema_ddl)}), NULL)"
    return f"coalesce(get({_check_sentinel(wrapped)}, 0), {fallback})"


def parse_fields(text: str, schema_ddl: str) -> str:
    """Parse selected fields of a JSON object as a struct. Other keys and their values are skipped."""
    return f"from_json({text}, '{schema_ddl}', {_JSON_OPTIONS})"


def elements(value: str, path: str = "$") -> str:
    """Extract the array at ``path`` as an array of variants; null if there is no array."""
    return f"try_variant_get({value}, '{path}', 'array<variant>')"


def extract_field(value: str, path: str, sql_type: str = "string") -> str:
    """Extract the value at a case-sensitive dotted path; null if missing, null or not castable."""
    return cast_json_text(f"try_variant_get({value}, '$.{path}', 'string')", sql_type)


def _parse_with_sentinel(
    text: str,
    element_type: str,
    sentinel_json: str = f'"{_END_SENTINEL}"',
    sentinel_expr: str = "get(parts, 1)",
) -> str:
    wrapped = f"concat('[', {text}, ',{sentinel_json}]')"
    return _check_sentinel(
        f"from_json({wrapped}, 'array<{element_type}>', {_JSON_OPTIONS})", sentinel_expr
    )


def _check_sentinel(parsed: str, sentinel_expr: str = "get(parts, 1)") -> str:
    is_fully_parsed = f"size(parts) = 2 AND string({sentinel_expr}) = '{_END_SENTINEL}'"
    return f"transform(array({parsed}), parts -> if({is_fully_parsed}, parts, NULL))[0]"
