"""Strict casts from text to typed values that return null for invalid input.

Spark's built-in casts are too lenient for ingestion: they parse ``2019`` as a timestamp and ``1f``
as a number, and they ignore time zone suffixes. These functions take and return SQL expression
strings, so they work in persistent views as well as DataFrames.
"""

# Accepted formats for numbers, dates and timestamps.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"\d{4}-\d{1,2}-\d{1,2}"
ISO_TIMESTAMP_PATTERN = DATE_PATTERN + r"[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d+)?"
PARTIAL_ISO_TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?"
)
US_TIMESTAMP_PATTERN = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{1,2}(?::\d{1,2})?)"


def cast_exact_text(text: str, sql_type: str) -> str:
    """Cast a number or date, rejecting any surrounding characters, including whitespace."""
    if sql_type == "string":
        return text
    pattern = {
        "int": INTEGER_PATTERN,
        "bigint": INTEGER_PATTERN,
        "double": DECIMAL_PATTERN,
        "date": DATE_PATTERN,
    }[sql_type]
    return _cast_if_matches(text, pattern, sql_type)


def cast_padded_text(text: str, sql_type: str) -> str:
    """Cast a value that may be padded. Timestamps must be ISO or month/day/year, with no zone."""
    match sql_type:
        case "string":
            return text
        case "int" | "bigint":
            return f"try_cast({text} AS {sql_type})"
        case "double":
            number = _cast_if_matches(text, _allow_padding(DECIMAL_PATTERN), sql_type)
            return f"nullif(nullif({number}, double('inf')), double('-inf'))"
        case "date":
            return _cast_if_matches(text, _allow_padding(DATE_PATTERN), sql_type)
        case "timestamp_ntz":
            iso_text = (
                f"regexp_replace({text}, r'{US_TIMESTAMP_PATTERN}', '$3-$1-$2 $4')"
            )
            return (
                f"try_cast(CASE WHEN {matches_pattern(text, _allow_padding(ISO_TIMESTAMP_PATTERN))} THEN {text} "
                f"WHEN {matches_pattern(text, _allow_padding(US_TIMESTAMP_PATTERN))} THEN {iso_text} END AS {sql_type})"
            )
    raise ValueError(f"no conversion from text to {sql_type}")


def cast_json_text(text: str, sql_type: str) -> str:
    """Cast the text of a JSON scalar. ``3.0`` is a valid integer, and timestamps must be ISO."""
    match sql_type:
        case "int" | "bigint":
            return cast_padded_text(
                rf"regexp_replace({text}, r'\.0*\s*\z', '')", sql_type
            )
        case "timestamp_ntz":
            return _cast_if_matches(
                text, _allow_padding(PARTIAL_ISO_TIMESTAMP_PATTERN), sql_type
            )
    return cast_padded_text(text, sql_type)


def matches_pattern(text: str, pattern: str) -> str:
    """Return a SQL predicate testing whether ``text`` fully matches a pattern from this module."""
    return rf"{text} RLIKE r'^{pattern}\z'"


def _allow_padding(pattern: str) -> str:
    return rf"\s*{pattern}\s*"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN {matches_pattern(text, pattern)} THEN try_cast({text} AS {sql_type}) END"
