"""CSV parsing built on Spark's string functions.

Spark's CSV reader is unsuitable for these loads: it supports no escape character outside quotes,
silently repairs malformed quoting, does not report a record's field count, and applies one header
to all files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.arrays import let
from spokework.functions.conversions import cast_padded_text
from spokework.plans.reuse import with_column_no_pushdown


@dataclass(frozen=True)
class CsvFormat:
    """A reusable CSV dialect definition.

    A field may be enclosed in ``quote``, within which a doubled quote is a literal quote. Outside
    quotes, ``escape`` makes the next character literal. Fields in ``null_texts`` are read as null.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str | None = None
    null_texts: tuple[str, ...] = ("",)

    def __post_init__(self) -> None:
        special_chars = [
            self.delimiter,
            self.quote,
            *([] if self.escape is None else [self.escape]),
        ]
        if any(len(char) != 1 for char in special_chars) or len(
            set(special_chars)
        ) != len(special_chars):
            raise ValueError(
                "delimiter, quote and escape must be different single characters"
            )

    def values(self, record: Column, *, strict: bool = False) -> Column:
        """Split a record into field values, stopping at the first field with malformed quoting.

        With ``strict``, return null for a record that contains such a field.
        """

        def unquote_fields(fields: Column) -> Column:
            field_values = F.transform(fields, lambda field: self._unquote(field))
            if not strict:
                return field_values
            parsed_length = F.octet_length(F.array_join(fields, self.delimiter))
            return F.when(parsed_length == F.octet_length(record), field_values)

        delimiter = _escape_regex_char(self.delimiter)
        pattern = F.lit(rf"(?s)\G({self._field_pattern()}){delimiter}")
        fields = F.regexp_extract_all(
            F.concat(record, F.lit(self.delimiter)), pattern, 1
        )
        needs_unquoting = record.contains(self.quote) | record.contains(
            self.escape or self.quote
        )
        field_values = F.when(needs_unquoting, let(fields, unquote_fields)).otherwise(
            F.split(record, delimiter)
        )
        return F.transform(
            field_values, lambda value: F.when(~value.isin(*self.null_texts), value)
        )

    def records(self, content: Column) -> Column:
        """Split a file's content into non-empty records, allowing newlines in quoted fields."""
        field_regex = f"(?:{self._field_pattern(stop_at=r'\n')})"
        pattern = rf"(?s)(?=[^\n])((?:{field_regex}{_escape_regex_char(self.delimiter)})*+{field_regex}?+[^\n]*+)"
        return F.regexp_extract_all(content, F.lit(pattern), 1)

    def _unquote(self, field: Column) -> Column:
        quote = F.lit(self.quote)
        inner = field.substr(F.lit(2), F.length(field) - 2)
        text = F.when(
            field.startswith(quote), F.replace(inner, F.lit(2 * self.quote), quote)
        )
        if self.escape is not None:
            unescaped = F.regexp_replace(
                field, f"(?s){_escape_regex_char(self.escape)}(.)", "$1"
            )
            text = text.when(field.contains(self.escape), unescaped)
        return text.otherwise(field)

    def _field_pattern(self, stop_at: str = "") -> str:
        # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
        quote = _escape_regex_char(self.quote)
        escape = _escape_regex_char(self.escape or "")
        quoted = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"
        literal_chars = f"[^{_escape_regex_char(self.delimiter)}{escape}{stop_at}]*+"
        unquoted = (
            f"{literal_chars}(?:{escape}.{literal_chars})*+"
            if escape
            else literal_chars
        )
        return f"{quoted}|(?!{quote}){unquoted}"


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], csv_format: CsvFormat
) -> DataFrame:
    """Parse each ``line`` by position into typed ``columns``, plus ``field_count`` and ``reason``.

    Missing fields are null and extra fields are dropped. ``reason`` explains why a record is
    invalid: malformed quoting, or the first value that cannot be cast to its column's type.
    """
    value_exprs = []
    error_exprs = ["if(_texts IS NULL, 'broken quoting', NULL)"]
    for position, (name, data_type) in enumerate(columns.items()):
        raw_value = f"get(_texts, {position})"
        value_exprs.append(f"{cast_padded_text(raw_value, data_type)} AS {name}")
        if data_type != "string":
            cast_failed = f"{name} IS NULL AND {raw_value} IS NOT NULL"
            error_exprs.append(
                f"if({cast_failed}, '{name} is not of type {data_type}', NULL)"
            )
    # The array functions before and after the casts make codegen put the casts in their own method.
    # A single method for everything would be too large for the JVM to JIT-compile, and much slower.
    reason_expr = f"get(array_compact(array({', '.join(error_exprs)})), 0) AS reason"
    return (
        with_column_no_pushdown(
            lines, "_texts", csv_format.values(F.col("line"), strict=True)
        )
        .selectExpr("*", *value_exprs)
        .selectExpr(
            *lines.columns, *columns, "array_size(_texts) AS field_count", reason_expr
        )
    )


def split_files_with_header(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return the ``file_path``, ``header`` names and data ``records`` of each non-empty file."""
    records = F.col("records")
    content = F.ltrim(F.col("content"), F.lit("\ufeff"))
    return (
        with_column_no_pushdown(files, "records", csv_format.records(content))
        .where(F.size(records) > 0)
        .select(
            "file_path",
            csv_format.values(F.get(records, 0)).alias("header"),
            F.slice(records, 2, F.size(records)).alias("records"),
        )
    )


def _escape_regex_char(char: str) -> str:
    """Escape a character for use in a regex, inside or outside a character class."""
    return "\\" + char if char and not char.isalnum() else char
