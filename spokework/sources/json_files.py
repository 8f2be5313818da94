"""Split JSON files into variant values without a fixed record schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions import variants
from spokework.plans.reuse import with_column_no_pushdown
from spokework.plans.sizing import rebalance_small_input

_MALFORMED_REASON = "neither one JSON value nor one JSON value per line"


def split_json_files(
    files_df: DataFrame, *, strip_outer_array: bool = True
) -> DataFrame:
    """Parse each file's ``content`` into one row of ``file_path`` and variant ``v`` per JSON value.

    A file must contain a single JSON value or one value per non-blank line. With
    ``strip_outer_array``, top-level arrays are exploded into their elements. Any other file, such as
    a truncated one, yields a single row with a null ``v`` and a ``reason``, so it is never partially
    loaded. Evaluate the result inside ``variants.allow_duplicate_json_keys``.
    """

    def build_parse_expr(text_expr: str) -> str:
        single_value = f"array({variants.parse_json_strict(text_expr)})"
        array_elements = variants.parse_json_array(text_expr)
        return (
            f"coalesce({array_elements}, {single_value})"
            if strip_outer_array
            else single_value
        )

    non_blank_lines = (
        r"filter(split(content, r'\n'), line -> line RLIKE r'\P{IsWhite_Space}')"
    )
    per_line_values = (
        f"flatten(transform({non_blank_lines}, line -> {build_parse_expr('line')}))"
    )
    has_parse_error = "exists(found, value -> value IS NULL)"
    whole_file_df = with_column_no_pushdown(
        files_df, "found", F.expr(build_parse_expr("content"))
    )
    parsed_df = with_column_no_pushdown(
        whole_file_df,
        "found",
        F.expr(f"if({has_parse_error}, {per_line_values}, found)"),
    )
    all_lines_valid = (
        f"forall({non_blank_lines}, line -> {variants.is_valid_json('line')})"
    )
    is_well_formed = F.expr(f"{variants.is_valid_json('content')} OR {all_lines_valid}")
    reason = F.when(is_well_formed, variants.VARIANT_LIMIT_ERROR).otherwise(
        _MALFORMED_REASON
    )
    values_df = parsed_df.withColumn(
        "reason", F.when(F.expr(has_parse_error), reason)
    ).selectExpr(
        "file_path", "explode(nvl2(reason, array(NULL::variant), found)) AS v", "reason"
    )
    return rebalance_small_input(values_df)
