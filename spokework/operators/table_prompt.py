"""Question answering over a result table with a text model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.text import format_prompt, has_text
from spokework.operators.inference import Model, call_model
from spokework.plans.workspace import checkpoint

# Maximum length of the table text in a prompt, and how a longer table is truncated.
CHARACTER_BUDGET = 15_000
MAX_TRUNCATED_LINES = 100
TRUNCATION_NOTE = "... (data truncated)"

ANALYST_PROMPT = (
    "You analyse the data of a bike-share service. Answer the question briefly, using only the "
    "table.\n\nQuestion: {0}\n\nTable:\n{1}"
)
FALLBACK_ANSWER = "The model gave no answer. Please try again later."


def render_table(
    df: DataFrame,
    columns: dict[str, Column],
    order_by: Column,
    *,
    budget: int = CHARACTER_BUDGET,
    lines_when_truncated: int = MAX_TRUNCATED_LINES,
) -> DataFrame:
    """Render ``df`` as one row: comma-separated ``table_text``, ``full_length`` and ``truncated``.

    Lines are sorted by ``order_by``, nulls last. The length is summed over all rows without
    collecting them. Only the leading lines that could fit within the budget are concatenated.
    """
    header = ",".join(columns)
    line = F.concat_ws(
        ",", *(F.coalesce(c.cast("string"), F.lit("")) for c in columns.values())
    )
    lines_df = df.select(
        order_by.isNull().alias("is_last"), order_by.alias("place"), line.alias("line")
    )
    length_df = lines_df.agg(
        F.coalesce(F.sum(F.length("line") + 1), F.lit(0)) + len(header)
    )
    head_df = lines_df.orderBy(*lines_df.columns).limit(
        max(budget // len(columns), lines_when_truncated)
    )
    collected_df = head_df.agg(
        F.sort_array(F.collect_list(F.struct(*lines_df.columns))).alias("lines")
    )
    is_truncated = F.col("full_length") > budget
    truncated_lines = F.array_append(
        F.slice("lines.line", 1, lines_when_truncated), TRUNCATION_NOTE
    )
    body = F.when(is_truncated, truncated_lines).otherwise(F.col("lines.line"))
    return collected_df.withColumn("full_length", length_df.scalar()).select(
        "full_length",
        is_truncated.alias("truncated"),
        F.concat_ws("\n", F.lit(header), body).alias("table_text"),
    )


def ask_about_table(
    rendered_df: DataFrame,
    questions: Sequence[str],
    model: Model,
    *,
    template: str = ANALYST_PROMPT,
    fallback: str = FALLBACK_ANSWER,
) -> DataFrame:
    """Return one row per question with its ``prompt`` and the model's ``answer``, or ``fallback``."""
    if not questions or not all(question.strip() for question in questions):
        raise ValueError("there must be at least one question, and none may be blank")
    questions_df = rendered_df.select(
        F.explode(F.lit(list(questions))).alias("question"), "*"
    )
    prompts_df = questions_df.withColumn(
        "prompt",
        format_prompt(template, questions_df.question, questions_df.table_text),
    )
    answer = F.when(has_text(F.col("response")), F.col("response")).otherwise(fallback)
    responses_df = call_model(checkpoint(prompts_df), F.col("prompt"), model)
    return responses_df.select(*prompts_df.columns, answer.alias("answer"))
