"""Review jobs that use a caller-supplied language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.text import ascii_lower, format_prompt
from spokework.operators.inference import Model, call_model
from spokework.operators.nesting import aggregate_items, explode_items
from spokework.reviews.topics import REVIEW_KEY

PRICING_TEMPLATE = "Is this review about pricing? Title: {0} Text: {1}"

# Maps each generated output column to its prompt template.
GENERATION_PROMPTS = {
    "extracted_word": "List a few keywords of this review, and nothing else.\n\n{0}",
    "text_en": "Translate this review into English. Give the translation only.\n\n{0}",
    "auto_reply": (
        "Write our reply to this review in its language, with a greeting, thanks or an apology, "
        "and one concrete improvement. Give the reply only.\n\n{0}"
    ),
}

_CONDITION_PROMPT = (
    "Condition: {0}\n\nReview: {1}\n\nDoes the review meet it? Answer yes or no."
)


def complete_reviews(
    reviews: DataFrame, instruction: str, model: Model, cache_dir: str | None = None
) -> DataFrame:
    """Send the instruction and each text to the model; add ``status``, ``response`` and ``error``."""
    prompt = F.concat(F.lit(instruction), "review_text")
    status = (
        F.when(F.col("review_text").isNull(), "skipped")
        .when(F.col("error").isNull(), "ok")
        .otherwise("failed")
    )
    return call_model(reviews, prompt, model, memo_folder=cache_dir).withColumn(
        "status", status
    )


def with_generated_texts(
    reviews: DataFrame, model: Model, cache_dir: str | None = None
) -> DataFrame:
    """Add model-generated keywords, an English translation and a reply, plus any ``errors``."""
    prompts = [
        format_prompt(template, F.col("review_text"))
        for template in GENERATION_PROMPTS.values()
    ]
    tasks = explode_items(reviews, REVIEW_KEY, F.array(*prompts), "task")
    responses = call_model(tasks, F.col("task"), model, memo_folder=cache_dir)
    generated_columns = {
        name: F.max(F.when(F.col("task_no") == task_no, F.col("response")))
        for task_no, name in enumerate(GENERATION_PROMPTS)
    }
    errors = F.sort_array(F.collect_set("error"))
    return aggregate_items(
        responses, reviews, REVIEW_KEY, **generated_columns, errors=errors
    )


def evaluate_review_condition(
    reviews: DataFrame, condition: str, model: Model, cache_dir: str | None = None
) -> DataFrame:
    """Add ``meets_condition``: the model's yes/no answer to a natural-language condition.

    Filter on this column to keep matching reviews. If the call fails or the response is neither yes
    nor no, it is null and ``error`` gives the reason, so failures are not silently treated as a no.
    """
    prompt = format_prompt(_CONDITION_PROMPT, F.lit(condition), F.col("review_text"))
    meets_condition = _parse_yes_no(F.col("response"))
    parse_error = F.when(
        meets_condition.isNull(), F.concat(F.lit("neither yes nor no: "), "response")
    )
    return call_model(reviews, prompt, model, memo_folder=cache_dir).select(
        *reviews.columns,
        meets_condition.alias("meets_condition"),
        F.coalesce("error", parse_error).alias("error"),
    )


def build_yes_no_requests(
    reviews: DataFrame, template: str = PRICING_TEMPLATE
) -> DataFrame:
    """Build a ``prompt`` from each review's title and text, and a JSON ``request`` containing it."""
    prompt = format_prompt(template, F.col("review_title"), F.col("review_text"))
    request = F.struct(
        F.col("review_id").alias("id"),
        F.col("prompt"),
        F.lit(["yes", "no"]).alias("choices"),
        F.col("rating"),
        F.struct(F.lit(True).alias("strict")).alias("options"),
    )
    request_json = F.when(
        F.col("prompt").isNotNull(), F.to_json(request, {"ignoreNullFields": "false"})
    )
    with_prompts = reviews.withColumn("prompt", prompt)
    return with_prompts.select("review_id", "prompt", request_json.alias("request"))


def estimate_distinct_texts(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct texts (within about 1%) per month and for ``all`` months.

    Only fixed-size HyperLogLog sketches are shuffled, not the texts. The overall estimate comes
    from the union of the monthly sketches.
    """
    texts = reviews.where(F.col("review_text").isNotNull())
    # Hash the text first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("review_text"), 15)
    monthly = texts.groupBy(F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("reviews"), sketch.alias("sketch")
    )
    month_label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown"))
    # Ensures the "all" row is present even when there are no monthly rows.
    zero_total_df = reviews.sparkSession.sql("SELECT 'all' AS period, 0L AS reviews")
    return (
        monthly.withColumn("period", F.explode(F.array(month_label, F.lit("all"))))
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("reviews").alias("num_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_texts"),
        )
    )


def _parse_yes_no(response: Column) -> Column:
    answer = F.regexp_extract(
        ascii_lower(response), r"^\P{L}*(yes\b|no\b|はい|いいえ)", 1
    )
    return F.when(answer != "", answer.isin("yes", "はい"))
