"""Review jobs over the input tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions.text import display_text, markdown_line_breaks
from spokework.operators.inference import Model, fingerprint_model
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.reviews import labelling, learning, prompting
from spokework.reviews.categories import CategoryClassifier
from spokework.reviews.enrichment import (
    ReviewEnricher,
    EnrichmentStep,
    category_trends,
    enrich_distinct_texts,
    publish_enriched,
)
from spokework.reviews.keywords import KeywordExtractor
from spokework.reviews.replies import ReplyTemplate, with_replies
from spokework.reviews.sentiment import SentimentScorer, mentioning
from spokework.reviews.topics import ASPECTS, CATEGORIES, OTHER_CATEGORY
from spokework.reviews.translation import Translator, untranslated
from spokework.schemas import REVIEWS_SCHEMA
from spokework.sources.datasets import read_table
from spokework.sources.snapshots import SnapshotStore, write_and_read


def enrich_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every review with its keywords, category, English text, sentiments and pricing flag."""
    output_dir = output_dir or new_scratch_path(spark, "enriched_reviews")
    return publish_enriched(
        _read_reviews(spark, data_dir), _build_enricher(spark, data_dir), output_dir
    )


def extract_keywords(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` TF-IDF keywords for each review."""
    reviews = _read_reviews(spark, data_dir)
    add_keywords = partial(KeywordExtractor(reviews).pick, k=k)
    return enrich_distinct_texts(reviews, [add_keywords], ["extracted_word"]).select(
        "review_id", "extracted_word"
    )


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review using the weighted lexicon, and rank all its matching categories."""
    steps = [CategoryClassifier(read_table(spark, data_dir, "review_terms")).classify]
    output_columns = ["category", "ranked_categories", "score"]
    return enrich_distinct_texts(
        _read_reviews(spark, data_dir), steps, output_columns
    ).select("review_id", *output_columns)


def translate_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each review's English text, and the sentences missing from the translation memory."""
    translated = _load_translated_reviews(
        spark, data_dir, ["text_en", "sentences_en", "missed_sentences"]
    )
    with_counts = translated.select(
        "review_id",
        "text_en",
        F.coalesce(F.array_size("sentences_en"), F.lit(0)).alias("sentences"),
        F.size("missed_sentences").alias("missed"),
        "missed_sentences",
    )
    with SnapshotStore(
        spark, output_dir or new_scratch_path(spark, "translated_reviews")
    ).publishing() as path:
        stored = write_and_read(with_counts, f"{path}/rows")
        untranslated(stored).write.parquet(f"{path}/untranslated")
    return stored.drop("missed_sentences")


def untranslated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences missing from the translation memory, with their occurrence counts."""
    return untranslated(_load_translated_reviews(spark, data_dir, ["missed_sentences"]))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment from the lexicon words in its English text."""
    output_columns = ["sentiment_score", "scored_words"]
    return _load_scored_reviews(spark, data_dir, output_columns).select(
        "review_id", *output_columns
    )


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review and aspect, with its mention count and sentiment label."""
    metrics = ("mentions", "sentiment")
    aspect_structs = [
        F.struct(
            F.lit(aspect).alias("aspect"),
            *(F.expr(f"{prefix}_{m} AS {m}") for m in metrics),
        )
        for aspect, prefix in ASPECTS.items()
    ]
    aspect_columns = [
        f"{prefix}_{metric}" for prefix in ASPECTS.values() for metric in metrics
    ]
    return _load_scored_reviews(spark, data_dir, aspect_columns).select(
        "review_id", F.inline(F.array(*aspect_structs))
    )


def filter_pricing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose English text mentions pricing."""
    pricing_filter = partial(
        mentioning, read_table(spark, data_dir, "review_terms"), "Pricing"
    )
    return _load_translated_reviews(spark, data_dir, [], pricing_filter).select(
        *REVIEWS_SCHEMA
    )


def label_reviews_by_model(
    spark: SparkSession,
    data_dir: str,
    classifier: Model = labelling.make_stub_classifier(),
    labels: tuple[str, ...] = (*CATEGORIES, OTHER_CATEGORY),
    sentiment_model: Model = labelling.make_stub_sentiment_model(),
    aspects: tuple[str, ...] = tuple(ASPECTS),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each review's category and sentiments, using the given models, labels and aspects."""

    def add_labels(translated: DataFrame, key: Sequence[str]) -> DataFrame:
        texts = checkpoint(translated.select(*key, "review_text", "text_en"))
        cache_dir = output_dir and f"{output_dir}/_memos"
        return labelling.label_texts(
            texts, classifier, labels, sentiment_model, aspects, cache_dir
        )

    output_columns = [
        "status",
        "category",
        "sentiment_score",
        "aspect_sentiments",
        "error",
    ]
    labelled = _load_translated_reviews(
        spark, data_dir, output_columns, add_labels
    ).select("review_id", *output_columns)
    return SnapshotStore(
        spark, output_dir or new_scratch_path(spark, "labelled_reviews")
    ).write(labelled)


def draft_replies(
    spark: SparkSession, data_dir: str, template: ReplyTemplate = ReplyTemplate()
) -> DataFrame:
    """Draft a reply to each review: a greeting, thanks or an apology, and a relevant improvement."""
    replies = with_replies(
        _load_classified_and_scored_reviews(spark, data_dir), template
    )
    return replies.select("review_id", "category", "tone", "auto_reply")


def review_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts, sentiment and ratings by month and category."""
    return category_trends(_load_classified_and_scored_reviews(spark, data_dir))


def normalize_escapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape literal newline and tab sequences in each review's text, and add a Markdown version."""
    text = display_text(F.col("review_text"))
    return _read_reviews(spark, data_dir).select(
        "review_id",
        text.alias("display_text"),
        markdown_line_breaks(text).alias("markdown_text"),
        F.length(text).alias("display_length"),
    )


def format_review_prompts(
    spark: SparkSession, data_dir: str, template: str = prompting.PRICING_TEMPLATE
) -> DataFrame:
    """Render a prompt for each review and serialize it as a JSON request for an external model."""
    return prompting.build_yes_no_requests(_read_reviews(spark, data_dir), template)


def batch_complete(
    spark: SparkSession,
    data_dir: str,
    instruction: str = "Keywords: ",
    model: Model = fingerprint_model(longest_prompt=200),
    cache_dir: str | None = None,
) -> DataFrame:
    """Run batch inference on all reviews with a text model, reporting failures per review."""
    reviews = _read_reviews(spark, data_dir).select("review_id", "review_text")
    cache_dir = cache_dir or new_scratch_path(spark, "model_replies")
    completions = prompting.complete_reviews(reviews, instruction, model, cache_dir)
    return completions.select("review_id", "status", "response", "error")


def estimate_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review texts per month and overall, to budget an inference run."""
    return prompting.estimate_distinct_texts(_read_reviews(spark, data_dir))


def generate_review_texts(
    spark: SparkSession, data_dir: str, model: Model, cache_dir: str | None = None
) -> DataFrame:
    """Generate keywords, an English translation and a reply per review with a language model."""
    reviews = _read_reviews(spark, data_dir).select(*REVIEWS_SCHEMA)
    return prompting.with_generated_texts(reviews, model, cache_dir)


def filter_reviews_by_instruction(
    spark: SparkSession,
    data_dir: str,
    condition: str,
    model: Model,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return the reviews that a language model matches to a condition or fails to evaluate."""
    reviews = _read_reviews(spark, data_dir).select(*REVIEWS_SCHEMA)
    evaluated = prompting.evaluate_review_condition(
        reviews, condition, model, cache_dir
    )
    return evaluated.where(F.col("meets_condition") | F.col("error").isNotNull())


def learn_review_category(
    spark: SparkSession, data_dir: str, train_before: date = date(2019, 3, 1)
) -> DataFrame:
    """Train a classifier on staff labels before ``train_before``, then classify every review."""
    reviews = _with_training_flag(
        _read_reviews(spark, data_dir), learning.category_label(), train_before
    )
    model_path = new_scratch_path(spark, "category_model")
    learning.fit_categories(reviews.where("in_training")).save(model_path)
    predictions = learning.predict_categories(reviews, PipelineModel.load(model_path))
    return predictions.select("review_id", "in_training", "category")


def learn_review_sentiment(
    spark: SparkSession, data_dir: str, train_before: date = date(2019, 3, 1)
) -> DataFrame:
    """Train a sentiment model on star ratings before ``train_before``, then score every review."""
    reviews = _with_training_flag(
        _read_reviews(spark, data_dir), learning.sentiment_label(), train_before
    )
    model_path = new_scratch_path(spark, "sentiment_model")
    learning.fit_sentiment(reviews.where("in_training")).save(model_path)
    predictions = learning.predict_sentiment(reviews, PipelineModel.load(model_path))
    return predictions.select("review_id", "in_training", "sentiment_score")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _load_translated_reviews(
    spark: SparkSession,
    data_dir: str,
    output_columns: Sequence[str],
    *extra_steps: EnrichmentStep,
) -> DataFrame:
    translator = Translator(read_table(spark, data_dir, "translations"))
    return enrich_distinct_texts(
        _read_reviews(spark, data_dir),
        [translator.translate, *extra_steps],
        output_columns,
    )


def _load_scored_reviews(
    spark: SparkSession, data_dir: str, output_columns: Sequence[str]
) -> DataFrame:
    scorer = SentimentScorer(read_table(spark, data_dir, "review_terms"))
    return _load_translated_reviews(spark, data_dir, output_columns, scorer.score)


def _build_enricher(spark: SparkSession, data_dir: str) -> ReviewEnricher:
    return ReviewEnricher(
        *(
            read_table(spark, data_dir, table)
            for table in ("review_terms", "translations")
        )
    )


def _load_classified_and_scored_reviews(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    reviews = _read_reviews(spark, data_dir)
    return _build_enricher(spark, data_dir).enrich(
        reviews, ["category", "sentiment_score"]
    )


def _with_training_flag(
    reviews: DataFrame, label: Column, train_before: date
) -> DataFrame:
    in_training = label.isNotNull() & (F.col("review_date") < train_before)
    return reviews.withColumn("in_training", F.coalesce(in_training, F.lit(False)))
