"""Single-pass, lexicon-based review enrichment and the monthly category trends report."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.times import month_start
from spokework.operators.lookup import compute_per_distinct_value
from spokework.plans.sizing import repartition_by_key
from spokework.reviews.categories import CategoryClassifier
from spokework.reviews.keywords import KeywordExtractor
from spokework.reviews.sentiment import SentimentScorer, mentions
from spokework.reviews.topics import ASPECTS
from spokework.reviews.translation import Translator
from spokework.schemas import REVIEWS_SCHEMA
from spokework.sources.snapshots import SnapshotStore, write_and_read

ENRICHMENT_COLUMNS = (
    "extracted_word",
    "category",
    "text_en",
    "sentiment_score",
    *(f"{prefix}_sentiment" for prefix in ASPECTS.values()),
    "mentions_pricing",
)

# A step takes a DataFrame and its key columns, and either adds columns or filters rows.
EnrichmentStep = Callable[[DataFrame, Sequence[str]], DataFrame]


def enrich_distinct_texts(
    reviews: DataFrame, steps: Sequence[EnrichmentStep], output_columns: Sequence[str]
) -> DataFrame:
    """Apply the steps once per distinct ``review_text`` and join ``output_columns`` to the reviews.

    All steps share one partitioning. If a step filters out a text, its reviews are dropped too.
    """

    def apply_steps(texts: DataFrame) -> DataFrame:
        texts = repartition_by_key(texts.drop("copies"), "text_id")
        for step in steps:
            texts = step(texts, ["text_id"])
        return texts.select("text_id", *output_columns)

    return compute_per_distinct_value(reviews, ["review_text"], "text_id", apply_steps)


class ReviewEnricher:
    """Enriches reviews using a lexicon and translation memory prepared once for all batches."""

    def __init__(self, review_terms: DataFrame, translations: DataFrame) -> None:
        self._classifier = CategoryClassifier(review_terms)
        self._translator = Translator(translations)
        self._scorer = SentimentScorer(review_terms)

    def enrich(
        self,
        reviews: DataFrame,
        output_columns: Sequence[str],
        keyword_extractor: KeywordExtractor | None = None,
    ) -> DataFrame:
        """Add the requested ``ENRICHMENT_COLUMNS``.

        ``extracted_word`` requires a ``keyword_extractor``.
        """

        def add_pricing_flag(scored: DataFrame, key: Sequence[str]) -> DataFrame:
            return scored.withColumn("mentions_pricing", mentions(ASPECTS["Pricing"]))

        steps = [
            self._classifier.classify,
            self._translator.translate,
            self._scorer.score,
            add_pricing_flag,
        ]
        return enrich_distinct_texts(
            reviews,
            [keyword_extractor.pick, *steps] if keyword_extractor else steps,
            output_columns,
        )


def publish_enriched(
    reviews: DataFrame, enricher: ReviewEnricher, output_dir: str
) -> DataFrame:
    """Publish a new enriched snapshot to ``output_dir`` after validating one row per review."""
    enriched = enricher.enrich(
        reviews.select(*REVIEWS_SCHEMA), ENRICHMENT_COLUMNS, KeywordExtractor(reviews)
    )
    with SnapshotStore(reviews.sparkSession, output_dir).publishing() as path:
        stored = write_and_read(enriched, f"{path}/rows")
        row_count, distinct_id_count = stored.agg(
            F.count("*"), F.count_distinct("review_id")
        ).first()
        if not row_count == distinct_id_count == reviews.count():
            raise ValueError(
                f"{row_count} enriched rows for {distinct_id_count} ids: reviews were lost or repeated"
            )
    return stored


def category_trends(enriched: DataFrame) -> DataFrame:
    """Aggregate total, positive and negative review counts and mean rating by month and category."""
    score = F.col("sentiment_score")
    rating = F.col("rating")
    month = month_start(F.col("review_date")).alias("review_month")
    return enriched.groupBy(month, "category").agg(
        F.count("*").alias("num_reviews"),
        F.count_if(score > 0).alias("positive_reviews"),
        F.count_if(score < 0).alias("negative_reviews"),
        F.avg(F.when(rating.between(1, 5), rating)).alias("avg_rating"),
    )
