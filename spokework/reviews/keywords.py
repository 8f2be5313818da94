"""TF-IDF keyword extraction for reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.arrays import term_counts
from spokework.functions.text import keyword_candidates
from spokework.operators.lookup import LookupTable
from spokework.operators.nesting import aggregate_items, explode_items
from spokework.plans.sizing import rebalance_small_input
from spokework.reviews.topics import REVIEW_KEY


class KeywordExtractor:
    """Extracts keywords using inverse document frequencies (IDF) computed from a review corpus."""

    def __init__(self, corpus: DataFrame) -> None:
        texts = corpus.select("review_text").dropna()
        candidates = F.array_distinct(keyword_candidates(F.col("review_text")))
        idf = F.ln(F.lit(texts.count()) / F.count("*")).alias("rarity")
        terms = rebalance_small_input(texts).select(F.explode(candidates).alias("term"))
        self._rarities = LookupTable(terms.groupBy("term").agg(idf), ["term"])

    def pick(
        self, reviews: DataFrame, key: Sequence[str] = REVIEW_KEY, k: int = 3
    ) -> DataFrame:
        """Add ``extracted_word``: the top ``k`` terms by TF-IDF, comma-separated.

        Scores are rounded to nine decimal places, and ties are broken by term in code point order.
        """
        text = F.col("review_text")
        term_frequencies = term_counts(keyword_candidates(text))
        terms = explode_items(reviews, key, term_frequencies, "counted").select(
            "*", "counted.*"
        )
        negated_tfidf = -F.floor(F.col("term_count") * F.col("rarity") * 1e9 + 0.5)
        scored_terms = F.collect_list(
            F.when(F.col("rarity").isNotNull(), F.struct(negated_tfidf, "term"))
        )
        top_terms = F.slice(F.sort_array(scored_terms), 1, k)["term"]
        with_top_terms = aggregate_items(
            self._rarities.attach(terms), reviews, key, heaviest=top_terms
        )
        keywords = F.when(text.isNotNull(), F.array_join("heaviest", ", "))
        return with_top_terms.select(*reviews.columns, keywords.alias("extracted_word"))
