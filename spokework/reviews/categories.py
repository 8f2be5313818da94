"""Review classification using a weighted lexicon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.text import ascii_lower
from spokework.operators.lookup import LookupTable
from spokework.operators.nesting import is_first_item, aggregate_items, explode_items
from spokework.reviews.topics import CATEGORIES, OTHER_CATEGORY, REVIEW_KEY


class CategoryClassifier:
    """Classifies reviews using the ``category`` terms of a lexicon.

    A term counts once if it occurs anywhere in the text. Japanese has no word boundaries to
    tokenize on, so each distinct character of a text is joined to the terms that start with it,
    and only those candidates are checked for a substring match.
    """

    def __init__(
        self,
        review_terms: DataFrame,
        categories: Sequence[str] = CATEGORIES,
        default_category: str = OTHER_CATEGORY,
    ) -> None:
        self._categories = list(categories)
        self._other = default_category
        valid_terms_df = review_terms.where(
            (F.col("kind") == "category")
            & F.col("topic").isin(self._categories)
            & (F.col("term") != "")
            & F.col("weight").isNotNull()
        )
        terms_df = valid_terms_df.groupBy(
            ascii_lower(F.col("term")).alias("term"), "topic"
        ).agg(F.max("weight").alias("weight"))
        self._terms = LookupTable(
            terms_df.withColumn("initial", F.left("term", F.lit(1))), ["initial"]
        )

    def classify(
        self, reviews_df: DataFrame, key: Sequence[str] = REVIEW_KEY
    ) -> DataFrame:
        """Add the top ``category``, its ``score``, and all positive scorers as ``ranked_categories``."""
        distinct_chars = F.array_distinct(F.split("folded", ""))
        lowercase_text = ascii_lower(F.col("review_text"))
        chars_df = explode_items(
            reviews_df, key, distinct_chars, "initial", folded=lowercase_text
        )
        matches_df = (
            self._terms.attach(chars_df)
            .withColumn("weight", F.when(F.contains("folded", "term"), F.col("weight")))
            .where(is_first_item("initial") | F.col("weight").isNotNull())
        )
        category_scores = [
            _category_rank_struct(
                name, position, F.sum(F.when(F.col("topic") == name, F.col("weight")))
            )
            for position, name in enumerate(self._categories)
        ]
        scored_df = aggregate_items(
            matches_df, reviews_df, key, standings=F.array(*category_scores)
        )
        ranking = F.sort_array(
            F.filter("standings", lambda entry: entry["score"] > 0), asc=False
        )
        default_ranking = F.array(_category_rank_struct(self._other, 0, F.lit(0.0)))
        final_ranking = F.when(F.size(ranking) > 0, ranking).when(
            lowercase_text.isNotNull(), default_ranking
        )
        return scored_df.withColumn("outcome", final_ranking).select(
            *reviews_df.columns,
            F.col("outcome")[0]["name"].alias("category"),
            F.array_join("outcome.name", "|").alias("ranked_categories"),
            F.col("outcome")[0]["score"].alias("score"),
        )


def _category_rank_struct(name: str, position: int, score: Column) -> Column:
    return F.struct(
        score.alias("score"), F.lit(-position).alias("lead"), F.lit(name).alias("name")
    )
