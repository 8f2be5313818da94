"""A TF-IDF index over Japanese and English chunks that needs no embedding model.

The index is partitioned by chunk rather than by term, so frequent terms cause no skew and do not
have to be dropped.

Term counts are many times larger than the source text. The texts are therefore repartitioned before
counting, and the counts keep that partitioning, which is persisted as buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.functions.arrays import term_counts
from spokework.functions.text import search_terms
from spokework.operators.lookup import LookupTable, compute_per_distinct_value
from spokework.operators.nearest import TopKMatcher
from spokework.operators.nesting import aggregate_items, explode_items
from spokework.plans.session import setting
from spokework.plans.sizing import (
    estimate_bucket_count,
    checkpoint_counted,
    repartition_by_key,
    rebalance_small_input,
)
from spokework.search import refreshing
from spokework.search.postings import shared_term_scores
from spokework.sources.buckets import BucketSpec
from spokework.sources.snapshots import SnapshotStore

# A term takes 40 bytes in a row versus 3 in Japanese text, which may be compressed 5x on disk.
_INDEX_GROWTH = 64


@dataclass(frozen=True)
class TermIndex:
    """A TF-IDF index of chunks.

    ``entries`` has one row per chunk: its key, ``chunk_text``, term ``counts`` and L2 ``norm``.
    ``vocabulary`` has one row per ``term``, with its ``chunk_frequency`` and ``rarity`` (IDF). A
    term's weight in a chunk is its count times its IDF, divided by the chunk's norm.
    """

    entries: DataFrame
    vocabulary: LookupTable
    chunk_count: int

    def postings(self) -> DataFrame:
        """Return ``term_count``, ``chunk_frequency`` and ``weight`` for each chunk and term."""
        counts_df = self.entries.select(*CHUNK_KEY, "norm", F.inline("counts"))
        weight = (_tf_idf_weight() / F.col("norm")).alias("weight")
        return self.vocabulary.attach(counts_df).select(
            *CHUNK_KEY, "term", "term_count", "chunk_frequency", weight
        )

    def weigh(self, rows: DataFrame, key: Sequence[str], counts: Column) -> DataFrame:
        """Add ``terms``: the in-vocabulary terms of ``counts``, with IDF and normalized weight."""
        exploded_df = explode_items(rows, key, counts, "counted").select(
            "*", "counted.*"
        )
        weighted_term = F.struct("term", "rarity", _tf_idf_weight().alias("weight"))
        aggregated_df = aggregate_items(
            self.vocabulary.attach(exploded_df),
            rows,
            key,
            terms=F.collect_list(F.when(F.col("rarity").isNotNull(), weighted_term)),
            _norm=_norm(),
        )
        normalized = F.transform(
            "terms", lambda t: t.withField("weight", t["weight"] / F.col("_norm"))
        )
        return aggregated_df.select(*rows.columns, normalized.alias("terms"))

    def search(
        self,
        questions: DataFrame,
        k: int = 5,
        attributes: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        """Return the top ``k`` chunks for each question by cosine similarity.

        Only chunks that share a term with the question are candidates. ``where`` filters the chunks
        before ranking.
        """
        entries = self.entries if where is None else self.entries.where(where)
        scoring_exprs = (
            "counts.term",
            "counts.term_count",
            "norm",
            "xxhash64(counts) AS content",
        )
        candidates_df = entries.selectExpr(*CHUNK_KEY, *attributes, *scoring_exprs)
        matcher = TopKMatcher(
            partial(shared_term_scores, k=k), k, CHUNK_KEY, attributes
        )

        def find_hits(probes: DataFrame) -> DataFrame:
            weighted_df = self.weigh(probes, ["probe"], count_terms(F.col("question")))
            query_weights = F.transform(
                "terms", lambda term: term["weight"] * term["rarity"]
            )
            queries_df = weighted_df.select(
                "probe", "terms.term", query_weights.alias("worth")
            )
            return matcher.match(queries_df, candidates_df, self.chunk_count)

        questions_df = questions.select("question_id", "question")
        return compute_per_distinct_value(
            questions_df, ["question"], "probe", find_hits
        ).drop("question")


def count_terms(text: Column) -> Column:
    """Tokenize ``text`` and return its term counts in the format stored in the index."""
    return term_counts(search_terms(text))


def build_index(chunks: DataFrame, buckets: int | None = None) -> TermIndex:
    """Index ``chunk_text`` in ``buckets`` partitions by chunk key. Keys must be unique."""
    texts_df = rebalance_small_input(chunks.select(*CHUNK_KEY, "chunk_text"))
    texts_df = repartition_by_key(
        texts_df,
        *CHUNK_KEY,
        tasks=buckets or estimate_bucket_count(chunks, _INDEX_GROWTH)
    )
    return _build_index_from_counts(
        texts_df.withColumn("counts", count_terms(F.col("chunk_text")))
    )


class StoredTermIndex:
    """A term index persisted in a folder, so later jobs can search without the chunks table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._snapshots = SnapshotStore(spark, folder)

    def exists(self) -> bool:
        """Return whether an index has been built in this folder."""
        return self._snapshots.exists()

    def load(self) -> TermIndex:
        """Load the latest snapshot of the index."""
        entries = self._snapshots.read()
        vocabulary = LookupTable(
            self._snapshots.read("vocabulary"), ["term"], stored=True
        )
        return TermIndex(entries, vocabulary, entries.count())

    def build(self, chunks: DataFrame, as_of: datetime | None = None) -> TermIndex:
        """Rebuild the index from ``chunks``, which are current at ``as_of`` (default: now)."""
        buckets = estimate_bucket_count(chunks, _INDEX_GROWTH)
        return self._publish(build_index(chunks, buckets), buckets, as_of)

    def refresh(
        self,
        chunks: DataFrame,
        freshness: timedelta = timedelta(hours=5),
        now: datetime | None = None,
    ) -> DataFrame:
        """Incrementally update the index from ``chunks``, unless it is newer than ``freshness``.

        Only added and changed chunks are tokenized; the rest reuse their stored counts. Weights
        depend on the whole corpus, so all are recomputed and the result matches a full rebuild.
        Returns ``action``, ``distinct_terms`` and ``norm`` for each old or new chunk.
        """
        old_df, buckets = self._snapshots.read_bucketed()
        if refreshing.is_stale(self._snapshots, freshness, now):
            buckets = estimate_bucket_count(chunks, _INDEX_GROWTH, stored=buckets)
            counts_df = _count_terms_incrementally(
                old_df, repartition_by_key(chunks, *CHUNK_KEY, tasks=buckets)
            )
            self._publish(_build_index_from_counts(counts_df), buckets, now)
        new_df, _ = self._snapshots.read_bucketed()
        distinct_terms = F.coalesce(F.array_size("counts.term_count"), F.lit(0)).alias(
            "distinct_terms"
        )
        return refreshing.diff_chunks(old_df, new_df, distinct_terms, "norm")

    def _publish(
        self, index: TermIndex, buckets: int, as_of: datetime | None
    ) -> TermIndex:
        version = refreshing.get_snapshot_version(self._snapshots, as_of)
        entries = self._snapshots.write(
            index.entries,
            version,
            BucketSpec(CHUNK_KEY, buckets),
            vocabulary=index.vocabulary.table,
        )
        return replace(index, entries=entries)


def _count_terms_incrementally(entries: DataFrame, chunks: DataFrame) -> DataFrame:
    text = F.col("chunk_text")
    existing_df = entries.select(
        *CHUNK_KEY, text.alias("old_text"), F.col("counts").alias("old_counts")
    )
    counts = F.when(text == F.col("old_text"), F.col("old_counts")).otherwise(
        count_terms(text)
    )
    joined_df = chunks.join(existing_df.hint("merge"), list(CHUNK_KEY), "left")
    return joined_df.select(*CHUNK_KEY, "chunk_text", counts.alias("counts"))


def _build_index_from_counts(counts_df: DataFrame) -> TermIndex:
    # Disable AQE: an adaptive plan's checkpoint loses the partitioning that the regrouping needs.
    with setting(counts_df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        counts_df, chunk_count = checkpoint_counted(counts_df)
    chunk_frequency = F.count("*")
    idf = 1 + F.ln(F.lit(chunk_count + 1) / (chunk_frequency + 1))
    terms_df = (
        counts_df.select(F.explode("counts.term").alias("term"))
        .groupBy("term")
        .agg(chunk_frequency.alias("chunk_frequency"), idf.alias("rarity"))
    )
    vocabulary = LookupTable(terms_df, ["term"])
    exploded_df = explode_items(counts_df, CHUNK_KEY, F.col("counts"), "counted")
    weights_df = vocabulary.attach(exploded_df.select("*", "counted.*"))
    return TermIndex(
        aggregate_items(weights_df, counts_df, CHUNK_KEY, norm=_norm()),
        vocabulary,
        chunk_count,
    )


def _tf_idf_weight() -> Column:
    return F.col("term_count") * F.col("rarity")


def _norm() -> Column:
    return F.sqrt(F.coalesce(F.sum(_tf_idf_weight() * _tf_idf_weight()), F.lit(0.0)))
