"""Predefined training-data jobs that read from a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.llm import mixing
from spokework.llm.bottom_k import JaccardSimilarity
from spokework.llm.length_buckets import form_batches, split_sequences
from spokework.llm.near_duplicates import find_near_duplicate_groups
from spokework.llm.neighbours import build_index
from spokework.llm.quality_ranking import classify_quality
from spokework.llm.quality_rules import apply_rules
from spokework.llm.repeats import remove_duplicate_substrings
from spokework.llm.tables import read_table
from spokework.llm.text_columns import normalize_whitespace
from spokework.llm.tokenizer import Tokenizer
from spokework.llm.toxicity import fit_from_labels
from spokework.llm.training_order import write_training_shards
from spokework.plans.workspace import new_scratch_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of the good documents per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_rules(docs, labels).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff"
    )


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None, key: str = "epoch 1"
) -> DataFrame:
    """Write all documents as shuffled shards of token ids and return each document's location."""
    docs = read_table(spark, data_dir, "documents")
    return write_training_shards(
        docs, folder or new_scratch_path(spark, "shards"), Tokenizer.load(), key
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and batch them into length buckets that minimise padding."""
    return form_batches(
        split_sequences(read_table(spark, data_dir, "documents"), Tokenizer.load())
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and hash what remains."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on three-word shingles, and keep one per group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, JaccardSimilarity(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the corpus's words, rebalancing sources and languages but not topics."""
    return mixing.compute_sample_counts(
        mixing.profile_documents(read_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth (text and label) out of training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = fit_from_labels(docs.where(~held_out), labels.where(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    hits = build_index(vectors, k=10).search(vectors.where(F.col("vec_id") % 100 == 0))
    return hits.orderBy("query_id", "rank")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding a third of the labels out of training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    return classify_quality(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
