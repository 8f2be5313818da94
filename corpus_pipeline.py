"""Prepare training batches from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, including any extra ones.

No stage fails on edge-case rows. Null text is treated as empty: it is classified normally, never
counts as a duplicate, has zero weight in the mix and is packed as an end-of-text token. A null
source or language forms its own group, and rows with a null id are never deduplicated. Identical
rows are kept or dropped together, ties are broken by the smaller id, long texts are not truncated,
and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.llm.bottom_k import JaccardSimilarity
from spokework.llm.length_buckets import form_batches, split_sequences
from spokework.llm.mixing import sample_mix
from spokework.llm.near_duplicates import drop_near_duplicates
from spokework.llm.quality_ranking import classify_quality
from spokework.llm.repeats import remove_duplicate_substrings
from spokework.llm.scratch import filter_by_ids, scratch, stored
from spokework.llm.tables import read_table
from spokework.llm.tokenizer import Tokenizer
from spokework.plans.session import session_builder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    predictions = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_ids(docs, predictions.where(F.col("predicted") == 0), "left_anti")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; drop documents this empties."""
    row = F.struct(docs["*"]).withField("text", F.lit("")).alias("row")
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", row), min_words=50
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    retained = deduped.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return retained.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, balancing sources and languages but not topics."""
    return sample_mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and batch them into length buckets that minimize padding."""
    return form_batches(split_sequences(docs, Tokenizer.load()))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table, materializing each stage's output."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(packing_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(session_builder("corpus pipeline").getOrCreate(), data_dir).write.parquet(
        output
    )
