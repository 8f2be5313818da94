"""Load a folder of DOCX files into page and chunk tables and build a search index."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents.chunks import load_chunks
from spokework.documents.pages import load_pages
from spokework.documents.splitters import MarkdownSplitter, Splitter
from spokework.documents.uploads import read_documents
from spokework.search.term_index import StoredTermIndex
from spokework.sources import tables
from spokework.sources.loads import quarantine_table_name


class LoadedTables(NamedTuple):
    """The tables written by ``load_uploads``."""

    pages: DataFrame
    rejected: DataFrame
    chunks: DataFrame


def load_uploads(
    spark: SparkSession,
    folder: str,
    database: str,
    splitter: Splitter = MarkdownSplitter(),
) -> LoadedTables:
    """Truncate and reload ``pages``, ``pages_rejected`` and ``chunks`` from all uploads."""
    pages_table = f"{database}.pages"
    chunks_table = f"{database}.chunks"
    table_names = pages_table, quarantine_table_name(pages_table), chunks_table
    for table in filter(spark.catalog.tableExists, table_names):
        tables.truncate_table(spark, table)
    load_pages(read_documents(spark, folder), pages_table)
    load_chunks(spark.table(pages_table), chunks_table, splitter)
    return LoadedTables(*map(spark.table, table_names))


def index_uploads(
    spark: SparkSession,
    folder: str,
    database: str,
    index_folder: str,
    splitter: Splitter = MarkdownSplitter(),
) -> DataFrame:
    """Parse, chunk and index all uploads, and build a per-document report from the stored tables.

    The job is idempotent: each run overwrites the ``load_uploads`` tables and the index.
    """
    loaded = load_uploads(spark, folder, database, splitter)
    return _build_indexing_report(
        *loaded, StoredTermIndex(spark, index_folder).build(loaded.chunks).entries
    )


def _build_indexing_report(
    pages: DataFrame, rejected: DataFrame, chunks: DataFrame, index_entries: DataFrame
) -> DataFrame:
    combined = pages.select(
        "doc_id", "file_name", F.length("bare_text").alias("characters")
    )
    for df in (
        rejected.select("doc_id", "file_name", "reason"),
        chunks.select("doc_id", F.lit(True).alias("is_chunk")),
        index_entries.select("doc_id", F.lit(True).alias("is_indexed")),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        F.max("file_name").alias("file_name"),
        F.when(F.count("reason") > 0, "rejected").otherwise("indexed").alias("status"),
        F.count("characters").cast("int").alias("page_count"),
        F.count_if(F.col("characters") > 0).cast("int").alias("text_pages"),
        F.coalesce(F.sum("characters"), F.lit(0)).alias("text_chars"),
        F.count("is_chunk").alias("chunk_count"),
        F.count("is_indexed").alias("indexed_chunks"),
    )
