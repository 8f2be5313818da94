"""Split pages into chunks and select the latest chunks for each document."""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.documents.splitters import MarkdownSplitter, Splitter
from spokework.operators.lookup import LookupTable
from spokework.plans.batches import iter_row_batches, limit_arrow_batch_size
from spokework.schemas import LOAD_TIMESTAMP_COLUMN, to_ddl
from spokework.sources import tables

CHUNK_KEY = ("doc_id", "page_index", "chunk_index")


def split_pages(pages: DataFrame, splitter: Splitter = MarkdownSplitter()) -> DataFrame:
    """Split pages into one row per chunk, skipping pages that are empty or contain only spaces.

    ``chunk_start`` and ``chunk_char_len`` give the chunk's span in code points, and ``chunk_text``
    is that span with leading and trailing spaces trimmed.
    """

    def split_page(text: str) -> tuple[list[int], list[str]]:
        spans = list(splitter.spans(text))
        return [start for start, _ in spans], [text[start:end] for start, end in spans]

    @F.pandas_udf("starts array<int>, texts array<string>")
    def split_pages_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        splits = (split_page(text) for batch in batches for text in batch)
        for rows in iter_row_batches(
            splits, lambda split: sum(map(sys.getsizeof, split[1]))
        ):
            yield pd.DataFrame(rows, columns=["starts", "texts"])

    chunked = pages.where(F.trim("page_md") != "").withColumn(
        "cut", split_pages_udf("page_md")
    )
    # Every page has a chunk. The outer explode stops Spark from rerunning the UDF to check that.
    return chunked.select(
        "*", F.posexplode_outer("cut.texts").alias("chunk_index", "span")
    ).select(
        "doc_id",
        F.col("loaded_at").alias("page_loaded_at"),
        "page_index",
        "chunk_index",
        "file_name",
        F.get("cut.starts", "chunk_index").alias("chunk_start"),
        F.length("span").alias("chunk_char_len"),
        F.trim("span").alias("chunk_text"),
    )


def load_chunks(
    pages: DataFrame, table: str, splitter: Splitter = MarkdownSplitter()
) -> None:
    """Chunk the pages and append them to ``table`` with a load timestamp, creating it if needed."""
    chunks = split_pages(pages, splitter)
    tables.ensure_table(
        pages.sparkSession,
        table,
        to_ddl({**dict(chunks.dtypes), **LOAD_TIMESTAMP_COLUMN}),
    )
    with limit_arrow_batch_size(pages.sparkSession):
        tables.append_rows(chunks, table)


def get_latest_chunks(chunks: DataFrame) -> DataFrame:
    """Return the deduplicated chunks from each document's latest load."""
    latest_loads = chunks.groupBy("doc_id").agg(F.max("loaded_at").alias("loaded_at"))
    latest_chunks = LookupTable(latest_loads, ["doc_id", "loaded_at"]).attach(
        chunks, "left_semi"
    )
    return latest_chunks.dropDuplicates(list(CHUNK_KEY)).select(*chunks.columns)
