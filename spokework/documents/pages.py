"""Extract Markdown pages from DOCX files or from a layout parser's JSON output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions import variants
from spokework.functions.text import remove_whitespace
from spokework.plans.batches import limit_arrow_batch_size
from spokework.plans.reuse import with_column_no_pushdown
from spokework.schemas import LOAD_TIMESTAMP_COLUMN
from spokework.sources.docx import PAGE_BREAK, parse_docx_body
from spokework.sources.loads import append_or_quarantine

PAGE_COLUMNS = {
    "doc_id": "string",
    "page_index": "int",
    "file_name": "string",
    "page_count": "int",
    "bare_text": "string",
    "page_md": "string",
    **LOAD_TIMESTAMP_COLUMN,
}

PARSED_PAGE_COLUMNS = {
    "file_path": "string",
    "array_position": "int",
    "page_index": "int",
    "page_md": "string",
    "page_count": "int",
    **LOAD_TIMESTAMP_COLUMN,
}


def split_documents(documents: DataFrame, *, page_split: bool = True) -> DataFrame:
    """Parse the DOCX ``content`` column into one row per page.

    An unreadable document produces a single row with a rejection ``reason``. Pages are split only
    at explicit page breaks; if ``page_split`` is false, each document is a single page.
    ``bare_text`` is the page text with markup and whitespace removed.
    """
    text_cols = [F.col("body.plain"), F.col("body.markdown")]
    if not page_split:
        text_cols = [
            F.replace(col, F.lit(PAGE_BREAK), F.lit("\n")) for col in text_cols
        ]
    plain, markdown = (F.split(col, PAGE_BREAK) for col in text_cols)
    parsed = documents.select(
        "doc_id", "file_name", parse_docx_body(F.col("content")).alias("body")
    )
    paginated = parsed.select(
        "doc_id",
        "file_name",
        "body.reason",
        F.arrays_zip(plain.alias("plain"), markdown.alias("markdown")).alias("pages"),
    ).withColumn("page_count", F.array_size("pages"))
    bare_text = remove_whitespace(F.col("page.plain"))
    page_md = F.when(bare_text == "", "").otherwise(
        F.btrim("page.markdown", F.lit("\n"))
    )
    return paginated.select(
        "*", F.posexplode_outer("pages").alias("page_index", "page")
    ).select(
        "doc_id",
        "page_index",
        "file_name",
        "page_count",
        bare_text.alias("bare_text"),
        page_md.alias("page_md"),
        "reason",
    )


def load_pages(documents: DataFrame, table: str) -> None:
    """Append document pages to ``table``; quarantine unreadable files in ``<table>_rejected``."""
    pages = split_documents(documents)
    with limit_arrow_batch_size(documents.sparkSession):
        append_or_quarantine(pages, table, PAGE_COLUMNS, origin=["doc_id", "file_name"])


def flatten_parser_results(results: DataFrame) -> DataFrame:
    """Explode the ``pages`` array in the JSON ``content`` column into one row per page.

    A result with no readable pages produces a single row with a rejection ``reason``.
    Double-encoded JSON is unwrapped once, and each page is parsed as a separate variant. Evaluate
    the returned DataFrame inside ``variants.allow_duplicate_json_keys``.
    """
    unwrapped = with_column_no_pushdown(
        results, "sent", F.expr(variants.unwrap_json_string("content"))
    )

    def parse_if_valid(schema: str) -> str:
        parsed = variants.parse_fields("sent", schema)
        return f"if({variants.is_valid_json('sent')}, {parsed}, NULL)"

    documents = with_column_no_pushdown(
        unwrapped,
        "result",
        F.expr(parse_if_valid("metadata variant, pages array<variant>")),
    ).selectExpr(
        "file_path",
        f"""CASE WHEN sent IS NULL THEN 'malformed JSON'
                 WHEN result.pages IS NULL AND size({parse_if_valid("pages array<string>")}.pages) > 0
                 THEN '{variants.VARIANT_LIMIT_ERROR}' ELSE 'no pages' END AS failure""",
        f"{variants.extract_field('result.metadata', 'pageCount', 'int')} AS page_count",
        "result.pages",
    )
    pages = documents.selectExpr(
        "*", "posexplode_outer(pages) AS (array_position, page)"
    )
    return pages.selectExpr(
        "file_path",
        "array_position",
        f"{variants.extract_field('page', 'index', 'int')} AS page_index",
        f"{variants.extract_field('page', 'content')} AS page_md",
        "page_count",
        "if(array_position IS NULL, failure, NULL) AS reason",
    )


def load_parser_results(results: DataFrame, table: str) -> None:
    """Append parsed pages to ``table``; quarantine files with no pages in ``<table>_rejected``."""
    pages = flatten_parser_results(results)
    with variants.allow_duplicate_json_keys(results.sparkSession):
        append_or_quarantine(pages, table, PARSED_PAGE_COLUMNS, origin=["file_path"])
