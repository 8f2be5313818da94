"""Document jobs over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents import pages, uploads
from spokework.documents.answering import answer_from_uploads
from spokework.documents.chunks import CHUNK_KEY, get_latest_chunks, load_chunks
from spokework.documents.indexing import index_uploads
from spokework.documents.splitters import MarkdownSplitter, SeparatorSplitter, Splitter
from spokework.loading.stages import read_staged_files
from spokework.operators.inference import Model, fingerprint_model
from spokework.operators.ranking import with_row_numbers
from spokework.plans.sizing import rebalance_small_input
from spokework.plans.workspace import new_scratch_path
from spokework.search.vectors import DIMENSIONS, make_stub_embedding_model
from spokework.sources import tables
from spokework.sources.datasets import read_table


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search index from the uploaded documents and return a per-file report."""
    database = tables.create_scratch_database(spark, "terms")
    return index_uploads(
        spark,
        _stage_documents(spark, data_dir),
        database,
        new_scratch_path(spark, "term_index"),
    )


def files_to_answers(
    spark: SparkSession,
    data_dir: str,
    embedding_model: Model = make_stub_embedding_model(DIMENSIONS),
    model: Model = fingerprint_model(),
    index_folder: str | None = None,
) -> DataFrame:
    """Run the RAG pipeline on the uploads and return each answer with its cited passages."""
    return answer_from_uploads(
        spark,
        _stage_documents(spark, data_dir),
        read_table(spark, data_dir, "questions"),
        tables.create_scratch_database(spark, "terms"),
        index_folder or new_scratch_path(spark, "vector_index"),
        embedding_model,
        model,
    )


def scan_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded documents from their folder and fingerprint them."""
    return uploads.fingerprint_documents(
        uploads.read_documents(spark, _stage_documents(spark, data_dir))
    )


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the DOCX files and load them into a table of Markdown pages."""
    table = f"{tables.create_scratch_database(spark, 'terms')}.pages"
    pages.load_pages(
        rebalance_small_input(read_table(spark, data_dir, "terms_files")), table
    )
    return spark.table(table).drop("loaded_at")


def load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged layout parser results and load them into a table of pages."""
    table = f"{tables.create_scratch_database(spark, 'terms')}.parsed_pages"
    pages.load_parser_results(
        rebalance_small_input(read_staged_files(spark, data_dir, "parsed")), table
    )
    return spark.table(table)


def chunk_pages(
    spark: SparkSession, data_dir: str, size: int = 300, overlap: int = 30
) -> DataFrame:
    """Split the Markdown pages at natural boundaries and load the chunks into a table."""
    return _build_chunks_table(spark, data_dir, MarkdownSplitter(size, overlap))


def chunk_pages_by_separators(
    spark: SparkSession,
    data_dir: str,
    size: int = 300,
    overlap: int = 30,
    separators: tuple[str, ...] = SeparatorSplitter.separators,
) -> DataFrame:
    """Split the pages on separators in priority order and load the chunks into a table."""
    return _build_chunks_table(
        spark, data_dir, SeparatorSplitter(size, overlap, tuple(separators))
    )


def chunks_in_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the latest chunks in reading order, across the corpus and within each document."""
    chunks = get_latest_chunks(read_table(spark, data_dir, "terms_chunks"))
    numbered = with_row_numbers(
        chunks.select(*CHUNK_KEY, "chunk_text"),
        CHUNK_KEY,
        "corpus_position",
        "doc_position",
    )
    doc_position = F.col("doc_position").cast("int")
    return numbered.select(*CHUNK_KEY, "corpus_position", doc_position, "chunk_text")


def _stage_documents(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "uploads")
    uploads.upload_documents(read_table(spark, data_dir, "terms_files"), folder)
    return folder


def _build_chunks_table(
    spark: SparkSession, data_dir: str, splitter: Splitter
) -> DataFrame:
    table = f"{tables.create_scratch_database(spark, 'terms')}.chunks"
    load_chunks(
        rebalance_small_input(read_table(spark, data_dir, "terms_pages")),
        table,
        splitter,
    )
    return spark.table(table).drop("loaded_at")
