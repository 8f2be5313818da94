"""End-to-end RAG pipeline that answers plain-text questions from a folder of DOCX files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.documents.indexing import load_uploads
from spokework.operators.inference import Model
from spokework.operators.lookup import LookupTable
from spokework.search import answers
from spokework.search.vector_index import VectorIndex
from spokework.sources import tables


def answer_from_uploads(
    spark: SparkSession,
    folder: str,
    questions: DataFrame,
    database: str,
    index_folder: str,
    embedding_model: Model,
    model: Model,
    system_prompt: str = answers.SHORT_SYSTEM_PROMPT,
    k: int = 4,
) -> DataFrame:
    """Parse, chunk and index all uploads, answer the questions, and return the citations.

    Writes the ``load_uploads`` tables and an ``answers`` table to ``database``. Each run overwrites
    these tables and the vector index, which later jobs can also query. See ``build_citations`` for
    the output format.
    """
    index = VectorIndex(spark, index_folder)
    answers_table = f"{database}.answers"
    index.build(load_uploads(spark, folder, database).chunks, embedding_model)
    answers_df = answers.answer_text_questions(
        questions, index, embedding_model, model, system_prompt, k
    )
    tables.replace_table(answers_df, answers_table)
    return build_citations(spark.table(answers_table), index.entries())


def build_citations(answers_df: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each answer to the chunks it cites, and append the uncited chunks.

    Returns one row per question and retrieved chunk. A question with no hits gets one row with
    null chunk columns, and a chunk that was never retrieved gets one with null question columns.
    """
    passages = chunks.select(*CHUNK_KEY, "chunk_text")
    citations = answers_df.select(
        "question_id", "status", "answer", F.inline_outer("cited")
    )
    joined = LookupTable(passages, CHUNK_KEY, stored=True).attach(citations)
    cited_keys = LookupTable(citations.select(*CHUNK_KEY).distinct(), CHUNK_KEY)
    uncited = cited_keys.attach(passages, "left_anti", unique=True)
    return joined.select(*citations.columns, "chunk_text").unionByName(
        uncited, allowMissingColumns=True
    )
