"""Search and question-answering jobs over the chunks and questions in ``data_dir``."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY, get_latest_chunks
from spokework.functions.text import display_text, has_text
from spokework.functions.times import timestamp_ntz_literal
from spokework.operators.inference import Model, fingerprint_model
from spokework.plans.workspace import checkpoint, new_scratch_path
from spokework.search import answers
from spokework.search.cells import cluster_chunks
from spokework.search.latent import LatentSpace
from spokework.search.term_index import (
    StoredTermIndex,
    TermIndex,
    build_index,
    count_terms,
)
from spokework.search.vector_index import VectorIndex
from spokework.search.vectors import (
    DIMENSIONS,
    VectorCorpus,
    make_stub_embedding_model,
    normalized_embedding,
    with_embedding,
)
from spokework.sources.datasets import read_table
from spokework.sources.snapshots import SnapshotStore


def build_search_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a TF-IDF index of the current chunks and return one posting per chunk and term."""
    index = StoredTermIndex(spark, folder or new_scratch_path(spark, "term_index"))
    return index.build(_chunks(spark, data_dir)).postings()


def refresh_search_index(
    spark: SparkSession,
    data_dir: str,
    built_at: date = date(2019, 3, 1),
    freshness: timedelta = timedelta(hours=5),
    folder: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Refresh the TF-IDF index in ``folder`` and report the action taken for each chunk.

    If the index does not exist, it is first built as of ``built_at``.
    """
    index = StoredTermIndex(spark, folder or new_scratch_path(spark, "term_index"))
    if not index.exists():
        index.build(
            _chunks(spark, data_dir, built_at), datetime.combine(built_at, time())
        )
    return index.refresh(_chunks(spark, data_dir), freshness, now)


def term_search(
    spark: SparkSession, data_dir: str, k: int = 5, index_folder: str | None = None
) -> DataFrame:
    """Return the top ``k`` chunks per question by TF-IDF cosine, using a stored index if given."""
    return _load_or_build_term_index(spark, data_dir, index_folder).search(
        _read_questions(spark, data_dir), k
    )


def quote_best_chunk(
    spark: SparkSession, data_dir: str, index_folder: str | None = None
) -> DataFrame:
    """Answer questions without a model by quoting the top chunk, or abstain if none matches."""
    index = _load_or_build_term_index(spark, data_dir, index_folder)
    return answers.extract_answers(_read_questions(spark, data_dir), index)


def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    model: Model = make_stub_embedding_model(),
    folder: str | None = None,
) -> DataFrame:
    """Store a unit vector per current chunk. Reruns in the same folder embed only new texts."""
    chunks = _chunks(spark, data_dir).select(*CHUNK_KEY, "chunk_text")
    embedded = with_embedding(
        chunks, F.col("chunk_text"), model, folder and f"{folder}/_memo"
    )
    store = SnapshotStore(spark, folder or new_scratch_path(spark, "chunk_vectors"))
    return store.write(
        embedded.select(*CHUNK_KEY, normalized_embedding(), "error")
    ).drop("error")


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    model: Model = make_stub_embedding_model(DIMENSIONS),
    folder: str | None = None,
) -> DataFrame:
    """Embed the current chunks into a stored vector index and return each chunk's cell or error."""
    index = VectorIndex(spark, folder or new_scratch_path(spark, "vector_index"))
    index.build(_chunks(spark, data_dir), model)
    return index.entries().select(*CHUNK_KEY, "cell", "error")


def refresh_vector_index(
    spark: SparkSession,
    data_dir: str,
    model: Model = make_stub_embedding_model(DIMENSIONS),
    built_at: date = date(2019, 3, 1),
    freshness: timedelta = timedelta(hours=5),
    folder: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Refresh the vector index in ``folder`` and report the action taken for each chunk.

    Only new texts are embedded. If the index does not exist, it is first built as of ``built_at``.
    """
    index = VectorIndex(spark, folder or new_scratch_path(spark, "vector_index"))
    if not index.exists():
        index.build(
            _chunks(spark, data_dir, built_at),
            model,
            datetime.combine(built_at, time()),
        )
    return index.refresh(_chunks(spark, data_dir), model, freshness, now)


def vector_search(
    spark: SparkSession, data_dir: str, k: int = 5, index_folder: str | None = None
) -> DataFrame:
    """Return the ``k`` nearest chunks per question by embedding, using a stored index if given."""
    corpus = _load_vector_corpus(spark, data_dir, index_folder, ["chunk_text"])
    return corpus.search(_read_questions(spark, data_dir), k).drop("keyword")


def search_filtered(
    spark: SparkSession, data_dir: str, k: int = 5, index_folder: str | None = None
) -> DataFrame:
    """Return the ``k`` nearest chunks per question, restricted to its ``page_filter`` if set."""
    corpus = _load_vector_corpus(spark, data_dir, index_folder, [])
    hits = corpus.search(
        _read_questions(spark, data_dir), k, {"page_filter": "page_index"}
    )
    return hits.drop(*answers.CONTEXT_ATTRIBUTES)


def approx_vector_search(
    spark: SparkSession, data_dir: str, k: int = 5, folder: str | None = None
) -> DataFrame:
    """Index existing chunk embeddings and return each question's approximate nearest neighbours."""
    index = VectorIndex(spark, folder or new_scratch_path(spark, "vector_index"))
    index.build(_chunks(spark, data_dir))
    return index.search_nearly(_read_questions(spark, data_dir), k)


def cluster_chunk_vectors(
    spark: SparkSession, data_dir: str, k: int = 16, folder: str | None = None
) -> DataFrame:
    """Cluster the chunk embeddings with k-means and store the centroids and assignments."""
    return cluster_chunks(
        _chunks(spark, data_dir), folder or new_scratch_path(spark, "chunk_cells"), k
    )


def learn_text_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fit LSA embeddings on the chunks and use them to find each question's nearest chunks."""
    index = build_index(_chunks(spark, data_dir))
    chunks = index.weigh(index.entries, CHUNK_KEY, F.col("counts"))
    chunks = checkpoint(chunks.select(*CHUNK_KEY, "chunk_text", "terms"))
    path = new_scratch_path(spark, "latent_space")
    LatentSpace.fit(chunks).save(spark, path)
    lsa_model = LatentSpace.load(spark, path)
    questions = _read_questions(spark, data_dir).select("question_id", "question")
    embedded_questions = lsa_model.embed(
        index.weigh(questions, ["question_id"], count_terms(F.col("question")))
    )
    corpus = VectorCorpus(lsa_model.embed(chunks), ["chunk_text"])
    return corpus.search(
        checkpoint(embedded_questions.select(*questions.columns, "embedding")), k
    )


def search_results_json(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each question's ranked hits as a JSON search response."""
    columns = ["chunk_text", "chunk_index", "page_index"]
    hits = vector_search(spark, data_dir, k)
    top_hit = F.get("found", 0)
    return answers.with_json_response(
        _read_questions(spark, data_dir), hits, columns
    ).select(
        "question_id",
        "hits",
        top_hit["chunk_text"].alias("first_text"),
        top_hit["page_index"].alias("first_page_index"),
        "response",
    )


def assemble_context(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Concatenate each question's nearest chunks into a single context string."""
    return _retrieve_contexts(spark, data_dir, k).select(
        "question_id", "hits", "context"
    )


def build_rag_prompt(
    spark: SparkSession,
    data_dir: str,
    system_prompt: str = answers.SHORT_SYSTEM_PROMPT,
    k: int = 4,
) -> DataFrame:
    """Build each final prompt from the system prompt, the question and the retrieved context."""
    prompts = answers.with_prompt(_retrieve_contexts(spark, data_dir, k), system_prompt)
    return prompts.select("question_id", "has_context", "final_prompt")


def rag_answer(
    spark: SparkSession,
    data_dir: str,
    model: Model = fingerprint_model(),
    system_prompt: str = answers.SHORT_SYSTEM_PROMPT,
    k: int = 4,
    folder: str | None = None,
    index_folder: str | None = None,
) -> DataFrame:
    """Answer each question with a model, using its nearest chunks, and store the records."""
    questions = _read_questions(spark, data_dir)
    corpus = _load_vector_corpus(spark, data_dir, index_folder)
    memo_folder = folder and f"{folder}/_memo"
    records = answers.answer_questions(
        questions, corpus, model, system_prompt, k, None, memo_folder
    )
    snapshot = SnapshotStore(spark, folder or new_scratch_path(spark, "answers")).write(
        records
    )
    return snapshot.select(
        "question_id",
        "question",
        "status",
        "model",
        "context",
        "final_prompt",
        "answer",
    )


def answer_from_index(
    spark: SparkSession,
    data_dir: str,
    embedding_model: Model = make_stub_embedding_model(DIMENSIONS),
    model: Model = fingerprint_model(),
    system_prompt: str = answers.SHORT_SYSTEM_PROMPT,
    k: int = 4,
    folder: str | None = None,
    index_folder: str | None = None,
) -> DataFrame:
    """Answer plain-text questions from a stored vector index and cite the sources.

    If ``index_folder`` is not given, ``build_vector_index`` runs first. The chunks table is not
    read once the index exists.
    """
    if index_folder is None:
        index_folder = new_scratch_path(spark, "vector_index")
        build_vector_index(spark, data_dir, embedding_model, index_folder)
    questions = _read_questions(spark, data_dir)
    index = VectorIndex(spark, index_folder)
    memo_folder = folder and f"{folder}/_memos"
    records = answers.answer_text_questions(
        questions, index, embedding_model, model, system_prompt, k, memo_folder
    )
    snapshot = SnapshotStore(spark, folder or new_scratch_path(spark, "answers")).write(
        records
    )
    return snapshot.select(
        "question_id", "status", "hits", answers.sources(), "final_prompt", "answer"
    )


def generate_grounded_answers(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    k: int = 4,
    folder: str | None = None,
) -> DataFrame:
    """Generate Japanese answers from the excerpts with a language model and flag abstentions."""
    records = rag_answer(
        spark, data_dir, model, answers.SUPPORT_SYSTEM_PROMPT, k, folder
    )
    answer = F.when(F.col("status") == "answered", display_text(F.col("answer")))
    abstained = answer.contains(answers.ABSTENTION_MESSAGE).alias("abstained")
    return records.select(
        "question_id", "question", "status", abstained, answer.alias("answer")
    )


def _chunks(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    all_chunks = read_table(spark, data_dir, "terms_chunks")
    return get_latest_chunks(
        all_chunks.where(F.col("loaded_at") < timestamp_ntz_literal(as_of))
        if as_of
        else all_chunks
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _load_or_build_term_index(
    spark: SparkSession, data_dir: str, index_folder: str | None
) -> TermIndex:
    if index_folder is not None:
        return StoredTermIndex(spark, index_folder).load()
    return build_index(_chunks(spark, data_dir))


def _load_vector_corpus(
    spark: SparkSession,
    data_dir: str,
    index_folder: str | None = None,
    attributes: Sequence[str] = answers.CONTEXT_ATTRIBUTES,
) -> VectorCorpus:
    if index_folder is not None:
        return VectorIndex(spark, index_folder).corpus()
    return VectorCorpus(_chunks(spark, data_dir), attributes)


def _retrieve_contexts(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    questions = _read_questions(spark, data_dir).where(has_text(F.col("question")))
    return answers.with_context(
        questions, _load_vector_corpus(spark, data_dir).search(questions, k)
    )
