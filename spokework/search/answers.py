"""Build responses, prompts and answers for the support chat from search hits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.functions.text import format_prompt, has_text
from spokework.operators.inference import Model, call_model
from spokework.plans.workspace import checkpoint
from spokework.search.term_index import TermIndex
from spokework.search.vector_index import VectorIndex
from spokework.search.vectors import VectorCorpus

# The prompt template (system prompt, question, excerpts) and its related constants: the excerpt
# separator, the placeholder for an empty context, and the reply for insufficient evidence.
PROMPT_TEMPLATE = "\n\n{0}\n\n[お客様からの質問]\n{1}\n\n[利用規約抜粋]\n{2} \n\n"
EXCERPT_SEPARATOR = "\n\n---\n\n"
NO_CONTEXT_NOTICE = "(該当するコンテキストが見つかりませんでした)"
ABSTENTION_MESSAGE = "手元の情報では断定できません"

SHORT_SYSTEM_PROMPT = "Answer from the excerpts only."
SUPPORT_SYSTEM_PROMPT = (
    "You answer the customers of a bike-share service, in Japanese. Open with thanks. Rely only on "
    "the excerpts from the terms of use, be brief, and number any steps. If the excerpts do not "
    f"settle the question, do not guess; write 「{ABSTENTION_MESSAGE}」."
)
THANK_YOU_MESSAGE = "お問い合わせありがとうございます。"

# The chunk attributes used to build a context.
CONTEXT_ATTRIBUTES = ("chunk_text", "keyword")

# Maps each optional filter column of a question to the chunk column it must equal.
FILTER_COLUMNS = {
    "page_filter": "page_index",
    "chunk_filter": "chunk_index",
    "keyword_filter": "keyword",
}


def with_hits(questions: DataFrame, hits: DataFrame, item: Column) -> DataFrame:
    """Add ``found``, an array with ``item`` for each hit in rank order, and its length ``hits``."""
    ranked_items = F.sort_array(F.collect_list(F.struct("rank", item.alias("item"))))[
        "item"
    ]
    hits_by_question = hits.groupBy("question_id").agg(ranked_items.alias("found"))
    return (
        questions.join(hits_by_question.hint("merge"), "question_id", "left")
        .withColumn("found", F.coalesce("found", F.array()))
        .withColumn("hits", F.size("found"))
    )


def with_json_response(
    questions: DataFrame, hits: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply ``with_hits`` to the given columns and serialize the hits as a JSON ``response``."""
    response = F.to_json(
        F.struct(F.col("found").alias("results")), {"ignoreNullFields": "false"}
    )
    return with_hits(questions, hits, F.struct(*columns)).withColumn(
        "response", response
    )


def with_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add the ``hits`` count, ``context`` and ``cited`` to each question.

    ``context`` concatenates the hit texts in rank order, each under a page and keyword header.
    ``cited`` lists the rank, score and key of each hit.
    """
    labels = [F.concat(F.lit("page_index="), F.col("page_index").cast("string"))]
    if "keyword" in hits.columns:
        labels.append(
            F.concat(F.lit("keyword="), F.nullif(F.col("keyword"), F.lit("")))
        )
    text = F.coalesce("chunk_text", F.lit(""))
    excerpt = format_prompt("[{0}]\n{1}", F.concat_ws(" | ", *labels), text)
    item = F.struct(
        excerpt.alias("excerpt"), F.struct("rank", "score", *CHUNK_KEY).alias("hit")
    )
    context = F.array_join("found.excerpt", EXCERPT_SEPARATOR)
    context_columns = {"context": context, "cited": F.col("found.hit")}
    return with_hits(questions, hits, item).withColumns(context_columns).drop("found")


def with_prompt(
    contexts: DataFrame, system_prompt: str = SHORT_SYSTEM_PROMPT
) -> DataFrame:
    """Add ``has_context`` and ``final_prompt`` to questions with a ``context`` column."""
    excerpts = F.when(F.col("has_context"), F.col("context")).otherwise(
        NO_CONTEXT_NOTICE
    )
    prompt = format_prompt(
        PROMPT_TEMPLATE, F.lit(system_prompt), F.col("question"), excerpts
    )
    flagged = contexts.withColumn("has_context", has_text(F.col("context")))
    return flagged.withColumn("final_prompt", prompt)


def answer_questions(
    questions: DataFrame,
    corpus: VectorCorpus,
    model: Model,
    system_prompt: str = SHORT_SYSTEM_PROMPT,
    k: int = 4,
    filters: Mapping[str, str] | None = None,
    memo_folder: str | None = None,
) -> DataFrame:
    """Retrieve context, build prompts and call the model, returning one record per question.

    ``status`` is ``answered``; ``failed``, with an ``error`` from the model or the input row; or
    ``rejected`` for a blank question, which skips both the search and the model call. The corpus
    must include ``CONTEXT_ATTRIBUTES``. If ``memo_folder`` is set, reruns reuse cached responses.
    """
    upstream_error = (
        F.col("error") if "error" in questions.columns else F.lit(None).cast("string")
    )
    question_columns = [
        name
        for name in ("question_id", "asked_at", "question")
        if name in questions.columns
    ]
    inputs = questions.select(*question_columns, upstream_error.alias("fault"))
    prompts = with_prompt(
        with_context(inputs, corpus.search(questions, k, filters)), system_prompt
    )
    is_valid = has_text(F.col("question"))
    has_no_error = F.col("fault").isNull()
    record_columns = {
        "model": F.lit(model.name),
        "system_prompt": F.lit(system_prompt),
        **{name: F.col(name) for name in ("hits", "cited", "context", "final_prompt")},
    }
    masked_columns = (
        F.when(is_valid & has_no_error, value).alias(name)
        for name, value in record_columns.items()
    )
    records = checkpoint(prompts.select(*inputs.columns, *masked_columns))
    error = F.coalesce("fault", "error")
    status = (
        F.when(~is_valid, "rejected")
        .when(error.isNull(), "answered")
        .otherwise("failed")
    )
    return call_model(
        records, F.col("final_prompt"), model, memo_folder=memo_folder
    ).select(
        *question_columns,
        *record_columns,
        status.alias("status"),
        F.expr("response AS answer"),
        error.alias("error"),
    )


def answer_text_questions(
    questions: DataFrame,
    index: VectorIndex,
    embedding_model: Model,
    model: Model,
    system_prompt: str = SHORT_SYSTEM_PROMPT,
    k: int = 4,
    memo_folder: str | None = None,
) -> DataFrame:
    """Run ``answer_questions`` on plain-text questions, using only a stored index.

    Questions are embedded with the model that built the index. Any ``FILTER_COLUMNS`` present in
    ``questions`` are applied as search filters.
    """
    filters = {
        filter_col: chunk_col
        for filter_col, chunk_col in FILTER_COLUMNS.items()
        if filter_col in questions.columns
    }
    memo_folders = [
        memo_folder and f"{memo_folder}/{name}" for name in ("embeddings", "replies")
    ]
    embedded = index.embed_questions(questions, embedding_model, memo_folders[0])
    return answer_questions(
        embedded, index.corpus(), model, system_prompt, k, filters, memo_folders[1]
    )


def sources() -> Column:
    """Format a record's cited chunks as ``doc_id:page_index:chunk_index``, joined by ``|``."""
    keys = F.transform(
        "cited", lambda hit: F.concat_ws(":", *(hit[name] for name in CHUNK_KEY))
    )
    return F.array_join(keys, "|").alias("sources")


def extract_answers(questions: DataFrame, index: TermIndex) -> DataFrame:
    """Answer each non-blank question with its top-ranked chunk, or abstain if none matches."""
    top_hits = index.search(questions, k=1, attributes=["chunk_text"])
    valid_questions = questions.where(has_text(F.col("question"))).select("question_id")
    return valid_questions.join(top_hits.hint("merge"), "question_id", "left").select(
        "question_id",
        F.col("rank").isNull().alias("abstained"),
        *CHUNK_KEY,
        F.col("chunk_text").alias("evidence"),
        F.concat(
            F.lit(f"{THANK_YOU_MESSAGE}\n"),
            F.coalesce("chunk_text", F.lit(ABSTENTION_MESSAGE)),
        ).alias("answer"),
    )
