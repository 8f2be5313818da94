"""Tests for review jobs with no SQL equivalent, and for the persisted output of the other jobs."""

import hashlib
import json
from collections import defaultdict
from datetime import date, datetime
from statistics import correlation, mean

import pytest

from spokework.operators.inference import Model
from spokework.reviews import duckdb_sql, queries
from spokework.reviews.replies import ReplyTemplate, with_replies
from spokework.reviews.topics import CATEGORIES, OTHER_CATEGORY
from spokework.reviews.translation import Translator, translate_with_model
from spokework.sources.snapshots import SnapshotStore
from tests.support import assert_same_rows, make_input_df


def _make_review_rows(*texts, **columns):
    return [
        {"review_id": n, "review_text": text, **columns} for n, text in enumerate(texts)
    ]


def test_batch_complete_reports_status_per_review(spark, data_dir, given):
    def get_expected_result(text):
        if text is None:
            return "skipped", None, False
        if len(prompt := f"Keywords: {text}") > 200:
            return "failed", None, True
        return "ok", hashlib.sha256(prompt.encode()).hexdigest(), False

    completions = queries.batch_complete(spark, data_dir).collect()
    expected = [
        (r["review_id"], *get_expected_result(r["review_text"]))
        for r in given["reviews"]
    ]
    assert_same_rows([(*row[:3], bool(row.error)) for row in completions], expected)


def test_request_json_round_trips_prompts(spark, data_dir, given):
    rows = {
        row.review_id: row
        for row in queries.format_review_prompts(spark, data_dir).collect()
    }
    assert len(rows) == len(given["reviews"])
    for review in given["reviews"]:
        row, title, text = (
            rows[review["review_id"]],
            review["review_title"],
            review["review_text"],
        )
        if title is None or text is None:
            assert row.prompt is None and row.request is None
            continue
        assert (
            row.prompt == f"Is this review about pricing? Title: {title} Text: {text}"
        )
        assert json.loads(row.request) == {
            "id": review["review_id"],
            "prompt": row.prompt,
            "choices": ["yes", "no"],
            "rating": review["rating"],
            "options": {"strict": True},
        }


def test_reply_lines_depend_on_tone_and_category(spark, data_dir, duck):
    replies = queries.draft_replies(spark, data_dir).collect()
    tone = (
        "CASE sentiment_score < 0 WHEN true THEN 'apology' WHEN false THEN 'thanks' END"
    )
    expected = duck.sql(
        f"SELECT review_id, category, {tone} FROM ({duckdb_sql.ENRICH_REVIEWS})"
    )
    assert_same_rows([row[:3] for row in replies], expected.fetchall())
    assert all((row.auto_reply is None) == (row.category is None) for row in replies)
    drafts = {
        (None, r.tone, r.category): r.auto_reply.split("\n") for r in replies if r.tone
    }
    assert all(len(lines) == 3 and all(lines) for lines in drafts.values())
    for line_index in range(3):
        pairs = {(key[line_index], lines[line_index]) for key, lines in drafts.items()}
        assert len(pairs) == len(dict(pairs)) == len({line for _, line in pairs})


def test_replies_use_custom_template(spark):
    enriched_df = spark.sql(
        "VALUES ('x', -1D), ('y', 0D) AS t(category, sentiment_score)"
    )
    template = ReplyTemplate("Hi.", "Thanks.", "Sorry.", {"x": "We fix x."}, "We try.")
    replies_df = with_replies(enriched_df, template).select("auto_reply")
    assert_same_rows(
        replies_df, [("Hi.\nSorry.\nWe fix x.",), ("Hi.\nThanks.\nWe try.",)]
    )


def test_approx_distinct_text_count_is_within_tolerance(spark, make_tables, given):
    reviews = given["reviews"] + _make_review_rows(
        *map(str, range(60_000)), "", review_date=None
    )
    texts = defaultdict(list)
    for review in reviews:
        if review["review_text"] is not None:
            month = (
                f"{review['review_date']:%Y-%m}" if review["review_date"] else "unknown"
            )
            texts[month].append(review["review_text"])
            texts["all"].append(review["review_text"])
    estimates = queries.estimate_model_calls(
        spark, make_tables(reviews=reviews)
    ).collect()
    assert {row.period: row.num_reviews for row in estimates} == {
        p: len(texts[p]) for p in texts
    }
    for row in estimates:
        assert row.distinct_texts == pytest.approx(
            len(set(texts[row.period])), rel=0.02, abs=1
        )


def test_model_backfills_translation_memory_misses(spark, make_tables, tmp_path):
    metadata = {"src": "ja", "dst": "en", "updated_at": datetime(2019, 1, 1)}
    memory = [{"source_text": "あ。", "target_text": "A.", **metadata}]
    reviews = _make_review_rows("あ。い。", "い。")
    input_dir = make_tables(reviews=reviews, translations=memory)
    queries.translate_reviews(spark, input_dir, str(tmp_path))
    misses_df = SnapshotStore(spark, str(tmp_path)).read("untranslated")
    assert_same_rows(misses_df, [("い。", 2)])
    backfill_df = translate_with_model(
        misses_df, Model("fixed", lambda prompts: ["I."] * len(prompts))
    )
    translator = Translator(
        make_input_df(spark, "translations", memory).unionByName(backfill_df)
    )
    translated_df = translator.translate(make_input_df(spark, "reviews", reviews))
    assert_same_rows(
        translated_df.select("text_en", "missed_sentences"), [("A. I.", []), ("I.", [])]
    )


def test_large_review_is_scored_without_truncation(spark, make_tables):
    terms = [
        {"term": "good", "kind": "sentiment", "weight": 1},
        {"term": "not", "kind": "negator"},
    ]
    text = "The bike was good. " * 75_000 + "The app was not good. " * 25_000
    scored_df = queries.sentiment_score(
        spark, make_tables(reviews=_make_review_rows(text), review_terms=terms)
    )
    assert_same_rows(scored_df, [(0, 0.5, 100_000)])


def test_enrichment_with_duplicate_review_ids_is_not_published(
    spark, make_tables, tmp_path
):
    queries.enrich_reviews(
        spark, make_tables(reviews=_make_review_rows("kept")), str(tmp_path)
    )
    with pytest.raises(ValueError, match="repeated"):
        queries.enrich_reviews(
            spark, make_tables(reviews=_make_review_rows("twice") * 2), str(tmp_path)
        )
    assert SnapshotStore(spark, str(tmp_path)).read().first().text_en == "kept"


def test_model_generates_three_texts_per_review(spark, make_tables):
    # Stub model that echoes the first and last word of each prompt.
    def echo(prompts):
        if any(
            prompt.startswith("Write") and prompt.endswith("rude") for prompt in prompts
        ):
            raise RuntimeError("refused")
        return [f"{prompt.split()[0]} {prompt.split()[-1]}" for prompt in prompts]

    input_dir = make_tables(reviews=_make_review_rows("fine", "rude", None))
    generated_df = queries.generate_review_texts(spark, input_dir, Model("echo", echo))
    assert_same_rows(
        generated_df.select(
            "review_text", "extracted_word", "text_en", "auto_reply", "errors"
        ),
        [
            ("fine", "List fine", "Translate fine", "Write fine", []),
            ("rude", "List rude", "Translate rude", None, ["RuntimeError: refused"]),
            (None, None, None, None, []),
        ],
    )


def test_filter_retains_ambiguous_responses_with_error(spark, make_tables):
    # Stub model that returns the review text as its response.
    echo_model = Model(
        "parrot", lambda batch: [p.split("Review: ")[1].split("\n")[0] for p in batch]
    )
    input_dir = make_tables(
        reviews=_make_review_rows(
            "**Yes**, it does", "はい。", "No.", "Nothing clear", None
        )
    )
    filtered_df = queries.filter_reviews_by_instruction(
        spark, input_dir, "is about {0} prices", echo_model
    )
    assert_same_rows(
        filtered_df.select("review_id", "meets_condition", "error"),
        [
            (0, True, None),
            (1, True, None),
            (3, None, "neither yes nor no: Nothing clear"),
        ],
    )


def test_stub_model_labels_depend_on_text_length(spark, data_dir, duck, given):
    text_en_by_id = dict(
        duck.sql(duckdb_sql.ENRICH_REVIEWS).select("review_id", "text_en").fetchall()
    )
    aspect_labels = ["positive", "negative", "mixed", "neutral", "not mentioned"] * 2

    def get_expected_result(review):
        if review["review_text"] is None:
            return "skipped", None, None, None, False
        source_len = len(review["review_text"])
        en_len = len(text_en_by_id[review["review_id"]])
        category = (
            [*CATEGORIES, OTHER_CATEGORY, None][source_len % 6]
            if source_len <= 200
            else None
        )
        sentiment = en_len % 21 / 10 - 1, "|".join(aspect_labels[en_len % 5 :][:4])
        values = [category, *(sentiment if en_len <= 200 else [None, None])]
        return "failed" if None in values else "ok", *values, None in values

    labelled_rows = queries.label_reviews_by_model(spark, data_dir).collect()
    expected = [
        (review["review_id"], *get_expected_result(review))
        for review in given["reviews"]
    ]
    assert_same_rows([(*row[:5], bool(row.error)) for row in labelled_rows], expected)


def test_custom_labels_are_used_and_invalid_responses_fail_per_row(spark, make_tables):
    # Stub models that select their response based on the review text.
    responses = {
        "a": (1, ["mixed"]),
        "b": (0, []),
        "c": ("high", ["mixed"]),
        "d": 7,
        "e": (0, [[]]),
    }
    classifier = Model(
        "c", lambda texts, labels: [labels[-1] if t < "e" else 5 for t in texts]
    )
    scorer = Model("s", lambda texts, aspects: [responses[text] for text in texts])
    input_dir = make_tables(reviews=_make_review_rows(*responses))
    labelled_df = queries.label_reviews_by_model(
        spark, input_dir, classifier, ("x", "y"), scorer, ("z",)
    )
    failed_rows = [
        (n, "failed", "y" if n < 4 else None, None, None) for n in range(1, 5)
    ]
    assert_same_rows(
        labelled_df.drop("error"), [(0, "ok", "y", 1.0, "mixed"), *failed_rows]
    )


def _get_holdout_rows(spark, sample_dir, predictions_df, is_labelled):
    reviews_df = spark.read.parquet(f"{sample_dir}/reviews.parquet")
    rows = reviews_df.join(predictions_df, "review_id", "left").collect()
    assert len(rows) == reviews_df.count()
    assert len({(row.review_text, row[-1]) for row in rows}) == len(
        {r.review_text for r in rows}
    )
    for row in rows:
        is_before_cutoff = row.review_date is not None and row.review_date < date(
            2019, 3, 1
        )
        assert (row[-1] is None) == (row.review_text is None)
        assert row.in_training == (
            is_before_cutoff and row.review_text is not None and is_labelled(row)
        )
    return [
        r
        for r in rows
        if r.review_text is not None and is_labelled(r) and not r.in_training
    ]


def test_category_model_meets_holdout_accuracy_threshold(spark, sample_dir):
    predictions_df = queries.learn_review_category(spark, sample_dir)
    labels = (*CATEGORIES, OTHER_CATEGORY)
    rows = _get_holdout_rows(
        spark, sample_dir, predictions_df, lambda row: row.staff_category in labels
    )
    assert mean(row.category == row.staff_category for row in rows) >= 0.7


def test_predicted_sentiment_correlates_with_holdout_ratings(spark, sample_dir):
    predictions_df = queries.learn_review_sentiment(spark, sample_dir)
    rows = _get_holdout_rows(
        spark, sample_dir, predictions_df, lambda row: row.rating in range(1, 6)
    )
    assert all(-1 <= row.sentiment_score <= 1 for row in rows)
    assert (
        correlation([r.sentiment_score for r in rows], [r.rating for r in rows]) >= 0.6
    )


@pytest.mark.parametrize(
    ("labels", "category", "score"),
    [
        ({}, OTHER_CATEGORY, 0.0),
        ({"rating": 5, "staff_category": CATEGORIES[2]}, CATEGORIES[2], 1.0),
    ],
    ids=["no labels", "one label"],
)
def test_models_handle_insufficient_training_data(
    spark, make_tables, labels, category, score
):
    input_dir = make_tables(
        reviews=_make_review_rows(
            "app", "", None, review_date=date(2019, 1, 1), **labels
        )
    )
    for query, value in (
        (queries.learn_review_category, category),
        (queries.learn_review_sentiment, score),
    ):
        expected = [
            (0, bool(labels), value),
            (1, bool(labels), value),
            (2, False, None),
        ]
        assert_same_rows(query(spark, input_dir), expected)
