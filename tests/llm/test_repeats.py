"""Tests for substring deduplication, checked against a brute-force n-gram search."""

import hashlib
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spokework.llm import duckdb_sql, queries, repeats
from spokework.llm.parcels import Exchange
from spokework.llm.repeats import remove_duplicate_substrings
from spokework.plans.session import setting
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows


def _assert_matches_brute_force(result_df, texts, width):
    expected = brute_force.remove_repeated_ngrams(texts, width)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = brute_force.words(texts[row.doc_id])
        assert brute_force.words(row.text) == expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected[row.doc_id]),
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        boundaries = [boundary for span in row.removed_spans for boundary in span]
        assert boundaries == sorted(set(boundaries))
        for start, end in reversed(row.removed_spans):
            del words[start:end]
        assert words == expected[row.doc_id]


def test_detects_duplicates_at_every_block_offset_but_not_below_min_length(spark):
    rng, texts = random.Random(1), {}
    for offset in range(27):
        original = generate_random_words(rng, 130)
        texts[offset] = " ".join(original)
        for doc_id, length in (
            (100 + offset, 49),
            (200 + offset, 50),
            (300 + offset, 77),
        ):
            copied = original[offset : offset + length]
            texts[doc_id] = "\n".join(
                generate_random_words(rng, doc_id % 7)
                + copied
                + generate_random_words(rng, 3)
            )
    _assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts)), texts, 50
    )


@pytest.mark.parametrize(
    ("width", "rows_per_batch"), [(1, 3), (7, 1), (8, 5), (11, 10_000)]
)
def test_matches_brute_force_on_two_word_vocabulary(spark, width, rows_per_batch):
    rng = random.Random(width)
    doc_ids = rng.sample(range(-(2**40), 2**40), 70)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(0, 30))) for n in doc_ids}
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch)
    ):
        result_df = remove_duplicate_substrings(
            documents(spark, texts), width, Exchange(buckets=11, fanout=3)
        )
        _assert_matches_brute_force(result_df, texts, width)


def test_ignores_partial_matches_across_documents_and_preserves_whitespace(spark):
    texts = {
        1: "a b c x",
        2: "y b c d",
        3: "a b c d",
        4: " keep\tthis\ny  b\nc d\n\nand this ",
    }
    rows = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, texts), 4).collect()
    }
    assert rows[3].text == "a b c d"
    assert rows[4].text == " keep\tthis\nand this " and rows[4].removed_spans == [
        (2, 6)
    ]


def test_handles_duplicated_edge_case_texts(spark):
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2))
    _assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts)), texts, 50
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "a b c"),
        (6, "c d e"),
        (None, "a b"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "keys", "others", "n_words", "odd.`name"
    )
    result_df = remove_duplicate_substrings(docs_df, 2).drop("removed_spans")
    assert result_df.columns[2:] == [
        "keys",
        "others",
        "odd.`name",
        "n_words",
        "n_removed",
    ]
    expected = [(None, "a b", 2, 0), (5, "a b", 2, 0)] * 2 + [
        (6, "c", 3, 2),
        (6, "c d e", 3, 0),
    ]
    assert_same_rows(
        result_df, [(*row[:2], *["theirs"] * 3, *row[2:]) for row in expected]
    )


def test_repeated_passage_is_shuffled_once_per_batch():
    passage = " ".join(generate_random_words(random.Random(2), 60))
    batch = pa.record_batch({"doc_id": np.arange(500), "text": [passage] * 500})
    (shuffle_batch,) = repeats._DedupSteps(50, Exchange(4)).probe([batch])
    kinds = shuffle_batch["kind"].flatten().to_numpy()
    assert (kinds != repeats._KNOWN).sum() == 2 + 36


def test_sample_digests_match_brute_force_and_duckdb(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, retained in brute_force.remove_repeated_ngrams(texts, 50).items()
        for n_words in [len(brute_force.words(texts[doc_id]))]
    ]
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_same_rows(result_df, expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_matches_sql(result_df, conn, duckdb_sql.SUBSTRING_DEDUP)
