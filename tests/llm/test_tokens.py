"""Tests for the tokenizer, shuffled training shards and length bucketing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from spokework.llm import length_buckets
from spokework.llm.feistel import FeistelPermutation
from spokework.llm.length_buckets import (
    form_batches,
    optimal_boundaries,
    split_sequences,
)
from spokework.llm.tokenizer import SPLIT_PATTERN
from spokework.llm.training_order import Layout, read_sequences, write_training_shards
from spokework.plans.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

_TEXT_FRAGMENTS = [
    *"aZs1.'é×ß字𠮷 \n\t\x01\x1c\x85 　",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
_TEXT_STRATEGY = st.none() | st.lists(
    st.sampled_from(_TEXT_FRAGMENTS), max_size=25
).map("".join)
_HISTOGRAM_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9
)


@pytest.fixture(scope="module")
def published(tokenizer):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: [*encoding.encode_ordinary(text or ""), tokenizer.end_of_text]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, int(rng.expovariate(0.03))))
        for _ in range(300)
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS[:-2], *texts, "again " * 3_000]),
        (None, "no id"),
        (4, "ONE"),
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=1))
def test_token_ids_match_tiktoken(tokenizer, published, texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    tokens, offsets = tokenizer.encode(column)
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == [
        *map(published, texts)
    ]
    assert tokenizer.count(column).tolist() == np.diff(offsets).tolist()


@pytest.mark.parametrize("unit", ["x", " ", "字", "!"])
def test_long_single_character_run_round_trips(tokenizer, unit):
    tokens, _ = tokenizer.encode(pa.array([unit * 300_000]))
    assert tokenizer.decode(tokens).decode() == unit * 300_000


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permuted = FeistelPermutation(size, "k").forward(np.arange(size))
    assert sorted(permuted) == list(range(size))
    assert FeistelPermutation(size, "k").backward(permuted).tolist() == list(
        range(size)
    )
    with pytest.raises(ValueError):
        FeistelPermutation(size, "k").forward([size])


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    first, second = (
        FeistelPermutation(10**12, key).forward(np.arange(5_000)) for key in "ab"
    )
    for a, b in ((first, second), (first[1:], first[:-1]), (first, np.arange(5_000))):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, tokenizer, published, rows, tmp_path
):
    (tmp_path / "in").mkdir()
    for file_index, file_rows in enumerate((rows[:100], rows[100:])):
        arrow_table = pa.Table.from_pylist(
            [{"doc_id": n, "text": text} for n, text in file_rows]
        )
        pq.write_table(
            arrow_table, tmp_path / "in" / f"{file_index}.parquet", row_group_size=20
        )

    def write_shards(name):
        docs_df = add_conflicting_columns(
            spark.read.parquet(f"{tmp_path}/in"), "slot", "split", "tokens"
        )
        return write_training_shards(
            docs_df, f"{tmp_path}/{name}", tokenizer, "k", 64, 100
        )

    index = write_shards("one").collect()
    shard_dir = f"{tmp_path}/one"
    stream = [token for _, text in rows for token in published(text)]
    layout = Layout.read(shard_dir)
    assert layout.n_tokens == len(stream) and layout.n_shards > 3
    unshuffled = np.reshape(
        stream + [tokenizer.end_of_text] * (-len(stream) % 64), (-1, 64)
    )
    shuffled = unshuffled[
        FeistelPermutation(len(unshuffled), "k").backward(np.arange(len(unshuffled)))
    ]
    for first_slot in (0, 100, 157, len(shuffled)):
        actual = [
            sequence.tolist() for sequence in read_sequences(shard_dir, first_slot)
        ]
        assert actual == shuffled[first_slot:].tolist()

    shards = [path.read_bytes() for path in sorted((tmp_path / "one").glob("*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {100 * layout.stride}
    assert sum(entry.n_tokens for entry in index) == unshuffled.size
    encoded = {doc_id: published(text) for doc_id, text in rows}
    for entry in (entry for entry in index if entry.doc_position is not None):
        stored_tokens = np.frombuffer(
            shards[entry.shard], layout.dtype, entry.n_tokens, entry.byte_offset
        )
        assert (
            stored_tokens.tolist()
            == encoded[entry.doc_id][entry.doc_position :][: entry.n_tokens]
        )
        assert zlib.crc32(stored_tokens) == entry.crc32

    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        assert_same_rows(write_shards("other"), index)
    assert [
        path.read_bytes() for path in sorted((tmp_path / "other").glob("*.bin"))
    ] == shards
    with pytest.raises(AnalysisException, match="exists"):
        write_shards("one")


@settings(max_examples=300, deadline=None, database=None)
@given(_HISTOGRAM_STRATEGY, st.integers(1, 5))
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    actual = optimal_boundaries(histogram, n_buckets)
    assert actual == sorted(set(actual)) and len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*candidate, max_length]) for candidate in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(
    spark, tokenizer, published, rows, monkeypatch
):
    monkeypatch.setattr(length_buckets, "_LANE_TOKENS", 700)
    docs_df = add_conflicting_columns(documents(spark, rows), "bucket", "n_tokens")
    sequences_df = split_sequences(docs_df, tokenizer, max_length=128)
    batched_rows = form_batches(
        add_conflicting_columns(sequences_df, "lane"), buckets=4, token_budget=500
    ).collect()

    actual_sequences = [
        (*row[:2], np.frombuffer(row.tokens, tokenizer.dtype).tolist())
        for row in batched_rows
    ]
    encoded = [(doc_id, published(text)) for doc_id, text in rows]
    expected_sequences = [
        (n, i // 128, ids[i : i + 128])
        for n, ids in encoded
        for i in range(0, len(ids), 128)
    ]
    assert_same_rows(actual_sequences, expected_sequences)

    boundaries = optimal_boundaries(Counter(row.n_tokens for row in batched_rows), 4)
    batches = defaultdict(list)
    for row in batched_rows:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.bucket].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, bucket), row_indices in batches.items():
        assert sorted(row_indices) == list(range(len(row_indices)))
        free_slots = 500 // boundaries[bucket] - len(row_indices)
        assert (
            free_slots == 0 or free_slots > 0 and (batch_id + 1, bucket) not in batches
        )

    rebatched_df = form_batches(
        sequences_df.repartition(3), buckets=4, token_budget=500
    )
    assert_same_rows(rebatched_df, batched_rows)
    padded_batches = sorted(
        length_buckets.pad_batches(rebatched_df, tokenizer).collect()
    )
    for row, (*_, ids) in zip(batched_rows, actual_sequences):
        batch = padded_batches[row.batch_id]
        matrix = np.frombuffer(batch.tokens, tokenizer.dtype).reshape(
            len(batch.lengths), -1
        )
        padding = [tokenizer.end_of_text] * (
            row.padded_length - batch.lengths[row.batch_row]
        )
        assert matrix[row.batch_row].tolist() == ids + padding
    with pytest.raises(ValueError):
        form_batches(sequences_df, token_budget=127)
