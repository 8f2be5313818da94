"""Tests that compare near-duplicate groups against exact all-pairs Jaccard similarity."""

import random

import pytest

from spokework.llm import queries
from spokework.llm.bottom_k import JaccardSimilarity
from spokework.llm.components import connected_components
from spokework.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spokework.llm.scratch import scratch
from spokework.llm.set_bounds import prune_unlinkable_members
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    load_sample_texts,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def _apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


def _assign_random_ids(rng, texts):
    return dict(zip(rng.sample(range(-500, 10**6), len(texts)), map(" ".join, texts)))


def test_pairs_match_at_threshold_but_not_just_below(spark):
    texts = {}
    for n, size in enumerate((20, 100, 400, 6_000)):
        for m, overlap in enumerate((size * 85 // 100, size * 85 // 100 - 1)):
            words = [f"w{n}.{m}.{position}" for position in range(size + 2)]
            texts[100 * n + 10 * m] = " ".join(words)
            texts[100 * n + 10 * m + 1] = "\n".join(words[: overlap + 2]).upper()
    result = find_near_duplicate_groups(
        documents(spark, texts), JaccardSimilarity(3, 85)
    ).collect()
    assert sorted(row.doc_id for row in result if not row.kept) == [1, 101, 201, 301]
    assert_same_rows(result, brute_force.near_groups(texts, 3, 85))


@pytest.mark.usefixtures("without_broadcasts")
def test_groups_much_larger_than_cell_size_match_brute_force(spark):
    rng = random.Random(5)
    dense_base, sparse_base, boilerplate, chain = (
        generate_random_words(rng, length) for length in (300, 150, 90, 400)
    )
    texts = [_apply_random_edits(rng, dense_base, rng.randint(0, 2)) for _ in range(60)]
    texts += [
        _apply_random_edits(rng, sparse_base, rng.randint(2, 4)) for _ in range(70)
    ]
    for _ in range(25):
        page_words = boilerplate + generate_random_words(rng, 18)
        texts += [page_words, page_words[:-1]]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts = _assign_random_ids(rng, texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), JaccardSimilarity(5, 80), cell_size=5
    )
    assert_same_rows(result, brute_force.near_groups(texts, 5, 80))


def test_prunes_pages_sharing_only_a_template_without_pairwise_comparison(spark):
    template = [f"t{n}" for n in range(170)]
    unique_word_counts = {n: 16 + n % 20 for n in range(300)} | {300: 15, 301: 15}
    texts = {
        n: " ".join(template + [f"{n}.{m}" for m in range(count)])
        for n, count in unique_word_counts.items()
    }
    rows = [(0, n, n, 170 + count) for n, count in unique_word_counts.items()]
    members = table(
        spark, rows, "leader long, doc_id long, component_id long, n_shingles long"
    )
    with scratch(spark) as store:
        remaining = prune_unlinkable_members(
            members, documents(spark, texts), JaccardSimilarity(1, 85), store
        )
        assert_same_rows(remaining.select("doc_id"), [(300,), (301,)])


def test_edge_case_texts_and_duplicates_match_brute_force(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS * 2, "é", "É", "a b", "A\tB", "b a", "a b c"])
    )
    docs = add_conflicting_columns(
        documents(spark, texts), "component_id", "kept", "sketch"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs), brute_force.near_groups(texts, 5, 80)
    )


def test_deduplication_preserves_null_ids_repeated_rows_and_extra_columns(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, "A"), (2, "A"), (3, None), (4, None)]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "kept")
    )
    assert_same_rows(deduplicated, [(*row, "theirs") for row in rows if row[0] != 2])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(1_000, 2_000), 60)
    edges = [*zip(path, path[1:]), *((9_999, n) for n in range(3_000, 3_200)), (7, 7)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = brute_force.find_connected_components(
        {n for edge in edges for n in edge}, edges
    )
    with scratch(spark) as store:
        actual = connected_components(table(spark, edges, "a long, b long"), store)
        assert_same_rows(
            actual, [pair for pair in expected.items() if pair[0] != pair[1]]
        )


def test_slack_depends_on_threshold_and_miss_rate():
    assert JaccardSimilarity(percent=100).slack == 0
    assert (
        0.15 * 128
        < JaccardSimilarity(percent=85).slack
        < JaccardSimilarity(percent=80).slack
        < 64
    )
    assert JaccardSimilarity(miss_rate=1e-3).slack < JaccardSimilarity().slack
    with pytest.raises(ValueError):
        JaccardSimilarity(percent=0)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force.near_groups(load_sample_texts(sample_dir), 3, 85)
    assert_same_rows(queries.near_dedup(spark, sample_dir), expected)
