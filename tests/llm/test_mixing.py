"""Tests for raking (iterative proportional fitting) to target marginals and the resulting sample."""

import random
import re

import numpy as np
import pytest

from spokework.llm import queries
from spokework.llm.mixing import (
    MixConfig,
    TemperedTarget,
    profile_documents,
    compute_sample_counts,
    sample_mix,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

_DOC_METADATA_SCHEMA = (
    "doc_id long, source string, lang string, topic string, n_tokens long"
)
_DOCS_SCHEMA = "doc_id long, text string, source string, lang string"


def _compute_proportions(pdf, group_col, weight_col):
    weighted = pdf.assign(tokens=pdf["n_tokens"] * pdf[weight_col])
    totals = weighted.groupby(group_col)["tokens"].sum()
    return (totals / totals.sum()).to_dict()


def test_rates_match_reference_raking_and_sample_meets_targets(spark):
    rng = random.Random(1)
    rows = []
    tokens = np.zeros((3, 2, 2))
    for n in range(30_000):
        source = rng.choices(range(3), [6, 3, 1])[0]
        cell = source, int(rng.random() < 0.2 + 0.2 * source), rng.randrange(2)
        rows.append((n, *map(str, cell), rng.randint(1, 100)))
        tokens[cell] += rows[-1][-1]
    target_shares = {"source": [0.3, 0.3, 0.4], "lang": [0.5, 0.5], "topic": [0.7, 0.3]}
    fitted = tokens.copy()
    for _ in range(200):
        for axis, shares in enumerate(target_shares.values()):
            marginal = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= np.reshape(shares, marginal.shape) * 0.8 * tokens.sum() / marginal

    targets = {
        name: {str(n): 10 * s for n, s in enumerate(target_shares[name])}
        for name in target_shares
    }
    result = compute_sample_counts(
        table(spark, rows, _DOC_METADATA_SCHEMA),
        MixConfig(targets, size=0.8, max_epochs=99),
    ).toPandas()
    cells = tuple(result[name].astype(int) for name in target_shares)
    assert result["rate"].tolist() == pytest.approx((fitted / tokens)[cells], rel=1e-3)
    assert (
        result["rate"].max() > 2 and (abs(result["copies"] - result["rate"]) < 1).all()
    )
    for name, shares in target_shares.items():
        assert list(
            _compute_proportions(result, name, "copies").values()
        ) == pytest.approx(shares, abs=0.01)


def test_rare_values_are_fully_sampled_and_unlisted_values_are_excluded(spark):
    rows = [
        (1, "big", 800),
        (2, "rare", 10),
        (3, None, 90),
        (3, None, 90),
        (4, "unlisted", 10),
    ]
    rows += [(5, "big", None), (None, "big", -5)]
    doc_metadata = table(spark, rows, "doc_id long, source string, n_tokens long")
    targets = {"source": {"big": 0.5, "rare": 0.32, None: 0.18, "absent": 9}}
    expected_rates = {"big": 250 / 800, "rare": 1.0, None: 0.5, "unlisted": 0.0}
    result = compute_sample_counts(
        add_conflicting_columns(doc_metadata, "rate"), MixConfig(targets, size=0.5)
    )
    assert_same_rows(
        result.drop("copies"), [(*row, expected_rates[row[1]]) for row in rows]
    )
    assert_same_rows(
        result.where("doc_id IN (2, 4)").select("doc_id", "copies"), [(2, 1), (4, 0)]
    )


def test_computes_topics_and_token_counts_without_python_udfs(spark):
    texts = [None, "", "Under the MIT License", "the license token", "again " * 20_000]
    doc_metadata = profile_documents(
        table(spark, [(n, t, None, None) for n, t in enumerate(texts)], _DOCS_SCHEMA)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(doc_metadata))
    expected = [("general", 0)] * 2 + [
        ("legal", 4),
        ("technical", 3),
        ("general", 20_000),
    ]
    assert_same_rows(doc_metadata.select("topic", "n_tokens"), expected)


def test_upsampling_duplicates_edge_case_rows_unchanged(spark):
    rows = [(n or None, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = add_conflicting_columns(
        table(spark, [*rows, rows[3]], _DOCS_SCHEMA), "copies", "cell", "drawn"
    )
    assert_same_rows(
        sample_mix(docs, MixConfig(size=2, max_epochs=2)), docs.collect() * 2
    )


def test_sample_meets_tempered_targets_without_repeating_a_document(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toPandas().assign(once=1)
    assert result["copies"].isin([0, 1]).all()
    assert np.average(result["rate"], weights=result["n_tokens"]) == pytest.approx(
        0.5, rel=1e-3
    )
    for name, target in MixConfig().targets.items():
        assert isinstance(target, TemperedTarget)
        tempered = (
            np.array(list(_compute_proportions(result, name, "once").values()))
            ** target.exponent
        )
        actual_shares = list(_compute_proportions(result, name, "rate").values())
        assert actual_shares == pytest.approx(tempered / tempered.sum(), rel=2e-3)
