"""Tests for the quality and toxicity classifiers on held-out rows and edge cases."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokework.llm import queries
from spokework.llm import quality_ranking as ranking
from spokework.llm.logistic import sigmoid
from spokework.llm.toxicity import (
    TrainingConfig,
    fit_from_labels,
    fit_toxicity,
    risk_gradient,
)
from spokework.plans.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_random_words,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

_LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def _read(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "column", "fold", "folds", "accuracy"),
    [(queries.quality_scores, 1, 1, 3, 0.98), (queries.toxicity_scores, 2, 0, 5, 0.95)],
)
def test_held_out_predictions_are_accurate_without_label_or_metadata_leakage(
    spark, sample_dir, make_corpus, query, column, fold, folds, accuracy
):
    docs = _read(sample_dir, "documents")
    labels = _read(sample_dir, "labels")
    scored = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert sorted(scored) == sorted(doc[0] for doc in docs)
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [label for label in labels if scored[label[0]].held_out]
    assert (
        np.mean([scored[label[0]].predicted == label[column] for label in held_out])
        >= accuracy
    )

    masked_docs = [
        (doc_id, text, "xx", "elsewhere", 0) for doc_id, text, *_ in reversed(docs)
    ]
    flipped_labels = [
        (n, 1 - a, 1 - b) if scored[n].held_out else (n, a, b) for n, a, b in labels
    ]
    rescored = query(spark, make_corpus(documents=masked_docs, labels=flipped_labels))
    assert_same_rows(rescored, scored.values())


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.random((400, len(ranking.FEATURES)), np.float32)
    weights = rng.normal(size=features.shape[1])
    pairs = rng.integers(400, size=(20_000, 2))
    swap_mask = rng.random(20_000) > sigmoid(
        -np.diff((features @ weights)[pairs])[:, 0]
    )
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    fitted = ranking.fit_bradley_terry(
        table(
            spark,
            list(enumerate(features.tolist())),
            "doc_id long, features array<float>",
        ),
        table(
            spark,
            [*pairs.tolist(), (None, 1), (1, 999)],
            "winner_id long, loser_id long",
        ),
    )
    assert fitted == pytest.approx(weights, abs=0.2)


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_threshold_rejects_lowest_quantile_without_splitting_ties(
    spark, quantile, rejected
):
    values = [-3.0, -1.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 4.0, 128.0]
    strengths = table(spark, list(enumerate(values)), "doc_id long, strength double")
    predictions = sorted(ranking.threshold_at_quantile(strengths, quantile).collect())
    assert [row.predicted for row in predictions] == [0] * rejected + [1] * (
        10 - rejected
    )
    assert [row.score for row in predictions] == sorted(
        row.score for row in predictions
    )


def test_preference_pairs_rank_positive_over_negative_and_scale_linearly(spark):
    labels = table(spark, [(n, int(n >= 200), 0) for n in range(3_000)], _LABELS_SCHEMA)
    pairs = ranking.preferences_from_labels(labels, draws=3).collect()
    assert 300 < len(pairs) <= 600
    assert all(loser < 200 <= winner for winner, loser in pairs)


def test_quality_classifier_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [
        (
            " ".join(generate_random_words(rng, 40))
            if n % 4
            else generate_low_quality_text(rng, 40)
        )
        for n in range(200)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[0]), (1, texts[1])]
    docs = add_conflicting_columns(
        documents(spark, rows), "features", "score", "quality"
    )
    labels = [(n, int(n % 4 > 0), None) for n in range(100)] * 2
    labels += [(None, 0, 0), (101, None, 0), (102, 5, 0), (999, 0, 0), (1, 0, 0)]
    predictions = ranking.classify_quality(
        docs, table(spark, labels, _LABELS_SCHEMA)
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [by_id[n].predicted for n in range(200)] == [
        int(n % 4 > 0) for n in range(200)
    ]
    assert by_id[None].score == by_id[0].score and by_id[200].score == by_id[201].score
    single_class_predictions = ranking.classify_quality(
        docs, table(spark, [(0, 0, 0)], _LABELS_SCHEMA)
    )
    assert [row.predicted for row in single_class_predictions.collect()] == [1] * len(
        rows
    )


def test_risk_gradient_corrects_negative_risk_estimate():
    positive_sums = np.array([1.0, 0.0, 0.9])
    assert risk_gradient(
        positive_sums, np.array([0.3, 0.5, 0.2]), 0.2
    ) == pytest.approx([-0.1, 0.5])
    assert risk_gradient(
        positive_sums, np.array([0.3, 0.5, 0.1]), 0.2
    ) == pytest.approx([-0.1, -0.5])


def test_toxicity_model_learns_from_positive_and_unlabelled_data(spark):
    rng = random.Random(3)

    def generate_text(is_toxic):
        # Two synthetic word stems serve as placeholders for insults.
        insult = rng.choice(["zorg", "quxx"]) + rng.choice(["ish", "ed", "er", "s"])
        return " ".join(generate_random_words(rng, 30) + [insult] * is_toxic)

    unlabelled = documents(spark, {n: generate_text(n % 5 == 0) for n in range(1_500)})
    model = fit_toxicity(
        documents(spark, {n: generate_text(True) for n in range(80)}), unlabelled, 0.2
    )
    toxic = [
        *(generate_text(True) for _ in range(50)),
        "(ZORGLIKE!)",
        "calm " * 50_000 + "quxxed",
    ]
    non_toxic = [*(generate_text(False) for _ in range(50)), *EDGE_CASE_TEXTS]
    rows = [(n or None, text) for n, text in enumerate([*toxic, *non_toxic])]
    scored = model.score(
        add_conflicting_columns(documents(spark, rows * 2), "score", "predicted")
    )
    expected = [(doc_id, int(text in toxic)) for doc_id, text in rows * 2]
    assert_same_rows(scored.select("doc_id", "predicted"), expected)


def test_training_partial_sum_count_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    rng = random.Random(4)
    # Synthetic numbered words serve as placeholders for insults.
    insults = [f"{n}zorg" for n in range(20)]
    toxic = [" ".join(rng.sample(insults, 5)) for _ in range(300)]
    non_toxic = [" ".join(generate_random_words(rng, 10)) for _ in range(1_200)]
    positives = documents(spark, dict(enumerate(toxic)))
    unlabelled = documents(spark, dict(enumerate(toxic + non_toxic)))
    original_map_in_arrow = type(positives).mapInArrow
    partial_sum_counts = []

    def spy_map_in_arrow(df, func, schema):
        result = original_map_in_arrow(df, func, schema)
        if result.columns == ["place", "total"]:
            partial_sum_counts.append(result.count())
        return result

    def fit(num_partitions):
        with (
            setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            return fit_toxicity(positives, unlabelled, 0.2, TrainingConfig(steps=2))

    monkeypatch.setattr(type(positives), "mapInArrow", spy_map_in_arrow)
    baseline_model = fit(1)
    partitioned_model = fit(32)
    assert len(baseline_model.cues) >= len(insults)
    assert (
        baseline_model.weights.tolist() == partitioned_model.weights.tolist()
        and baseline_model.bias == partitioned_model.bias
    )
    assert partial_sum_counts == [2 * (len(baseline_model.cues) + 2)] * 4

    # Feature patterns above the per-task size limit are still distributed, with the same result.
    monkeypatch.setattr("spokework.llm.toxicity._STEP_TASK_BYTES", 4096)
    assert fit(32).weights.tolist() == baseline_model.weights.tolist()
    assert partial_sum_counts[-1] > partial_sum_counts[0]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (None, 1, 1)], [(0, 1, 1), (1, 1, 0), (2, 1, 0)]]
)
def test_predicts_non_toxic_with_too_few_toxic_labels(spark, labels):
    docs = documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    scored = (
        fit_from_labels(docs, table(spark, labels, _LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_TEXTS)
