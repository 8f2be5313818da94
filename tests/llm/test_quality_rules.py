"""Tests for the quality rule metrics and the false rejection bound on calibrated cutoffs."""

import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spokework.llm import queries
from spokework.llm.quality_rules import (
    CalibrationConfig,
    apply_rules,
    binomial_cdf,
    calibrate_cutoffs,
    compute_text_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    load_sample_texts,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

_BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LABELS_SCHEMA = "doc_id long, quality int"


def _expected_quality_rows(texts):
    metrics = {
        doc_id: brute_force.compute_base_metrics(text) for doc_id, text in texts.items()
    }
    return [(n, *m, m[0] < 10 or 100 * m[4] > 20 * m[0]) for n, m in metrics.items()]


def test_metrics_match_brute_force_and_use_no_python_udfs(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "<#", " ", " ", "\n", "\r"]
    texts = [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "1 2 3 4 5 x 1 2 3 4 5 y"]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(0, 300, 3)]
    texts += [" ".join(rng.choices("abc", k=n)) for n in range(60)]
    metrics_df = compute_text_metrics(documents(spark, dict(enumerate(texts))))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(metrics_df))
    assert_same_rows(
        metrics_df.select(*_BASE_COLUMNS, "base_failed"),
        _expected_quality_rows(dict(enumerate(texts))),
    )


def test_binomial_cdf_is_accurate_in_extreme_tail(spark):
    cases = [(0, 1), (0, 59), (3, 10), (10, 10), (20, 3_000), (140, 3_000)]
    p = Fraction(1, 20)
    expected = [
        sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    result_df = table(spark, cases, "k long, n long").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        list(map(float, expected)), 1e-9, 0
    )


def test_cutoffs_bound_false_rejection_rate_when_classes_overlap(spark):
    # The symbol ratio of good documents is uniformly distributed, so a cutoff's true risk is known.
    rng = random.Random(2)
    rows = [(n, f"s{n % 20}", n < 12_000, rng.randrange(10**6)) for n in range(36_000)]
    labelled_df = table(
        spark, rows, "doc_id long, stratum string, good boolean, n_symbols long"
    )
    metrics_df = labelled_df.withColumns(
        {"n_words": F.lit(10**6), "base_failed": F.lit(False)}
    )
    config = CalibrationConfig(false_rejection=0.3, limits={"symbols": 1.0})
    labels_df = labelled_df.select("doc_id", F.col("good").cast("int").alias("quality"))
    cutoffs = calibrate_cutoffs(metrics_df, labels_df, config).collect()
    assert len(cutoffs) == 20
    assert all(
        0.15 < 1 - row.cutoff <= 0.3 and row.p_value <= 0.05 / 20 for row in cutoffs
    )


def test_stratum_requires_enough_labels_after_bonferroni_correction(spark):
    # Certifying a 5% false rejection rate takes 59 good documents for a single stratum,
    # but 80 per stratum after correcting for three strata.
    rng, rows, labels = random.Random(3), [], []
    for lang, n_good in (("many", 80), (None, 80), ("few", 79)):
        for quality in [1] * n_good + [0] * 3:
            text = " ".join(
                word + "##" * (1 - quality) for word in generate_random_words(rng, 30)
            )
            labels += [(len(rows), quality)] * 2 + [(len(rows), None), (len(rows), 7)]
            rows += [(len(rows), text, lang)] * 2
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    result_df = apply_rules(
        add_conflicting_columns(docs_df, "kept", "stratum"),
        table(spark, labels, _LABELS_SCHEMA),
    )
    expected = [
        (n, "#" not in text or lang == "few", lang == "few") for n, text, lang in rows
    ]
    assert_same_rows(result_df.select("doc_id", "kept", F.isnull("cutoff")), expected)


def test_sample_metrics_match_brute_force_and_low_quality_docs_are_rejected(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    assert dict(result_df.select(*_BASE_COLUMNS).dtypes) == dict.fromkeys(
        _BASE_COLUMNS, "bigint"
    )
    assert_same_rows(
        result_df.select(*_BASE_COLUMNS, "base_failed"),
        _expected_quality_rows(load_sample_texts(sample_dir)),
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    calibrated_df = labelled_df.where("NOT base_failed AND cutoff IS NOT NULL")
    pass_rates = dict(
        calibrated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
