"""Tests for the generic operators, checked against native Spark or pure-Python equivalents."""

import math
import random
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokework.operators import ranking
from spokework.operators.inference import Model, ask, call_model
from spokework.operators.lookup import LookupTable
from spokework.operators.table_prompt import (
    FALLBACK_ANSWER,
    ask_about_table,
    render_table,
)
from spokework.plans.session import setting
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half the rows are identical, the rest have varied or null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 11 <> 0 THEN id % 5000 END AS key"
    return spark.range(40_000, numPartitions=40).selectExpr(
        key_expr, "if(id % 2 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(3_000).selectExpr(
        "nullif(id DIV 2, 9) AS key", "id AS found"
    )
    joined_df = LookupTable(lookup_df, ["key"]).attach(skewed, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, ["key"], how))


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    lookup = LookupTable(spark.range(5_000).toDF("key"), ["key"])
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_counts = (
            lookup.attach(skewed).groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) < 40_000 / 4


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    lookup_df = spark.range(1).selectExpr(
        "explode(sequence(1, 2000)) AS key", "repeat('x', 1000) AS t"
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert lookup.size.rows == 2_000 and lookup.size.bytes > 2_000_000
    assert "BroadcastHashJoin" in get_physical_plan(lookup.attach(skewed))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1MB"):
        assert "Broadcast" not in get_physical_plan(lookup.attach(skewed))


def test_row_numbers_are_correct_when_group_spans_partitions(spark):
    keys = sorted(
        [("hot", n) for n in range(3_000)] + [(f"g{n % 40}", n) for n in range(400)]
    )
    df = spark.createDataFrame(
        random.Random(1).sample(keys, len(keys)), "doc string, n int"
    )
    group_counts = Counter()
    expected = []
    for row_number, (doc, n) in enumerate(keys, 1):
        group_counts[doc] += 1
        expected.append((doc, n, row_number, group_counts[doc]))
    assert (
        ranking.with_row_numbers(df, ["doc", "n"], "overall", "own").collect()
        == expected
    )


def test_recency_rank_orders_by_timestamp_descending(spark):
    timestamps = [
        datetime(2019, 3, 1) + timedelta(minutes=n * n % 400) for n in range(300)
    ]
    df = spark.createDataFrame(
        [(ts,) for ts in [*timestamps, None]], "time timestamp_ntz"
    )
    expected = [(ts, 1 + sum(other > ts for other in timestamps)) for ts in timestamps]
    assert_same_rows(ranking.with_recency_rank(df, "time"), [*expected, (None, None)])


def test_weighted_percentiles_match_percentiles_of_repeated_values(spark):
    rng = random.Random(2)
    rows = [
        ("g", rng.randint(-(2**31), 2**31 - 1) >> n % 32, n % 5 + 1) for n in range(500)
    ]
    values = sorted(value for _, value, weight in rows for _ in range(weight))
    quantiles = {"low": 0.01, "middle": 0.5, "top": 1.0}
    weighted_df = spark.createDataFrame(rows, "g string, v int, w int")
    expected = [values[math.ceil(q * len(values)) - 1] for q in quantiles.values()]
    result_df = ranking.weighted_percentiles(
        weighted_df, "g", "v", F.col("w"), quantiles
    )
    assert_same_rows(result_df, [("g", len(values), *expected)])


def test_failing_prompt_does_not_fail_rest_of_batch():
    def predict(prompts):
        return (
            []
            if "short" in prompts
            else [None if p == "mute" else 1 / len(p) for p in prompts]
        )

    assert ask(Model("m", predict), ["a", "", "short", "mute", "bb"]) == [
        (1.0, None),
        (None, "ZeroDivisionError: division by zero"),
        (None, "ValueError: 0 replies to 1 prompts"),
        (None, "no reply"),
        (0.5, None),
    ]


@pytest.mark.parametrize(("failures", "calls"), [(1, 2), (3, 4), (1_000, 7)])
def test_retries_transient_errors_and_limits_calls_during_outage(
    monkeypatch, failures, calls
):
    batches, delays = [], []
    monkeypatch.setattr(time, "sleep", delays.append)

    def predict(prompts):
        batches.append(prompts)
        if len(batches) <= failures:
            raise ConnectionError("down")
        return prompts

    prompts = list(map(str, range(64)))
    expected = [
        (p, None) if failures < calls else (None, "ConnectionError: down")
        for p in prompts
    ]
    assert ask(Model("m", predict), prompts) == expected
    assert (
        len(batches) == calls
        and len(delays) == min(failures, 3)
        and delays[-1] >= delays[0]
    )


def test_response_cache_avoids_duplicate_calls_but_retries_failures(spark, tmp_path):
    call_log = tmp_path / "calls"

    def run_inference(prompts, model_name="m", failing_prompt=None):
        def predict(batch):
            with call_log.open("a") as file:
                file.write(batch[0])
            return [] if batch[0] == failing_prompt else [batch[0].upper()]

        call_log.write_text("")
        df = spark.createDataFrame([(prompt,) for prompt in prompts], "text string")
        model = Model(model_name, predict, batch_size=1)
        result_df = call_model(df, F.col("text"), model, memo_folder=f"{tmp_path}/memo")
        assert result_df.count() == len(prompts)
        return {row.text: row.response for row in result_df.collect()}, sorted(
            call_log.read_text()
        )

    first_run = run_inference(["a", "a", "b", None], failing_prompt="b")
    assert first_run == ({"a": "A", "b": None, None: None}, ["a", "b"])
    assert run_inference(["a", "b", "c"]) == (
        {"a": "A", "b": "B", "c": "C"},
        ["b", "c"],
    )
    assert run_inference(["a"], model_name="another model") == ({"a": "A"}, ["a"])


@pytest.mark.parametrize(
    ("rows", "budget", "expected"),
    [
        (3, 12, (12, False, "N,S\n1,\n2,x\n,")),
        (3, 11, (12, True, "N,S\n1,\n... (data truncated)")),
        (0, 11, (3, False, "N,S")),
    ],
)
def test_rendered_table_is_truncated_only_when_over_budget(
    spark, rows, budget, expected
):
    id_col = F.nullif("id", F.lit(0))
    columns = {"N": id_col, "S": F.when(id_col == 2, "x")}
    rendered_df = render_table(
        spark.range(rows), columns, id_col, budget=budget, lines_when_truncated=1
    )
    assert_same_rows(rendered_df, [expected])


def test_ask_about_table_passes_questions_verbatim_and_falls_back_on_failure(spark):
    def predict(prompts):
        return [{"empty": " ", 'it\'s "q" {1}': "fine"}[prompt] for prompt in prompts]

    rendered_df = render_table(spark.range(2), {"N": F.col("id")}, F.col("id"))
    questions = ['it\'s "q" {1}', "empty", "unknown"]
    answers_df = ask_about_table(
        rendered_df, questions, Model("m", predict), template="{0}"
    )
    expected = zip(questions, ["fine", FALLBACK_ANSWER, FALLBACK_ANSWER])
    assert_same_rows(answers_df.select("question", "answer"), expected)
    with pytest.raises(ValueError):
        ask_about_table(rendered_df, [" "], Model("m", predict))
