"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from spokework.cli import get_all_queries
from spokework.loading.trips import TRIP_FORMAT
from spokework.plans import sizing
from spokework.plans.session import setting
from spokework.plans.workspace import checkpoint
from spokework.schemas import TRIPS_SCHEMA
from spokework.sources.delimited import parse_lines
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_dir):
    def explain(query_name):
        with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            return get_physical_plan(get_all_queries()[query_name](spark, data_dir))

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trip_distances", 0),
        ("trips_with_weather", 0),
        ("hourly_trip_stats", 1),
        ("top_stations", 1),
        ("latest_update_statement", 1),
        ("validate_trip_files", 1),
        ("aspect_sentiment", 0),
        ("draft_replies", 0),
    ],
)
def test_jobs_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_text)


def test_top_stations_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("top_stations")
    assert "ReadSchema: struct<start_station_name:string>" in plan_text
    assert "TakeOrderedAndProject(limit=20" in plan_text


def test_trips_by_weather_aggregates_before_join_and_parses_json_once(plan):
    plan_text = plan("trips_by_weather")
    assert plan_text[plan_text.index("Join") :].count("partial_count") == 2
    assert "ReadSchema: struct<starttime:timestamp_ntz>" in plan_text
    assert plan_text.count("parseJson") == 1
    assert not re.search("Filter .*starttime", plan_text)


def test_trips_in_month_uses_partition_pruning(plan):
    assert re.search(
        r"PartitionFilters: \[.*start_month#\d+ = 2019-03-01", plan("trips_in_month")
    )


def test_bound_parameters_are_pushed_down_to_scan(plan):
    pushed_filters = plan("bound_station_query").partition("PushedFilters")[2]
    assert "StringContains(start_station_name,'s)" in pushed_filters
    assert "GreaterThanOrEqual(starttime" in pushed_filters


def test_per_session_limit_is_applied_before_shuffle(plan):
    pre_shuffle_plan = plan("latest_update_statement").partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* 5, Partial", pre_shuffle_plan)


def test_only_small_inputs_are_rebalanced(spark):
    assert "Exchange" in get_physical_plan(
        sizing.rebalance_small_input(spark.range(1_000))
    )
    assert "Exchange" not in get_physical_plan(
        sizing.rebalance_small_input(spark.range(10**13))
    )


def test_task_count_uses_actual_checkpoint_size(spark):
    filtered_df = spark.range(10**6).join(spark.range(10**6), "id").where("id < 5")
    with setting(spark, "spark.sql.shuffle.partitions", "5000"):
        assert sizing.estimate_task_count(spark.range(10**11)) == 5_000
        assert (
            sizing.estimate_task_count(spark.range(10**13))
            == 8 * 10**13 // sizing.MAX_TASK_BYTES
        )
        assert sizing.estimate_task_count(
            checkpoint(filtered_df)
        ) == sizing.get_core_count(spark)


def test_broadcast_above_threshold_requires_large_probe_side_and_is_capped(spark):
    small_df = spark.range(1_000)
    large_df = spark.range(10**13)
    stats = sizing.SizeStats(rows=10**6, bytes=100 * 1024 * 1024)
    assert sizing.should_broadcast(stats, large_df)
    assert not sizing.should_broadcast(stats, small_df)
    assert not sizing.should_broadcast(
        stats._replace(bytes=sizing.MAX_BROADCAST_BYTES + 1), large_df
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not sizing.should_broadcast(stats, large_df)


def test_trip_parsing_codegen_stays_under_jit_method_size_limit(spark):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    parsed_df = parse_lines(lines_df, TRIPS_SCHEMA, TRIP_FORMAT)
    code = spark._jvm.PythonSQLUtils.explainString(
        parsed_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000
