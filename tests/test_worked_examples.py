"""Test queries on small synthetic datasets against hand-computed results."""

import json
import math
from datetime import date, datetime

import pytest

from spokework.cli import get_all_queries
from tests.support import assert_same_rows

EIGHT = datetime(2019, 1, 7, 8, 15)
NINE = datetime(2019, 1, 7, 9, 59)
JANUARY, FEBRUARY, APRIL, JUNE = (datetime(2019, month, 9) for month in (1, 2, 4, 6))
SUPPORT = "サポートセンター関連"
APP = "アプリ関連"
PRICE = "金額関連"


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_embedding(x, y):
    return [float(x), float(y)] + [0.0] * 62


def _make_observation_row(observed_at, conditions, station="72502", loaded_at=JANUARY):
    payload = {
        "station": station,
        "obsTime": str(observed_at),
        "weatherCondition": conditions,
    }
    return {"v": json.dumps(payload), "loaded_at": loaded_at}


TABLES = {
    "reviews": _rows(
        "review_id review_text",
        (1, "App FEE fee, app app lock"),
        (2, "料金が高い。"),
        (3, "coffee staff apple"),
        (4, "料金が高い。"),
        (5, None),
        (6, "a"),
    ),
    "review_terms": _rows(
        "term kind topic weight",
        ("app", "category", APP, 1.0),
        ("APP", "category", APP, 2.0),
        ("fee", "category", PRICE, 1.5),
        ("料金", "category", PRICE, 3.0),
        ("staff", "category", SUPPORT, 2.0),
        ("lock", "category", SUPPORT, None),
        ("Fee", "aspect", "Pricing", None),
        ("staff", "aspect", "Support Service", 1.0),
    ),
    "translations": _rows(
        "source_text src dst target_text updated_at",
        ("料金が高い。", "ja", "en", "It is dear.", JANUARY),
        ("料金が高い。", "ja", "en", "The fee is high.", APRIL),
    ),
    "trips": _rows(
        "starttime tripduration start_station_name start_station_latitude start_station_longitude "
        "end_station_latitude end_station_longitude",
        (EIGHT, 60, "Pier", 0.0, 10.0, 1.0, 10.0),
        (EIGHT, 180, "Pier", 3.0, None),
        (NINE, None, None, 5.0, 6.0),
        (None, 999, "Lost", 7.0),
        (None, 999, "pier", 8.0, 9.0),
    ),
    "weather_json": [
        *[_make_observation_row(EIGHT, "Rain")] * 2,
        _make_observation_row(NINE, "Rain"),
        _make_observation_row(NINE, "Fog", loaded_at=APRIL),
        _make_observation_row(JUNE, "Sun"),
        _make_observation_row(EIGHT, "Hail", station="1"),
    ],
    "trip_changes": _rows(
        "trip_id version op statement_id changed_at starttime",
        (1, 3, "U", "s3", APRIL, NINE),
        (1, 1, "I", "s1", JANUARY, EIGHT),
        (2, 1, "I", "s1", JANUARY, EIGHT),
        (2, 1, "I", "s1", JANUARY, EIGHT),
        (3, 2, "I", "s2", FEBRUARY, EIGHT),
        (2, 3, "D", "s3", APRIL),
        (1, 4, "D", "s4", JUNE),
    ),
    "statement_log": _rows("query_id query_text", ("s1", "load"), ("s3", "merge")),
    "terms_chunks": _rows(
        "doc_id page_index chunk_index chunk_text keyword loaded_at embedding",
        ("a", 0, 0, "Old.", None, JANUARY, _make_embedding(1, 0)),
        ("a", 0, 0, "Far.", "", APRIL, _make_embedding(0, 1)),
        ("a", 2, 0, "Near.", "fees", APRIL, _make_embedding(3, 1)),
        ("b", 1, 0, None, None, JANUARY, _make_embedding(1, 1)),
    ),
    "questions": _rows(
        "question_id question embedding",
        (1, " Why? ", _make_embedding(1, 0)),
        (2, "How?"),
        (3, " "),
    ),
}

_CONTEXT = "[page_index=2 | keyword=fees]\nNear.\n\n---\n\n[page_index=1]\n\n\n---\n\n[page_index=0]\nFar."
_PROMPT_INSTRUCTIONS = "\n\nAnswer from the excerpts only.\n\n[お客様からの質問]\n"
_NO_CONTEXT_NOTICE = "(該当するコンテキストが見つかりませんでした)"

EXPECTED = {
    "classify_reviews": [
        (1, APP, f"{APP}|{PRICE}", 2.0),
        (2, PRICE, PRICE, 3.0),
        (3, SUPPORT, f"{SUPPORT}|{APP}|{PRICE}", 2.0),
        (4, PRICE, PRICE, 3.0),
        (5, None, None, None),
        (6, "その他", "その他", 0.0),
    ],
    "extract_keywords": [
        (1, "app, fee, lock"),
        (2, "料金"),
        (3, "apple, coffee, staff"),
        (4, "料金"),
        (5, None),
        (6, ""),
    ],
    "filter_pricing_reviews": [
        (1, None, None, None, "App FEE fee, app app lock", None),
        (2, None, None, None, "料金が高い。", None),
        (4, None, None, None, "料金が高い。", None),
    ],
    "version_history": [
        (1, "s1", JANUARY, "load", 2, 0, 0, 2),
        (2, "s2", FEBRUARY, None, 1, 0, 0, 3),
        (3, "s3", APRIL, "merge", 0, 1, 1, 2),
        (4, "s4", JUNE, None, 0, 0, 1, 1),
    ],
    "summary_by_version": [
        (1, "Rain", 4),
        (2, "Rain", 6),
        (3, "Rain", 3),
        (3, "Fog", 1),
        (4, "Rain", 2),
    ],
    "refresh_summary_delta": [("Rain", 6, -4, 2)],
    "change_feed": [(None, EIGHT, *[None] * 14, -2), (None, NINE, *[None] * 14, 1)],
    "station_map": [
        (1, "Pier", 2, 1.5, 10.0),
        (3, "pier", 1, 8.0, 9.0),
        (4, None, 1, 5.0, 6.0),
    ],
    "weather_ride_rates": [
        ("Rain", 3, 5, 5 / 3, 2.0, 6371 * math.pi / 180),
        ("Fog", 1, 1, 1.0, None, None),
        ("Sun", 1, 0, 0.0, None, None),
    ],
    "assemble_context": [(1, 3, _CONTEXT), (2, 0, "")],
    "build_rag_prompt": [
        (1, True, f"{_PROMPT_INSTRUCTIONS} Why? \n\n[利用規約抜粋]\n{_CONTEXT} \n\n"),
        (
            2,
            False,
            f"{_PROMPT_INSTRUCTIONS}How?\n\n[利用規約抜粋]\n{_NO_CONTEXT_NOTICE} \n\n",
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, make_tables, name):
    assert_same_rows(
        get_all_queries()[name](spark, make_tables(**TABLES)), EXPECTED[name]
    )


def test_persisted_summary_refreshes_incrementally_from_new_rows(
    spark, make_tables, tmp_path
):
    def run_refresh(**tables):
        query = get_all_queries()["refresh_summary_delta"]
        return query(spark, make_tables(**tables), date(2019, 3, 1), str(tmp_path))

    run_refresh(**TABLES)
    assert_same_rows(run_refresh(**TABLES), [("Rain", 2, 0, 2)])
    # Trip 3 moves to the next hour. The update to trip 1 is stale: its version precedes the delete.
    july = datetime(2019, 7, 1)
    columns = "trip_id version op changed_at starttime"
    new_changes = _rows(columns, (3, 5, "U", july, NINE), (1, 2, "U", july, EIGHT))
    report_df = run_refresh(
        trip_changes=new_changes,
        weather_json=[_make_observation_row(NINE, "Fog", loaded_at=july)],
    )
    assert_same_rows(report_df, [("Rain", 2, -1, 1), ("Fog", 0, 2, 2)])


def test_estimates_zero_model_calls_without_review_text(spark, make_tables):
    input_dir = make_tables(reviews=[{"review_id": 1}])
    assert_same_rows(
        get_all_queries()["estimate_model_calls"](spark, input_dir), [("all", 0, 0)]
    )
