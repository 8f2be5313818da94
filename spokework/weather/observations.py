"""Parse raw weather JSON into typed observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from spokework.functions import variants
from spokework.functions.quoting import quote_identifier, string_literal
from spokework.plans.sizing import rebalance_small_input
from spokework.sources import tables
from spokework.sources.datasets import read_table

# The weather station that covers the service area.
SERVICE_STATION = "72502"

# Maps each observation column to its source JSON key and data type.
COLUMNS = {
    "observation_time": ("obsTime", "timestamp_ntz"),
    "station_id": ("station", "string"),
    "city_name": ("name", "string"),
    "country": ("country", "string"),
    "city_lat": ("latitude", "double"),
    "city_lon": ("longitude", "double"),
    "weather_conditions": ("weatherCondition", "string"),
    "weather_conditions_code": ("coco", "int"),
    "temp": ("temp", "double"),
    "rain": ("prcp", "double"),
    "tsun": ("tsun", "double"),
    "wind_dir": ("wdir", "double"),
    "wind_speed": ("wspd", "double"),
    "dew_point": ("dwpt", "double"),
    "relative_humidity": ("rhum", "double"),
    "pressure": ("pres", "double"),
}

_TYPED_COLUMN_EXPRS = [
    f"{variants.extract_field('v', key, dtype)} AS {name}"
    for name, (key, dtype) in COLUMNS.items()
]


def parse_observations(
    raw_df: DataFrame, station: str | None = SERVICE_STATION
) -> DataFrame:
    """Parse ``v``, a variant or JSON string, into typed columns and filter to one station.

    With ``station=None``, JSON objects from all stations are kept. Invalid values become null.
    """
    other_cols = [name for name in raw_df.columns if name != "v"]
    parsed_df = raw_df.where(_station_prefilter_sql(raw_df, station)).selectExpr(
        *other_cols, _parse_variant_sql(raw_df)
    )
    return parsed_df.where(_observation_filter_sql(station)).selectExpr(
        *other_cols, *_TYPED_COLUMN_EXPRS
    )


def create_observations_view(
    spark: SparkSession,
    view_name: str,
    raw_table: str,
    station: str | None = SERVICE_STATION,
) -> None:
    """Create a view that applies the ``parse_observations`` logic to a raw table."""
    raw_df = spark.table(raw_table)
    quoted_table = quote_identifier(raw_table)
    subquery = f"SELECT {_parse_variant_sql(raw_df)} FROM {quoted_table} WHERE {_station_prefilter_sql(raw_df, station)}"
    query = f"SELECT {', '.join(_TYPED_COLUMN_EXPRS)} FROM ({subquery}) WHERE {_observation_filter_sql(station)}"
    tables.create_view(spark, view_name, query)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service area's observations from the ``weather_json`` input table."""
    return parse_observations(
        rebalance_small_input(read_table(spark, data_dir, "weather_json").select("v"))
    )


def _is_parsed(raw_df: DataFrame) -> bool:
    return isinstance(raw_df.schema["v"].dataType, VariantType)


def _station_prefilter_sql(raw_df: DataFrame, station: str | None) -> str:
    """Return a predicate that skips parsing JSON with neither the station ID nor an escape sequence."""
    if station is None or _is_parsed(raw_df):
        return "true"
    return rf"contains(v, {string_literal(station)}) OR contains(v, '\\')"


def _parse_variant_sql(raw_df: DataFrame) -> str:
    if _is_parsed(raw_df):
        return "v"
    # Wrap in a generator (explode) so the JSON is parsed once, not again for each field filter.
    parse_expr = variants.parse_object("v", [key for key, _ in COLUMNS.values()])
    return f"explode(array({parse_expr})) AS v"


def _observation_filter_sql(station: str | None) -> str:
    if station is None:
        return "try_variant_get(v, '$', 'struct<station: variant>') IS NOT NULL"
    return f"{variants.extract_field('v', 'station')} = {string_literal(station)}"
