"""Shared fixtures for the Spark session and input tables."""

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from spokework.plans.session import session_builder, setting
from spokework.schemas import INPUT_SCHEMAS
from spokework.sources import tables
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Use a time zone with DST; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # As on a cluster, tasks cannot import anything from this repository.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough to train models on."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01"))
    )


@pytest.fixture(scope="session")
def given() -> dict[str, list[dict]]:
    """Return each input table's rows: the smallest sample (or ``TEST_SCALE``) plus edge cases."""
    input_dir = Path(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001")
    )
    return {
        name: pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        + [dict.fromkeys(columns) | row for row in EDGE_CASE_ROWS[name]]
        for name, columns in INPUT_SCHEMAS.items()
    }


@pytest.fixture(scope="session")
def make_tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows to a directory of input tables. Omitted tables are empty."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for name in INPUT_SCHEMAS:
            write_table(output_dir, name, rows_by_table.get(name, []))
        return str(output_dir)

    return write_tables


@pytest.fixture(scope="session")
def data_dir(make_tables, given) -> str:
    return make_tables(**given)


@pytest.fixture(scope="session")
def duck(data_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def database(spark) -> str:
    return tables.create_scratch_database(spark, "test")


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable the broadcast threshold so every lookup table is treated as too large to broadcast."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
