"""Helpers for building test inputs and comparing results."""

import io
import math
import re
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokework.schemas import INPUT_SCHEMAS, to_ddl

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema. Columns missing from a row are null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in INPUT_SCHEMAS[table_name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet")


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the input table's schema."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(INPUT_SCHEMAS[table_name])
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, conn, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, which must return rows."""
    expected = conn.sql(sql).to_arrow_table()
    assert [(name, _ARROW_TYPES[dtype]) for name, dtype in result_df.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(expected) > 0
    assert_same_rows(result_df, (row.values() for row in expected.to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    # Re-plan the query, because an executed adaptive plan lists each shuffle twice.
    execution = df.select("*")._jdf.queryExecution()
    plan = df._sc._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def get_latest_chunks(chunks: list[dict]) -> dict[tuple, dict]:
    """Return the chunks of each document's latest load, keyed by document, page and chunk index."""
    latest_loaded_at = dict(
        sorted((chunk["doc_id"], chunk["loaded_at"]) for chunk in chunks)
    )
    latest_chunks = (
        chunk
        for chunk in chunks
        if chunk["loaded_at"] == latest_loaded_at[chunk["doc_id"]]
    )
    return {(c["doc_id"], c["page_index"], c["chunk_index"]): c for c in latest_chunks}


def docx(body: str, member: str = "word/document.xml") -> bytes:
    """Build a minimal DOCX archive with the given body XML."""
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        document_xml = (
            f'<w:document xmlns:w="{namespace}"><w:body>{body}</w:body></w:document>'
        )
        archive.writestr(zipfile.ZipInfo(member), document_xml)
    return buffer.getvalue()


def make_paragraph_xml(*runs: str, style: str | None = None) -> str:
    """Build DOCX paragraph XML.

    A run that is a form feed, line feed or tab becomes a page break, line break or tab element.
    """
    breaks = {"\f": '<w:br w:type="page"/>', "\n": "<w:br/>", "\t": "<w:tab/>"}
    properties = f'<w:pPr><w:pStyle w:val="{style}"/></w:pPr>' if style else ""
    content = "".join(
        f"<w:r>{breaks.get(run, f'<w:t>{run}</w:t>')}</w:r>" for run in runs
    )
    return f"<w:p>{properties}{content}</w:p>"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else [value]) for value in row
        ]
        return non_float_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
