"""Journaled writes to a catalog table, with rollback. No primary key is required.

Every write goes to a new directory, so a table state is just a list of directories. Each statement
records the current list in a small journal table before it commits. Restores and clones are
zero-copy: they register such a list in the catalog, as a view unless it is a single directory under
the table's own root. All writes to the table must come from a single writer and use this class.
"""

import json
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.functions.quoting import backticked, quote_identifier, string_literal
from spokework.operators.changes import diff_rows
from spokework.plans.workspace import generate_unique_name
from spokework.sources import tables

JOURNAL_TABLE = "statement_journal"

_JOURNAL_SCHEMA = (
    "table_name string, statement_id string, executed_at timestamp, state string"
)
_STATE_PROPERTY = "journal.state"


class _TableState(NamedTuple):
    schema: StructType
    folders: list[str]

    @classmethod
    def from_json(cls, text: str) -> Self:
        schema, folders = json.loads(text)
        return cls(StructType.fromJson(schema), folders)

    def to_json(self) -> str:
        return json.dumps([self.schema.jsonValue(), self.folders])


class JournaledTable:
    """A ``database.table`` whose statements are journaled. Every write returns its statement ID."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        database, _, table = name.rpartition(".")
        if not database:
            raise ValueError(f"{name!r} must be qualified by its database")
        self.spark = spark
        self.name = name
        self._journal = f"{database}.{JOURNAL_TABLE}"
        self._journal_key = table.lower()

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.spark.table(self.name)

    def before(self, statement_id: str) -> DataFrame:
        """Return the table snapshot immediately before the given statement."""
        return self._rows(self._state_before(statement_id))

    def changes_since(self, statement_id: str) -> DataFrame:
        """Return the net changes of a statement and all later ones, with a signed ``weight``.

        Only the directories that those statements added or removed are read.
        """
        old_state = self._state_before(statement_id)
        current_state = self._state()

        def read_exclusive_folders(state: _TableState, other: _TableState) -> DataFrame:
            return self._rows(
                _TableState(state.schema, sorted({*state.folders} - {*other.folders}))
            )

        return diff_rows(
            read_exclusive_folders(old_state, current_state),
            read_exclusive_folders(current_state, old_state),
        )

    def insert(self, df: DataFrame) -> str:
        """Append rows, matching columns by name, without rewriting existing data."""
        schema, folders = self._state()
        return self._run(
            "insert", _TableState(schema, [*folders, self._write(df, schema)])
        )

    def update(
        self, assignments: Mapping[str, Column], where: Column | None = None
    ) -> str:
        """Update columns in all rows, or in those matching ``where``, preserving column types."""
        schema, df = self._state().schema, self.read()
        condition = F.lit(True) if where is None else where
        updated_df = df.withColumns(
            {
                name: F.when(condition, value.cast(schema[name].dataType)).otherwise(
                    df[name]
                )
                for name, value in assignments.items()
            }
        )
        return self._run(
            "update", _TableState(schema, [self._write(updated_df, schema)])
        )

    def restore_before(self, statement_id: str) -> str:
        """Restore the table to its state before a statement. The restore can itself be undone."""
        return self._run("restore", self._state_before(statement_id))

    def restore_at(self, as_of: datetime | timedelta) -> str:
        """Restore the table to a point in time, given as a timestamp or an offset before now."""
        if isinstance(as_of, timedelta):
            as_of = datetime.now(UTC) - as_of
        target_state = self._first_noted(F.col("executed_at") > F.lit(as_of))
        return self._run("restore", target_state or self._state())

    def clone(self, name: str) -> Self:
        """Create a shallow, copy-on-write clone that is unaffected by later writes to this table."""
        if self.spark.catalog.tableExists(name):
            raise ValueError(f"{name} exists")
        cloned_table = type(self)(self.spark, name)
        cloned_table._adopt(self._state())
        return cloned_table

    def _write(self, df: DataFrame, schema: StructType) -> str:
        """Write rows to a new directory via a staging table that applies types and defaults."""
        folder = tables.new_table_location(self.spark, self.name)
        staging_table = generate_unique_name(self.name)
        tables.set_table_location(self.spark, staging_table, schema.toDDL(), folder)
        try:
            tables.append_rows(df, staging_table)
        finally:
            tables.unregister_table(self.spark, staging_table)
        return folder

    def _run(self, operation: str, new_state: _TableState) -> str:
        statement_id = generate_unique_name(operation)
        entry_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self._journal_key).alias("table_name"),
            F.lit(statement_id).alias("statement_id"),
            F.lit(datetime.now(UTC)).alias("executed_at"),
            F.lit(self._state().to_json()).alias("state"),
        )
        tables.ensure_table(self.spark, self._journal, _JOURNAL_SCHEMA)
        tables.append_rows(entry_df, self._journal)
        self._adopt(new_state)
        return statement_id

    def _adopt(self, state: _TableState) -> None:
        spark = self.spark
        table_root = f"{tables.get_table_root_dir(self.spark, self.name)}/"
        if len(state.folders) == 1 and state.folders[0].startswith(table_root):
            tables.set_table_location(
                spark, self.name, state.schema.toDDL(), state.folders[0]
            )
            return
        if spark.catalog.tableExists(self.name):
            if tables.describe_table(spark, self.name)["type"] != "VIEW":
                tables.unregister_table(spark, self.name)
        properties_clause = (
            f"TBLPROPERTIES ('{_STATE_PROPERTY}' = {string_literal(state.to_json())})"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(self.name)} {properties_clause} AS {self._query(state)}"
        )

    def _query(self, state: _TableState) -> str:
        """Build the SQL for a state, skipping empty directories, whose schema cannot be inferred."""
        columns = [backticked(name) for name in state.schema.names]
        typed_nulls = [
            f"NULL::{f.dataType.simpleString()} AS {n}"
            for f, n in zip(state.schema, columns)
        ]
        selects = [f"SELECT {', '.join(typed_nulls)} WHERE false"] + [
            f"SELECT {', '.join(columns)} FROM parquet.{backticked(folder)}"
            for folder in state.folders
            if self._rows(_TableState(state.schema, [folder])).inputFiles()
        ]
        return " UNION ALL ".join(selects)

    def _rows(self, state: _TableState) -> DataFrame:
        return self.spark.read.schema(state.schema).parquet(*state.folders)

    def _state(self) -> _TableState:
        metadata = tables.describe_table(self.spark, self.name)
        if metadata["type"] == "VIEW":
            return _TableState.from_json(metadata["table_properties"][_STATE_PROPERTY])
        return _TableState(self.read().schema, [metadata["location"]])

    def _state_before(self, statement_id: str) -> _TableState:
        state = self._first_noted(F.col("statement_id") == statement_id)
        if state is None:
            raise LookupError(f"{self.name} has no statement {statement_id!r}")
        return state

    def _first_noted(self, condition: Column) -> _TableState | None:
        if not self.spark.catalog.tableExists(self._journal):
            return None
        entries_df = self.spark.table(self._journal).where(
            F.col("table_name") == self._journal_key
        )
        entry = entries_df.where(condition).orderBy("executed_at").first()
        return entry and _TableState.from_json(entry.state)
