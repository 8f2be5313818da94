"""Hash-bucketed Parquet folders that Spark can join on the bucket key without a shuffle.

Spark reads bucketing metadata only from the catalog, so a folder is temporarily registered as an
external table while it is written or opened. The bucket spec is saved in the folder for later
sessions.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from spokework.functions.quoting import backticked, string_literal
from spokework.plans.workspace import generate_unique_name
from spokework.sources import folders, tables

_BUCKET_SPEC_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of rows into ``count`` buckets by the ``key`` columns."""

    key: Sequence[str]
    count: int


def write_buckets(df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write ``df`` to a new folder, with one file per bucket if its partitioning matches."""
    spark = df.sparkSession
    table = generate_unique_name("buckets")
    writer = df.write.bucketBy(bucket_spec.count, *bucket_spec.key)
    writer.saveAsTable(table, "parquet", path=folders.qualify_path(spark, path))
    tables.unregister_table(spark, table)
    if any(name.endswith(".parquet") for name in folders.list_dir(spark, path)):
        folders.write_text(
            spark, f"{path}/{_BUCKET_SPEC_FILE}", json.dumps(asdict(bucket_spec))
        )
    else:
        # Empty buckets produce no files, but readers need one to infer the schema.
        df.limit(0).write.parquet(path, "append")


def read_buckets(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read a Parquet folder and return its rows and bucket count (0 if it is not bucketed)."""
    unbucketed_df = spark.read.parquet(path)
    if not folders.exists(spark, f"{path}/{_BUCKET_SPEC_FILE}"):
        return unbucketed_df, 0
    bucket_spec = BucketSpec(
        **json.loads(folders.read_text(spark, f"{path}/{_BUCKET_SPEC_FILE}"))
    )
    table = generate_unique_name("buckets")
    key_sql = ", ".join(map(backticked, bucket_spec.key))
    spark.sql(
        f"CREATE TABLE {table} ({unbucketed_df.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key_sql}) INTO {bucket_spec.count:d} BUCKETS "
        f"LOCATION {string_literal(folders.qualify_path(spark, path))}"
    )
    bucketed_df = spark.table(table)
    tables.unregister_table(spark, table)
    return bucketed_df, bucket_spec.count
