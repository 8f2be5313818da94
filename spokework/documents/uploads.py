"""Read and write uploaded documents, stored in a folder as ``<doc_id>/<file_name>``.

Any ``%`` or ``/`` in the id is percent-encoded as ``%25`` or ``%2F``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.lookup import LookupTable
from spokework.plans.workspace import checkpoint
from spokework.sources import files

_ZIP_SIGNATURE = bytes.fromhex("50 4B 03 04")


def upload_documents(documents: DataFrame, folder: str) -> None:
    """Write rows of ``doc_id``, ``file_name``, ``modified_at`` and ``content`` as files."""
    subfolder = F.expr("replace(replace(doc_id, '%', '%25'), '/', '%2F')")
    with_paths = documents.withColumn(
        "file_path", F.concat_ws("/", subfolder, "file_name")
    )
    files.write_files(with_paths, folder, compress=False, buckets=1024)


def read_documents(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read ``doc_id``, ``file_name`` and ``content`` for uploads whose path matches ``pattern``."""
    return files.read_binary_files(spark, folder, pattern).selectExpr(
        "replace(replace(substring_index(file_path, '/', 1), '%2F', '/'), '%25', '%') AS doc_id",
        "substr(file_path, instr(file_path, '/') + 1) AS file_name",
        "content",
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each document's size, SHA-256, ZIP signature flag and count of identical files."""
    fingerprints = checkpoint(
        documents.select(
            "doc_id",
            "file_name",
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"),
            F.startswith("content", F.lit(_ZIP_SIGNATURE)).alias("starts_as_zip"),
        )
    )
    hash_counts = fingerprints.groupBy("sha256").agg(F.count("*").alias("copies"))
    duplicates = LookupTable(hash_counts.where(F.col("copies") > 1), ["sha256"])
    return (
        duplicates.attach(fingerprints)
        .fillna(1, "copies")
        .select(*fingerprints.columns, "copies")
    )
