"""Read and unpack staged files from the ``stage_files`` input table, which has one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.plans.workspace import new_scratch_path
from spokework.sources.datasets import read_table
from spokework.sources.files import write_files


def read_staged_files(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``content`` for each file in a stage."""
    files_df = read_table(spark, data_dir, "stage_files")
    return files_df.where(F.col("stage_name") == stage).drop("stage_name")


def unpack_stage(spark: SparkSession, data_dir: str, stage: str) -> str:
    """Write a stage's files to a new shared scratch folder, and return its path."""
    folder = new_scratch_path(spark, "stage")
    write_files(read_staged_files(spark, data_dir, stage), folder)
    return folder
