"""Statement log queries for finding the statement to roll back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.operators.ranking import top_k_per_group


def get_latest_statement_per_session(
    log_df: DataFrame, prefix: str = "update", lookback: int = 5
) -> DataFrame:
    """Return each session's latest statement starting with ``prefix`` among its last ``lookback``.

    ``query_id`` and ``start_time`` are null for sessions with no matching statement.
    """
    flagged_df = log_df.select(
        "session_id",
        "query_id",
        "start_time",
        F.col("query_text").startswith(prefix).alias("hit"),
    )
    recent_df = top_k_per_group(
        flagged_df, ["session_id"], lookback, F.desc("start_time"), F.desc("query_id")
    )
    match_rank = F.when(F.col("hit"), F.col("rank"))
    return recent_df.groupBy("session_id").agg(
        *(F.min_by(name, match_rank).alias(name) for name in ("query_id", "start_time"))
    )


def get_latest_applied_statement_id(
    log_df: DataFrame, changes_df: DataFrame, prefix: str = "update"
) -> str | None:
    """Return the ID of the latest statement with ``prefix`` that changed the table, if any."""
    applied_ids_df = changes_df.select(
        F.col("statement_id").alias("query_id")
    ).distinct()
    matching_df = log_df.where(F.col("query_text").startswith(prefix)).join(
        applied_ids_df, "query_id", "semi"
    )
    return matching_df.agg(
        F.max_by("query_id", F.struct("start_time", "query_id"))
    ).first()[0]
