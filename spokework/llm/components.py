"""Connected components of a document graph, computed with DataFrame joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm.scratch import Materializer


def connected_components(
    input_edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each ``doc_id`` to ``component_id``, its smallest reachable ID, omitting root nodes.

    ``input_edges_df`` has two ID columns. Each iteration points every node at its smallest
    neighbor, applies pointer jumping, and redirects the other edges along those pointers (algorithm
    A of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    The edge count never grows, and the number of iterations is logarithmic in the longest path.
    """
    edges_df = materialize(
        _orient_edges(input_edges_df, *map(F.col, input_edges_df.columns), F.lit(True))
    )
    while not edges_df.where("moved").isEmpty():
        min_parents_df = materialize(
            edges_df.groupBy("doc_id").agg(F.min("parent").alias("lowest"))
        )
        grandparents_df = min_parents_df.toDF("parent", "grandparent")
        joined_df = edges_df.join(min_parents_df, "doc_id").join(
            grandparents_df, "parent", "left"
        )
        is_parent_edge = F.col("parent") == F.col("lowest")
        src = F.when(is_parent_edge, F.col("doc_id")).otherwise(F.col("lowest"))
        changed = ~is_parent_edge | F.col("grandparent").isNotNull()
        edges_df = materialize(
            _orient_edges(joined_df, src, F.coalesce("grandparent", "parent"), changed)
        )
    return edges_df.select("doc_id", F.col("parent").alias("component_id"))


def with_component_id(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id`` from the ``connected_components`` result, defaulting to ``doc_id``."""
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("doc_id"), F.least(src, dst).alias("parent")
    return df.where(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
