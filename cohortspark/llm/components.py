"""Compute connected components with iterative joins over a materialized edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.frames import LookupTable, materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of non-null nodes of any orderable type. In each iteration a node
    selects its smallest neighbour as its parent, shortcuts to its grandparent, and rewires its
    other edges to the parents (algorithm A of Liu and Tarjan, 2019). Each iteration halves chain
    lengths and never increases the edge count. Parents are computed with a partial aggregation and
    a salted lookup, so a component of any size is distributed across all tasks.
    """
    edges = materialize(
        _orient_edges(edges_df.toDF("one", "other").withColumn("moved", F.lit(True))),
        "links",
    )
    num_changed = edges.figures["rows"]
    while num_changed:
        min_neighbours_df = edges.frame.groupBy("high").agg(
            F.min("low").alias("parent")
        )
        parent_lookup = LookupTable(min_neighbours_df, ["high"], "parents")
        high_parent_df = parent_lookup.attach(edges.frame, ["low"]).withColumnRenamed(
            "parent", "high_parent"
        )
        both_parents_df = parent_lookup.attach(high_parent_df, ["high"], on=["low"])
        is_parent_edge = F.col("low") == F.col("high_parent")
        rewired_df = both_parents_df.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("high_parent"))
            .alias("one"),
            F.coalesce("parent", "low").alias("other"),
            (~is_parent_edge | F.col("parent").isNotNull()).alias("moved"),
        )
        edges = materialize(
            _orient_edges(rewired_df), "links", moved=F.count_if("moved")
        )
        num_changed = edges.figures["moved"]
    return edges.frame.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return (
        edges_df.filter("one != other")
        .groupBy(*endpoints)
        .agg(F.min("moved").alias("moved"))
    )
