"""Traverse the gift graph to find all accounts connected to the searched accounts."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.workspace import new_scratch_path, write_parquet_table


def find_linked_accounts(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Return every account reachable from a seed, with its ``hops`` and nearest ``seed_id``.

    An event with both ``user_id`` and ``peer_id`` is an undirected edge. Seeds are the accounts in
    ``events`` whose ID, as a decimal string, is a ``target_id`` in ``ids``. Ties are broken by the
    smallest ``seed_id``.

    Runs a multi-source breadth-first search with no depth limit. Each level is written to the
    shared scratch directory. This truncates the lineage, tolerates executor loss and gives Spark
    accurate size statistics, so a small frontier is broadcast and the edges are not shuffled.
    """
    scratch_path = new_scratch_path(events.sparkSession, "account-trace")
    bidirectional_edges = F.array(
        F.struct("user_id", "peer_id"),
        F.struct(F.col("peer_id").alias("user_id"), F.col("user_id").alias("peer_id")),
    )
    edges, _ = write_parquet_table(
        events.filter(F.col("user_id") != F.col("peer_id"))
        .select(F.inline(bidirectional_edges))
        .distinct(),
        f"{scratch_path}/links",
    )

    frontier, frontier_size = write_parquet_table(
        _find_seed_accounts(events, ids), f"{scratch_path}/levels/hops=0"
    )
    last_two_levels = frontier
    for hops in count(1):
        if frontier_size == 0:
            break
        # Edges are undirected, so any visited neighbour must be in the last two levels.
        next_frontier = (
            edges.join(frontier, "user_id")
            .select(
                F.col("peer_id").alias("user_id"),
                "seed_id",
                F.lit(True).alias("is_new"),
            )
            .unionByName(last_two_levels.withColumn("is_new", F.lit(False)))
            .groupBy("user_id")
            .agg(
                F.min("seed_id").alias("seed_id"), F.bool_and("is_new").alias("is_new")
            )
            .filter("is_new")
            .drop("is_new")
        )
        previous_frontier = frontier
        frontier, frontier_size = write_parquet_table(
            next_frontier, f"{scratch_path}/levels/hops={hops}"
        )
        last_two_levels = previous_frontier.unionByName(frontier)

    reader = events.sparkSession.read.schema("user_id bigint, seed_id bigint, hops int")
    return reader.parquet(f"{scratch_path}/levels").select("user_id", "hops", "seed_id")


def _find_seed_accounts(events: DataFrame, ids: DataFrame) -> DataFrame:
    account_id = F.col("target_id").try_cast("bigint")
    numeric_ids = ids.filter(account_id.cast("string") == F.col("target_id"))
    return (
        events.select(F.explode(F.array("user_id", "peer_id")).alias("user_id"))
        .join(numeric_ids.select(account_id.alias("user_id")), "user_id", "left_semi")
        .distinct()
        .withColumn("seed_id", F.col("user_id"))
    )
