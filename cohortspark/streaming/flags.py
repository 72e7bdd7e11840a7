"""Exact, skew-resistant distinct counting on a stream.

``dropDuplicates`` shuffles every row for a key to the task that holds its state, so a bot with
a third of the rows would overload one task. An aggregation combines rows map-side instead. It
does not report what a batch changed, though, so the state also tracks the batches in which each
key was seen.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def track_flag_changes(
    stream: DataFrame, keys: Sequence[str], flags: Mapping[str, Column]
) -> DataFrame:
    """Track for each key whether any row so far has met each condition in ``flags``.

    When a batch first sets a flag, two rows are emitted for that key: its previous flags with
    ``weight`` -1, and its current flags with ``weight`` 1. Summing weights therefore gives the
    delta for any count over keys. Requires update output mode.
    """
    # In a stream this is the batch timestamp, which is checkpointed and stable across retries.
    batch_time = F.current_timestamp()
    bounds = [
        agg_func(F.when(condition, F.col("batch"))).alias(f"{name}_{suffix}")
        for name, condition in flags.items()
        for suffix, agg_func in (("least", F.min), ("greatest", F.max))
    ]
    state = stream.withColumn("batch", batch_time).groupBy(*keys).agg(*bounds)

    def seen_in_other_batch(name: str) -> Column:
        min_time = F.col(f"{name}_least")
        max_time = F.col(f"{name}_greatest")
        return min_time.isNotNull() & (
            (min_time != batch_time) | (max_time != batch_time)
        )

    previous = [seen_in_other_batch(name).alias(name) for name in flags]
    current = [F.col(f"{name}_least").isNotNull().alias(name) for name in flags]
    changes = F.array(
        F.struct(*previous, F.lit(-1).alias("weight")),
        F.struct(*current, F.lit(1).alias("weight")),
    )
    return state.filter(F.struct(*previous) != F.struct(*current)).select(
        *keys, F.inline(changes)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears. Requires update output mode."""
    return (
        track_flag_changes(stream, keys, {"seen": F.lit(True)})
        .filter("seen")
        .select(*keys)
    )
