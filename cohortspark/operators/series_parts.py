"""Execution strategies for ``Series``: process each series whole, or split it into blocks.

Both classes implement the same operations, documented on ``Series``, and give the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortspark.functions.columns import named
from cohortspark.functions.numbers import zero_if_null
from cohortspark.sources.workspace import materialize

# The key columns are packed into a struct to make joins null-safe.
SERIES_KEY = "_series"
# The 1-based row number within a series, and the row count of the series.
POSITION = "_position"
LENGTH = "_length"

_BLOCK = "_block"
_BLOCK_KEY = [SERIES_KEY, _BLOCK]
_RUN_STEPS = 32

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Whole:
    """Strategy for series known to be short. Operations use windows that share one shuffle."""

    rows: DataFrame

    @classmethod
    def numbered(cls, df: DataFrame, sort_cols: Sequence[Column]) -> Self:
        row_number = F.row_number().over(
            Window.partitionBy(SERIES_KEY).orderBy(*sort_cols)
        )
        return cls(
            df.repartition(SERIES_KEY).withColumn(POSITION, row_number.cast("long"))
        )

    def sliding(self, columns: WindowColumns, reach: int) -> DataFrame:
        return self.rows.withColumns(dict(columns(_ordered_window([SERIES_KEY]))))

    def sum_before(self, name: str, value: Column) -> DataFrame:
        return self.rows.withColumn(name, _exclusive_prefix_sum(value, [SERIES_KEY]))

    def state_before(self, name: str, scale: Column, shift: Column) -> DataFrame:
        packed = _pack_steps(self.rows, [SERIES_KEY], scale, shift)
        return _run_steps(packed.withColumn("start", F.lit(0.0)), name)

    def last(self, name: str, value: Column) -> DataFrame:
        window = Window.partitionBy(SERIES_KEY)
        return self.rows.withColumn(name, F.max_by(value, POSITION).over(window))

    def summary(self, summaries: DataFrame) -> DataFrame:
        return self.rows.join(summaries, SERIES_KEY).drop(LENGTH)


@dataclass(frozen=True)
class BlockedSeries:
    """Strategy for series of any length, split into blocks of consecutive rows.

    Each block is processed independently with a carry-in value from the preceding blocks. The
    block aggregates form a much shorter series, which is split recursively if needed.
    """

    rows: DataFrame
    longest: int
    block_rows: int

    @classmethod
    def numbered(
        cls, df: DataFrame, sort_cols: Sequence[Column], longest: int, block_rows: int
    ) -> Self:
        """Number rows within balanced range partitions, then add each partition's offset."""
        # Range bounds are sampled, so checkpoint to keep them consistent across both uses below.
        partitioned = df.repartitionByRange(SERIES_KEY, *sort_cols)
        partitioned = materialize(
            partitioned.withColumn(_BLOCK, F.spark_partition_id())
        )
        offset_window = Window.partitionBy(SERIES_KEY).orderBy(_BLOCK)
        offset = F.sum("count").over(offset_window) - F.col("count")
        offsets = (
            partitioned.groupBy(_BLOCK_KEY)
            .count()
            .select(*_BLOCK_KEY, offset.alias(POSITION))
        )
        row_number = F.row_number().over(
            Window.partitionBy(_BLOCK_KEY).orderBy(*sort_cols)
        )
        df = partitioned.join(offsets, _BLOCK_KEY).withColumn(
            POSITION, F.col(POSITION) + row_number
        )
        return cls(df.drop(_BLOCK), longest, block_rows)

    def sliding(self, columns: WindowColumns, reach: int) -> DataFrame:
        # Replicate boundary rows into neighbouring blocks so that window frames are complete.
        position = F.col(POSITION)
        target_blocks = F.sequence(
            self._block_of(F.greatest(position - reach, F.lit(1))),
            self._block_of(position + reach),
        )
        return (
            self.rows.withColumn(_BLOCK, F.explode(target_blocks))
            .withColumns(dict(columns(_ordered_window(_BLOCK_KEY))))
            .filter(F.col(_BLOCK) == self._block_of(position))
            .drop(_BLOCK)
        )

    def sum_before(self, name: str, value: Column) -> DataFrame:
        df = materialize(self._with_block())
        totals = df.groupBy(_BLOCK_KEY).agg(F.sum(value).alias("total"))
        df = _join_carry(
            df, self._of_blocks(totals).sum_before(name, F.col("total")), name
        )
        return df.withColumn(
            name, named(name) + _exclusive_prefix_sum(value, _BLOCK_KEY)
        ).drop(_BLOCK)

    def state_before(self, name: str, scale: Column, shift: Column) -> DataFrame:
        blocks = materialize(_pack_steps(self._with_block(), _BLOCK_KEY, scale, shift))
        # A block's steps compose into one affine transform, independent of its initial state.
        composed = blocks.select(
            *_BLOCK_KEY,
            F.aggregate("steps", F.lit(1.0), lambda acc, s: s.scale * acc).alias(
                "scale"
            ),
            F.aggregate(
                "steps", F.lit(0.0), lambda acc, s: s.scale * acc + s.shift
            ).alias("shift"),
        )
        initial_states = self._of_blocks(composed).state_before(
            "start", F.col("scale"), F.col("shift")
        )
        return _run_steps(_join_carry(blocks, initial_states, "start"), name)

    def last(self, name: str, value: Column) -> DataFrame:
        df = materialize(self.rows)
        last_values = df.groupBy(SERIES_KEY).agg(
            F.max_by(value, POSITION).alias(name), F.count("*").alias(LENGTH)
        )
        return BlockedSeries(df, self.longest, self.block_rows).summary(last_values)

    def summary(self, summaries: DataFrame) -> DataFrame:
        # Replicate the summary per block for the join. Exploding in two steps keeps arrays small.
        first = F.col("_first_block")
        last = self._block_of(F.col(LENGTH))
        range_starts = F.explode(F.sequence(F.lit(1), last, F.lit(self.block_rows)))
        block_ids = F.explode(
            F.sequence(first, F.least(first + self.block_rows - 1, last))
        )
        replicated = summaries.withColumn("_first_block", range_starts).withColumn(
            _BLOCK, block_ids
        )
        return (
            self._with_block()
            .join(replicated, _BLOCK_KEY)
            .drop(_BLOCK, "_first_block", LENGTH)
        )

    def _block_of(self, position: Column) -> Column:
        return F.call_function("div", position - 1, F.lit(self.block_rows)) + 1

    def _with_block(self) -> DataFrame:
        return self.rows.withColumn(_BLOCK, self._block_of(F.col(POSITION)))

    def _of_blocks(self, summaries: DataFrame) -> "Whole | Blocked":
        df = summaries.withColumnRenamed(_BLOCK, POSITION)
        max_blocks = ceil(self.longest / self.block_rows)
        if max_blocks <= self.block_rows:
            return Whole(df)
        return BlockedSeries(df, max_blocks, self.block_rows)


def _ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(POSITION)


def _exclusive_prefix_sum(value: Column, keys: Sequence[str]) -> Column:
    return zero_if_null(
        F.sum(value).over(
            _ordered_window(keys).rowsBetween(Window.unboundedPreceding, -1)
        )
    )


def _join_carry(df: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    carry = blocks.select(SERIES_KEY, F.col(POSITION).alias(_BLOCK), named(name))
    return df.join(carry, _BLOCK_KEY)


def _pack_steps(
    df: DataFrame, keys: Sequence[str], scale: Column, shift: Column
) -> DataFrame:
    """Collect each group's rows into a sorted ``steps`` array. Group size must be bounded."""
    row = F.struct(*map(named, df.drop(*keys).columns))
    step = F.struct(
        POSITION, scale.alias("scale"), shift.alias("shift"), row.alias("row")
    )
    sorted_steps = F.array_sort(
        F.collect_list(step),
        lambda left, right: (left[POSITION] - right[POSITION]).cast("int"),
    )
    return df.groupBy(*keys).agg(sorted_steps.alias("steps"))


def _run_steps(packed: DataFrame, name: str) -> DataFrame:
    """Evaluate the recurrence from ``start`` and unpack each row with its preceding state."""

    def apply_step(acc: Column, step: Column) -> Column:
        return F.concat(acc, F.array(step.scale * F.element_at(acc, -1) + step.shift))

    # Appending copies the array, so accumulate states in small chunks first.
    def apply_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk = F.aggregate(
            F.slice("steps", chunk_start, _RUN_STEPS), F.slice(acc, -1, 1), apply_step
        )
        return F.concat(acc, F.slice(chunk, 2, _RUN_STEPS))

    chunk_starts = F.sequence(F.lit(1), F.size("steps"), F.lit(_RUN_STEPS))
    states = F.aggregate(chunk_starts, F.array("start"), apply_chunk)
    prior_states = F.slice(states, 1, F.size("steps")).alias("state")
    unpacked = packed.select(SERIES_KEY, F.inline(F.arrays_zip("steps", prior_states)))
    return unpacked.select(SERIES_KEY, "steps.row.*", F.col("state").alias(name))
