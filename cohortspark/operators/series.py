"""Skew-tolerant ordered computations over many series, none of which has to fit in one task.

The models need row numbers, lags, running sums and linear recurrences. A window partitioned by the
series key supports these, but would send a very long series to a single task. To avoid that, rows
are counted per series first, and any long series are processed in blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import as_column, named, union_all
from cohortspark.functions.numbers import zero_if_null
from cohortspark.operators.series_parts import (
    POSITION,
    SERIES_KEY,
    BlockedSeries,
    Whole,
    WindowColumns,
)
from cohortspark.sources.workspace import materialize

# Maximum number of rows of one series that a task processes together.
BLOCK_ROWS = 2048
# Maximum number of long-series keys to broadcast. Above this, all series are processed in blocks.
MAX_BROADCAST_KEYS = 100_000


def with_series_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``SERIES_KEY`` column. Without keys, all rows form one series."""
    # Spark would constant-fold a literal key, removing the condition from every join on it.
    fields = [named(key) for key in keys] or [
        F.isnull(named(df.columns[0])).cast("int") * 0
    ]
    return df.withColumn(SERIES_KEY, F.struct(*fields))


def unpack_series_key(keys: Sequence[str]) -> list[Column]:
    """Extract the key columns from the ``SERIES_KEY`` struct."""
    return [F.col(SERIES_KEY)[key].alias(key) for key in keys]


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows of each series, ranked by ``rows_back`` (1 is the last row).

    Spark applies the per-series limit within each task before the shuffle.
    """
    desc_window = Window.partitionBy(*map(named, keys)).orderBy(
        *(named(c).desc() for c in order_by)
    )
    return df.withColumn("rows_back", F.row_number().over(desc_window)).filter(
        F.col("rows_back") <= count
    )


@dataclass(frozen=True)
class Series:
    """Rows indexed by ``SERIES_KEY`` and ``POSITION``, with methods that add derived columns."""

    parts: Sequence[Whole | BlockedSeries]
    keys: Sequence[str]
    row_count: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        longest: int | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> Self:
        """Build one series per distinct value of ``keys``, sorted by ``order_by``.

        Triggers a Spark job to count rows unless ``longest``, the maximum series length, is given
        and is at most ``block_rows``.
        """
        df, sort_cols = with_series_key(df, keys), [named(name) for name in order_by]
        if longest is not None and longest <= block_rows:
            return cls([Whole.numbered(df, sort_cols)], keys)

        sizes = df.groupBy(SERIES_KEY).count()
        is_long = F.col("count") > block_rows
        longest, long_count, row_count = sizes.select(
            F.max("count"), F.count_if(is_long), zero_if_null(F.sum("count"))
        ).first()
        if long_count == 0:
            parts = [Whole.numbered(df, sort_cols)]
        elif long_count > MAX_BROADCAST_KEYS:
            parts = [BlockedSeries.numbered(df, sort_cols, longest, block_rows)]
        else:
            long_keys = F.broadcast(materialize(sizes.filter(is_long)))
            short_df, long_df = (
                df.join(long_keys, SERIES_KEY, how) for how in ("anti", "semi")
            )
            parts = [
                Whole.numbered(short_df, sort_cols),
                BlockedSeries.numbered(long_df, sort_cols, longest, block_rows),
            ]
        return cls(parts, keys, row_count)

    @property
    def rows(self) -> DataFrame:
        """The union of all parts, including ``SERIES_KEY`` and ``POSITION``."""
        return union_all(part.rows for part in self.parts)

    def to_frame(self, position: str | None = None) -> DataFrame:
        """Return the rows without internal columns. ``position`` names an optional row number."""
        df = self.rows
        if position is not None:
            df = df.withColumn(position, F.col(POSITION).cast("int"))
        return df.drop(SERIES_KEY, POSITION)

    def materialized(self) -> Self:
        """Materialize the series so it can be reused without recomputation."""
        return self._apply(lambda part: materialize(part.rows))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns that depend only on the current row."""
        return self._apply(lambda part: part.rows.withColumns(dict(columns)))

    def select(self, *names: str) -> Self:
        """Select the given columns, which must include ``SERIES_KEY`` and ``POSITION``."""
        return self._apply(lambda part: part.rows.select(*map(named, names)))

    def drop(self, *names: str) -> Self:
        """Drop the given columns."""
        return self._apply(lambda part: part.rows.drop(*names))

    def with_sliding(self, columns: WindowColumns, reach: int) -> Self:
        """Add window expressions that read at most ``reach`` preceding or following rows."""
        return self._apply(lambda part: part.sliding(columns, reach))

    def with_sum_before(self, name: str, value: Column | str) -> Self:
        """Add the exclusive prefix sum of ``value``, treating nulls as 0."""
        return self._apply(lambda part: part.sum_before(name, as_column(value)))

    def with_state_before(self, name: str, scale: Column, shift: Column) -> Self:
        """Add the state of the linear recurrence ``x = scale * x + shift`` before each row.

        The initial state is 0.
        """
        return self._apply(lambda part: part.state_before(name, scale, shift))

    def with_last(self, name: str, value: Column | str) -> Self:
        """Add the ``value`` of the series' last row to each of its rows."""
        return self._apply(lambda part: part.last(name, as_column(value)))

    def with_summary(
        self, summarize: Callable[[DataFrame], DataFrame], of: Self
    ) -> Self:
        """Join a summary, which must have one row per series and a ``LENGTH`` column.

        The summary is computed from ``of``, an earlier version of the same series, to avoid
        running later transformations twice.
        """
        summaries = (summarize(part.rows) for part in of.parts)
        parts = [
            replace(p, rows=p.summary(s))
            for p, s in zip(self.parts, summaries, strict=True)
        ]
        return replace(self, parts=parts)

    def _apply(self, transform: Callable[[Whole | BlockedSeries], DataFrame]) -> Self:
        return replace(
            self, parts=[replace(part, rows=transform(part)) for part in self.parts]
        )
