"""DataFrame previews small enough for a terminal or a log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

PREVIEW_ROWS = 10
PREVIEW_COLUMNS = 10


@dataclass(frozen=True)
class Preview:
    """The first rows and columns of a DataFrame, with its total row and column counts."""

    columns: list[str]
    rows: list[Row]
    row_count: int
    column_count: int

    def __str__(self) -> str:
        table = [self.columns, *([str(cell) for cell in row] for row in self.rows)]
        widths = [max(map(len, cells)) for cells in zip(*table)]
        lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in table]
        return "\n".join(
            [*lines, f"({self.row_count} rows, {self.column_count} columns)"]
        )


def preview(
    df: DataFrame, max_rows: int = PREVIEW_ROWS, max_cols: int = PREVIEW_COLUMNS
) -> Preview:
    """Collect the first rows and columns of ``df``, along with its total row and column counts."""
    names = df.columns[:max_cols]
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    rows = renamed_df.select(renamed_df.columns[:max_cols]).toDF(*names).take(max_rows)
    row_count = len(rows) if len(rows) < max_rows else df.count()
    return Preview(names, rows, row_count, len(df.columns))
