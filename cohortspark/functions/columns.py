"""Helpers for naming, validating, generating and aligning columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, ``#``, ``$`` or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def explode_values(values: Iterable[object]) -> Column:
    """Explode a small list of literals into one row per distinct value."""
    return F.explode(F.array(*map(F.lit, dict.fromkeys(values))))


def explode_range(end: int) -> Column:
    """Generate one row per integer from 1 to ``end`` inclusive; 0 drops the input row."""
    if end < 0:
        raise ValueError(f"A number of steps cannot be negative, got {end}")
    return F.explode(F.slice(F.sequence(F.lit(0), F.lit(end)), 2, end))


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required columns: {', '.join(missing)}"
        )


def move_columns_to_front(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Move the named columns to the front and keep all others."""
    return df.select(*map(named, dict.fromkeys([*names, *df.columns])))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names, ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for original in names:
        name, suffix = original, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{original}_{suffix}"
        seen[name.lower()] = name
    return list(seen.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
