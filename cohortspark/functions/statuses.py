"""User statuses and their precedence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.columns import as_column

NEW, RETURNING, OLD = "nuu", "ruu", "ouu"

# A user with multiple types in a month is assigned the one with the lowest rank.
STATUS_RANKS = {NEW: 1, RETURNING: 2, OLD: 3}
UNCLASSIFIED_RANK = 4


def status_rank(user_type: Column | str) -> Column:
    """Map a daily user type to its rank. Unknown values and nulls get ``UNCLASSIFIED_RANK``."""
    user_type = as_column(user_type)
    ranks = [F.when(user_type == name, rank) for name, rank in STATUS_RANKS.items()]
    return F.coalesce(*ranks, F.lit(UNCLASSIFIED_RANK))


def status_name(rank: Column | str) -> Column:
    """Map a rank to its status name, defaulting to 'other'."""
    rank = as_column(rank)
    names = [F.when(rank == value, name) for name, value in STATUS_RANKS.items()]
    return F.coalesce(*names, F.lit("other"))
