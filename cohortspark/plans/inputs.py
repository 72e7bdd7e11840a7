"""Input readers shared by several jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import format_month
from cohortspark.operators.users import get_first_registrations
from cohortspark.sources.tables import read_table


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered user, with ``reg_date``, ``reg_month`` and ``country_name``."""
    members = get_first_registrations(read_table(spark, data_dir, "user_reg"))
    return members.withColumn("reg_month", format_month("reg_date"))


def read_new_users_and_events(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> tuple[DataFrame, DataFrame]:
    """Return the users and events whose ``reg_date`` or ``part_date`` is in an inclusive range."""
    return (
        read_members(spark, data_dir).filter(F.col("reg_date").between(start, end)),
        read_table(spark, data_dir, "game_events").filter(
            F.col("part_date").between(start, end)
        ),
    )
