"""Tables that are loaded incrementally, by a scheduler or from ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.functions.dates import format_month, month_start
from cohortspark.functions.statuses import status_rank
from cohortspark.operators.calendars import build_activity_calendars, expand
from cohortspark.operators.users import filter_regular_statuses, with_date
from cohortspark.sources.files import FileSystemClient, literal_path
from cohortspark.sources.stored_table import StoredTable
from cohortspark.sources.tables import SCHEMAS
from cohortspark.sources.workspace import cached, materialize, create_small_df


class EventTable:
    """A plain Parquet table of deduplicated events, partitioned by ``part_date``.

    Duplicates of an event are identical, so the merge on ``event_id`` is insert-only. A load adds
    whole files and skips events that are already stored. Loads are idempotent, and a retry
    completes an interrupted load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(SCHEMAS["game_events"])
        self._files = FileSystemClient(spark)

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Read the stored events, optionally limited to the named partition directories."""
        existing = self._files.names(self.path)
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        if not selected:
            return create_small_df(self.spark, [], self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [f"{self.path}/{name}" for name in selected]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths)).select(*self.schema.names)

    def load(self, batch_df: DataFrame) -> None:
        """Insert new events into their ``part_date`` partitions, however late they arrive."""
        new_events_df = self.new_events(batch_df)
        with self._files.draft(self.path) as staging_dir:
            new_events_df.write.parquet(staging_dir, partitionBy="part_date")
            self._publish(staging_dir)

    def new_events(self, batch_df: DataFrame) -> DataFrame:
        """Return the events that are not stored yet, deduplicated and partitioned for writing.

        A single range shuffle on date and id co-locates each event with its duplicates and its
        stored id. It also keeps a small day in one file and spreads a large one over many tasks.
        """
        self._check_schema(batch_df)
        keys = ["part_date", "event_id"]
        batch_dates = batch_df.select("part_date").distinct().collect()
        existing_df = self.read([f"part_date={day}" for (day,) in batch_dates])
        existing_keys_df = existing_df.select(*keys, F.lit(True).alias("known"))
        dedup_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("known"))
        return (
            batch_df.unionByName(existing_keys_df, allowMissingColumns=True)
            .repartitionByRange(*keys)
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter("copy = 1 AND known IS NULL")
            .select(*self.schema.names)
        )

    def summary(self) -> DataFrame:
        """Return event, late event and user counts and the latest arrival time per partition."""
        is_late = F.col("received_at").cast("date") > F.col("part_date")
        by_day = self.read().groupBy("part_date")
        return by_day.agg(
            F.count("*").alias("event_count"),
            F.count_if(is_late).alias("late_events"),
            F.count_distinct("user_id").alias("users"),
            F.max("received_at").alias("last_received"),
        )

    def _publish(self, staging_dir: str) -> None:
        # Appending in place could later commit files left behind by an interrupted write.
        existing_partitions = set(self._files.names(self.path))
        targets = {}
        for partition in self._files.names(staging_dir):
            source = f"{staging_dir}/{partition}"
            target = f"{self.path}/{partition}"
            if partition in existing_partitions:
                for name in self._files.names(source):
                    targets[f"{source}/{name}"] = f"{target}/{name}"
            else:
                targets[source] = target
        self._files.move_all(targets)

    def _check_schema(self, batch_df: DataFrame) -> None:
        expected = {field.simpleString() for field in self.schema}
        actual = {field.simpleString() for field in batch_df.schema}
        if actual != expected:
            raise ValueError(
                f"The batch does not fit the event table: it lacks {sorted(expected - actual)} "
                f"and has the unexpected {sorted(actual - expected)}"
            )


class MonthlyStatusTable:
    """Each user's highest-priority status and first and last active day, per app and month.

    All three are min or max aggregates, so loads are idempotent and order-independent.
    """

    _KEYS = ("app_id", "month", "user_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            "app_id bigint, month string, user_id bigint, "
            "status_rank int, first_day int, last_day int",
            partition_by="month",
        )

    def read(self) -> DataFrame:
        """Read the current monthly statuses."""
        return self.table.read()

    def load(self, statuses: DataFrame) -> None:
        """Upsert a batch of daily statuses, rewriting only the affected month partitions."""
        aggregations = [
            F.min("status_rank").alias("status_rank"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        ]
        updates_df = filter_regular_statuses(statuses).withColumns(
            {
                "month": format_month("activity_date"),
                "status_rank": status_rank("user_type"),
                "first_day": F.col("day_key"),
                "last_day": F.col("day_key"),
            }
        )
        self.table.merge(updates_df, self._KEYS, aggregations)


class CohortActivityTable:
    """Active user counts per ``reg_date`` and cohort day, up to ``horizon``.

    Each batch's per-user data is stored alongside the counts. For the batch's users only, a load
    retracts their previous contribution and adds the updated one. This handles late activity,
    activity that arrives before its registration, and users reassigned to another cohort by an
    earlier registration. Activity is partitioned by month, and a load reads only the months
    affected by its own activity or by a changed registration.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: int = 90) -> None:
        self.horizon = horizon
        self.counts = StoredTable(
            spark, f"{path}/counts", "reg_date date, num_day int, active_users bigint"
        )
        self._signups = StoredTable(
            spark,
            f"{path}/registrations",
            "user_id bigint, reg_date date, batch_id bigint",
        )
        self._calendars = StoredTable(
            spark,
            f"{path}/calendars",
            "user_id bigint, days int, batch_id bigint, month date",
            partition_by="month",
        )

    def read(self) -> DataFrame:
        """Read the current cohort counts."""
        return self.counts.read()

    def load(
        self, registrations: DataFrame, activity: DataFrame, batch_id: int
    ) -> None:
        """Apply a batch. Use increasing batch ids, and retry a failed batch before the next one."""
        if self.counts.holds_batch(batch_id):
            return
        by_user = with_date(registrations, "reg_date").groupBy("user_id")
        signups = by_user.agg(F.min("reg_date").alias("reg_date"))
        self._signups.append(signups.withColumn("batch_id", F.lit(batch_id)), batch_id)
        with cached(build_activity_calendars(activity)) as calendars:
            self._calendars.append(
                calendars.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            batch_users = signups.select("user_id").union(calendars.select("user_id"))
            signups_by_user = (
                self._signups.read()
                .join(batch_users, "user_id", "left_semi")
                .groupBy("user_id")
            )
            members = materialize(
                signups_by_user.agg(
                    _aggregate_before_and_after_batch(F.min, "reg_date", batch_id)
                )
            )
            months = calendars.select("month").union(self._months_moved(members))
            affected_calendars = self._calendars.read(
                self._calendars.partitions_of(months)
            )
        deltas = self._changes(affected_calendars, members, batch_id)
        has_users = F.col("active_users") > 0
        self.counts.add(deltas, ["reg_date", "num_day"], batch_id, keep=has_users)

    def _months_moved(self, members: DataFrame) -> DataFrame:
        """Return the months within the horizon of any added or replaced registration."""
        changed_members = members.filter("NOT reg_date[0] <=> reg_date[1]")
        last_day = F.date_add("day", self.horizon - 1)
        months = F.sequence(month_start("day"), last_day, F.expr("INTERVAL 1 MONTH"))
        reg_dates = changed_members.select(F.explode("reg_date").alias("day")).dropna()
        return reg_dates.select(F.explode(months).alias("month"))

    def _changes(
        self, calendars: DataFrame, members: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return deltas for a batch's users: -1 per active day before the batch, +1 after it."""
        versions = F.arrays_zip(
            "reg_date", "days", F.lit([-1, 1]).alias("active_users")
        )
        return (
            calendars.join(members, "user_id")
            .groupBy("user_id", "reg_date", "month")
            .agg(_aggregate_before_and_after_batch(F.bit_or, "days", batch_id))
            .select("month", F.inline(versions))
            .transform(expand)
            .withColumn("num_day", F.datediff("activity_date", "reg_date") + 1)
            .filter(F.col("num_day").between(1, self.horizon))
        )


def _aggregate_before_and_after_batch(
    agg_func: Callable[[Column], Column], col_name: str, batch_id: int
) -> Column:
    """Aggregate a column into a two-element array: its value before and after the given batch."""
    versions = [
        F.when(F.col("batch_id") <= max_id, F.col(col_name))
        for max_id in (batch_id - 1, batch_id)
    ]
    return F.array(*map(agg_func, versions)).alias(col_name)
