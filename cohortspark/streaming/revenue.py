"""Incrementally update daily revenue from the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_values
from cohortspark.functions.numbers import MONEY_TYPE, money_sum
from cohortspark.streaming.flags import deduplicate_stream
from cohortspark.streaming.runner import StreamJob, make_increment_handler


def track_revenue(events: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain daily payments, refunds, payers and revenue, deduplicating redelivered events.

    An event with a nonzero amount yields two fact rows: one for the event itself and one that,
    for a payment, identifies the payer on that day. A single state store deduplicates both kinds,
    so only the first occurrence of a fact changes the totals.
    """
    table = job.table(
        "daily_revenue",
        f"part_date date, payments bigint, refunds bigint, payers bigint, revenue {MONEY_TYPE}",
    )
    amount = F.col("amount")
    is_event_fact = F.col("of_event")
    facts = (
        events.filter(amount != 0)
        .withColumn("of_event", explode_values([True, False]))
        .select(
            "part_date",
            F.when(is_event_fact, F.col("event_id")).alias("event_id"),
            F.when(is_event_fact, amount).alias("amount"),
            F.when(~is_event_fact & (amount > 0), F.col("user_id")).alias("payer_id"),
        )
    )

    def compute_deltas(new_facts: DataFrame) -> DataFrame:
        return new_facts.groupBy("part_date").agg(
            F.count_if(amount > 0).alias("payments"),
            F.count_if(amount < 0).alias("refunds"),
            F.count("payer_id").alias("payers"),
            money_sum(amount).alias("revenue"),
        )

    job.run(
        deduplicate_stream(facts, facts.columns),
        make_increment_handler(table, ["part_date"], compute_deltas),
    )
    return table.read()
