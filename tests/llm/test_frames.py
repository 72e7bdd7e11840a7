import pytest
from pyspark.sql import functions as F

from cohortspark.llm.frames import LookupTable, bounded_sample
from cohortspark.session import temporary_settings
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_lookup_join_handles_skew_and_respects_broadcast_threshold(spark, settings):
    skewed_key = F.expr(
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN 'unknown' END"
    )
    skewed_df = spark.range(0, 8000, numPartitions=8).withColumn("name", skewed_key)
    lookup_df = create_small_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "name string, value int"
    )
    with temporary_settings(spark, {**settings, "spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable(lookup_df, ["name"], "names").attach(skewed_df, ["id"])
        assert ("Broadcast" in physical_plan(joined_df)) == (not settings)
        assert_same_rows(
            joined_df.groupBy("value").count(), [(1, 6400), (2, 800), (None, 800)]
        )
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 4000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
