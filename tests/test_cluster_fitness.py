"""Tests for large-cluster requirements: efficient query plans, shared storage and self-contained tasks."""

import re
import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from cohortspark.functions import csv_lines
from cohortspark.plans import kpi_reports, logs, revenue
from cohortspark.session import temporary_settings
from cohortspark.sources.workspace import materialize, get_shared_dir
from cohortspark.streaming import jobs
from tests.support import physical_plan


def test_watchlist_search_broadcasts_only_headers_and_avoids_shuffle_by_file(
    spark, odd_dir
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(logs.watchlist_search(spark, odd_dir))
    assert not re.findall(
        r"Cartesian|SinglePartition|BatchEvalPython|partitioning\(file_id", plan
    )
    assert plan.count("BroadcastExchange ") == 1 and plan.count("Exchange ") <= 4


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        status_plan = physical_plan(kpi_reports.user_month_status(spark, odd_dir))
        ltv_plan = physical_plan(revenue.realized_ltv(spark, odd_dir))
    for pushed_filter in (
        "GreaterThanOrEqual(day_key,20250301)",
        "EqualTo(app_id,7101)",
    ):
        assert pushed_filter in status_plan
    assert "GreaterThanOrEqual(part_date,2025-03-01)" in ltv_plan
    assert "loaded_at" not in status_plan and "props" not in ltv_plan


@pytest.mark.parametrize("job", [logs.log_cells, logs.id_match_records])
def test_log_records_are_split_once_without_shuffle(spark, odd_dir, job):
    plan = physical_plan(job(spark, odd_dir))
    assert plan.count("split(record_text") == 1
    assert "Exchange hashpartitioning" not in plan


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_tasks_deserialize_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['cohortspark'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps([csv_lines.read_both_ways, csv_lines.read_records])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
