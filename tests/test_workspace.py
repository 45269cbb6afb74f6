"""Tests that intermediate data uses the configured checkpoint directory, and never local disk on a cluster."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from blotter.plans import listings, listings_sql, near_repeats, near_repeats_sql
from blotter.workspace import ScratchSpace, new_folder, get_checkpoint_dir
from tests.support import assert_matches_sql


def session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_dir = new_folder(spark, "job")
    second_dir = new_folder(spark, "job")
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_session_falls_back_to_temp_dir(tmp_path):
    with mock.patch("tempfile.tempdir", str(tmp_path)):
        assert get_checkpoint_dir(session("local[4]", None)).startswith(str(tmp_path))


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        table_file = Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)
        assert table_file.exists()
        raise ZeroDivisionError
    scratch_dir = table_file.parents[1]
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


@pytest.mark.parametrize(
    "job, sql",
    [
        (listings.sort_incidents_by_code, listings_sql.SORT_INCIDENTS_BY_CODE),
        (near_repeats.near_repeat_series, near_repeats_sql.NEAR_REPEAT_SERIES),
    ],
    ids=["numbering", "series"],
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, as_if_large, job, sql
):
    result_df = job(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, sql)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, awkward_dir, sql)
