"""Tests that a build's task size stays bounded as its input grows and that the session config is restored."""

import pytest
from pyspark.sql.functions import explode, lit, rand, sequence

from tests.support import records
from tillhouse.model.silver import to_silver
from tillhouse.operators import task_size
from tillhouse.operators.parallel import shuffle_partitions
from tillhouse.plans import star_build
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_build_scales_scan_and_shuffle_partitions_with_bronze_size(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_conf = (spark.conf.get(MAX_PARTITION_BYTES_KEY), shuffle_partitions(spark))

    def spy_to_silver(bronze_df, *args):
        partition_counts.extend(
            [bronze_df.rdd.getNumPartitions(), shuffle_partitions(spark)]
        )
        return to_silver(bronze_df, *args)

    monkeypatch.setattr(task_size, "TASK_BYTES", 10_000)
    monkeypatch.setattr(star_build, "to_silver", spy_to_silver)
    ids = explode(sequence(lit(1), lit(20_000)))
    raw_df = records(spark, {}).withColumn("order_id", ids).withColumn("sales", rand(1))
    result = star_build.StarBuild(
        raw_df, Lake(spark, str(tmp_path)), star_build.FACT_AND_KPIS
    ).run()

    min_partitions = (
        sum(path.stat().st_size for path in (tmp_path / "bronze").rglob("part-*"))
        // 10_000
    )
    assert min(partition_counts) >= min_partitions > original_conf[1]
    assert result.gold["fact_sales"].count() == 20_000
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        shuffle_partitions(spark),
    ) == original_conf


def test_config_is_restored_after_overlapping_jobs_and_failure(spark, monkeypatch):
    monkeypatch.setattr(task_size, "TASK_BYTES", 100)
    stored_df = materialize(spark.range(5000))
    original_conf = (spark.conf.get(MAX_PARTITION_BYTES_KEY), shuffle_partitions(spark))
    with pytest.raises(ZeroDivisionError), task_size.bounded_tasks(stored_df):
        with task_size.bounded_tasks(stored_df):
            tuned_partitions = shuffle_partitions(spark)
        assert shuffle_partitions(spark) == tuned_partitions > original_conf[1]
        raise ZeroDivisionError
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        shuffle_partitions(spark),
    ) == original_conf
