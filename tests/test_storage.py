"""Tests for input schema validation, scratch storage and JobFolder guarantees."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayrisk.schema import STAY_SCHEMA
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize, get_checkpoint_dir
from stayrisk.sources.tables import enforce_schema, read_table


@pytest.fixture
def folder(spark, tmp_path):
    return JobFolder.open(spark, "test", str(tmp_path))


def test_enforce_schema_rejects_missing_columns_and_wrong_types(spark, odd_dir):
    invalid_df = (
        read_table(spark, odd_dir, "encounters")
        .drop("race")
        .withColumn("diag_1", F.lit(4.5))
    )
    with pytest.raises(
        ValueError,
        match="race should be string but is absent; diag_1 should be string but is double",
    ):
        enforce_schema(invalid_df, STAY_SCHEMA)


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_leaves_previous_version_readable(spark, folder):
    previous_df = folder.write("numbers", spark.range(3))
    folder.write("numbers", spark.range(5))
    assert (previous_df.count(), folder.read("numbers").count()) == (3, 5)


def test_failed_write_keeps_last_committed_version(spark, folder):
    folder.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        folder.write(
            "numbers",
            spark.range(9, numPartitions=1).filter(
                F.assert_true(F.col("id") < 5).isNull()
            ),
        )
    with pytest.raises(KeyboardInterrupt), folder.publish("numbers") as path:
        spark.range(7).write.parquet(path)
        raise KeyboardInterrupt
    assert folder.read("numbers").count() == 3
    assert (
        folder.write("numbers", spark.range(4)).count()
        == folder.read("numbers").count()
        == 4
    )


def test_reading_missing_output_raises(folder):
    with pytest.raises(FileNotFoundError):
        folder.read("nothing")


def test_cached_report_is_reused_only_for_same_rows_and_settings(spark, folder):
    def get_or_compute_report(df, setting, value):
        return (
            folder.bound_to(df, setting)
            .child("progress")
            .report_once("trial", lambda: value)
        )

    assert get_or_compute_report(spark.range(4), "a", 1) == 1
    assert get_or_compute_report(spark.range(4).repartition(3), "a", 2) == 1
    assert get_or_compute_report(spark.range(4), "b", 3) == 3
    assert get_or_compute_report(spark.range(1, 5), "a", 4) == 4
