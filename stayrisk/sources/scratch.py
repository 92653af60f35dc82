"""Intermediate results stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayrisk.sources import files

_scratch_folders: dict[tuple[str, str], str] = {}
_setup_lock = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stayrisk-"))
        return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    with _setup_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_folders:
            scratch_dir = f"{checkpoint_dir}/stayrisk-scratch-{uuid4().hex}"
            files.create_temp_folder(spark, scratch_dir)
            _scratch_folders[cache_key] = scratch_dir
        return f"{_scratch_folders[cache_key]}/{uuid4().hex}"


def write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. A local DataFrame is coalesced to a single partition."""
    (rows.coalesce(1) if rows.isLocal() else rows).write.parquet(
        path, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet so later passes avoid recomputation and benefit from column pruning."""
    return write_and_read(rows, scratch_path(rows.sparkSession))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of a ``with`` block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
