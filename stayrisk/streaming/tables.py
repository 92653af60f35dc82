"""Parquet tables written one micro-batch at a time. Write cost scales with batch size, not table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.operators.selection import first_per_key
from stayrisk.sources import files
from stayrisk.sources.job_folder import JobFolder

_BATCH, _SNAPSHOT = "batch", "snapshot"
_BATCH_ID = "_batch_id"


def _batch_dir_name(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:010d}"


def _list_batch_ids(folder: JobFolder, prefix: str) -> list[int]:
    dir_names = files.list_names(folder.spark, folder.path)
    return [
        int(name.removeprefix(f"{prefix}-"))
        for name in dir_names
        if name.startswith(f"{prefix}-")
    ]


def _read_parquet(folder: JobFolder, dir_names: Sequence[str]) -> DataFrame:
    paths = [path for path in map(folder.latest, dir_names) if path]
    if not paths:
        raise FileNotFoundError(f"No batch has been stored in {folder.path} yet")
    return folder.spark.read.parquet(*paths)


@dataclass(frozen=True)
class AppendTable:
    """Append-only table with idempotent writes: a replayed batch overwrites its previous output."""

    folder: JobFolder

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one batch."""
        self.folder.write(_batch_dir_name(_BATCH, batch_id), batch_df)

    def read(self) -> DataFrame:
        """Return the rows of all completed batches."""
        return _read_parquet(
            self.folder,
            [
                _batch_dir_name(_BATCH, batch_id)
                for batch_id in _list_batch_ids(self.folder, _BATCH)
            ],
        )


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table that keeps the row with the highest ``version`` per key, breaking ties by latest batch.

    Each batch writes only its own rows. Reads merge recent batches with the latest snapshot, and a new
    snapshot is written every ``snapshot_every`` batches to keep reads cheap.
    """

    folder: JobFolder
    keys: Sequence[str]
    version: Sequence[str] = ()
    snapshot_every: int = 20

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows of one batch by key."""
        self.folder.write(
            _batch_dir_name(_BATCH, batch_id),
            batch_df.withColumn(_BATCH_ID, F.lit(batch_id).cast("bigint")),
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self.folder.write(_batch_dir_name(_SNAPSHOT, batch_id), self._current())

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self._current().drop(_BATCH_ID)

    def _current(self) -> DataFrame:
        snapshot_ids = reversed(_list_batch_ids(self.folder, _SNAPSHOT))
        last_snapshot_id = next(
            (
                batch_id
                for batch_id in snapshot_ids
                if self.folder.latest(_batch_dir_name(_SNAPSHOT, batch_id))
            ),
            -1,
        )
        recent_dirs = [
            _batch_dir_name(_BATCH, batch_id)
            for batch_id in _list_batch_ids(self.folder, _BATCH)
            if batch_id > last_snapshot_id
        ]
        df = _read_parquet(
            self.folder, [_batch_dir_name(_SNAPSHOT, last_snapshot_id), *recent_dirs]
        )
        return first_per_key(
            df, self.keys, [F.desc(name) for name in (*self.version, _BATCH_ID)]
        )
