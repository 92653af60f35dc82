"""Versioned storage for a job's tables, reports and models.

Each output is written to a new version directory, such as ``<name>/v00001``, and becomes visible once a
marker file commits it. Nothing is overwritten or deleted, so an interrupted run leaves the previous
version readable and a rerun never duplicates rows.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.concurrency import map_concurrently
from stayrisk.sources import files
from stayrisk.sources.scratch import get_checkpoint_dir, write_and_read

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"
_MANIFEST = "_KEPT_FILES"
_REPORT_FILE = "report.json"
_VERSION = re.compile(r"v\d+")


@dataclass(frozen=True)
class JobFolder:
    """A job's output directory. Only one run may write to it at a time."""

    spark: SparkSession
    path: str
    inputs: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "JobFolder":
        """Open ``output_dir``, defaulting to a unique path for the job under the shared checkpoint directory."""
        path = str(
            output_dir
            or f"{get_checkpoint_dir(spark)}/stayrisk-output/{job_name}-{uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, path)
        return cls(spark, path)

    def child(self, name: str) -> "JobFolder":
        """Return a subdirectory for a group of outputs."""
        return replace(self, path=f"{self.path}/{name}")

    def bound_to(self, df: DataFrame, *settings: Any) -> "JobFolder":
        """Return a copy scoped to a fingerprint of ``df`` and ``settings``, so a restart ignores stale outputs."""
        count_and_hash = df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*df.columns))
        ).first()
        return replace(
            self,
            inputs=hashlib.sha256(
                repr((self.inputs, *count_and_hash, settings)).encode()
            ).hexdigest(),
        )

    def latest(self, name: str) -> str | None:
        """Return the path of an output's latest committed version, or None if there is none."""
        paths = (
            self._version_path(name, version)
            for version in sorted(self._versions(name), reverse=True)
        )
        return next((path for path in paths if self._is_usable(path)), None)

    def locate(self, name: str) -> str:
        """Like ``latest``, but raise ``FileNotFoundError`` if there is no committed version."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"No complete version of {name} in {self.path}")
        return path

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield the path of an output's next version, and commit it if the block succeeds."""
        path = self._version_path(name, max(self._versions(name), default=0) + 1)
        yield path
        files.write_json(
            self.spark, f"{path}/{_COMPLETION_MARKER}", {"inputs": self.inputs}
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Publish a Parquet table and read it back."""
        with self.publish(name) as path:
            return write_and_read(df, path, partition_by)

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and publish independent tables concurrently."""
        tables = map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )
        return dict(zip(builders, tables))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        path = self.locate(name)
        manifest = f"{path}/{_MANIFEST}"
        retained_files = (
            files.read_json(self.spark, manifest)
            if files.exists(self.spark, manifest)
            else []
        )
        return self.spark.read.parquet(
            path, *(f"{self.path}/{name}/{file}" for file in retained_files)
        )

    @contextmanager
    def rewrite(
        self, name: str, keys: DataFrame | None
    ) -> Iterator[tuple[DataFrame, str]]:
        """Publish a copy-on-write version, replacing only files that contain any of ``keys`` (all files if None).

        Yields the rows of the affected files and the output path for their replacements. Unaffected files stay in
        place and are listed in the new version's manifest.
        """
        affected_rows, retained_files = self.read(name), []
        if keys is not None:
            matched_rows = affected_rows.select(
                *keys.columns, "_metadata.file_name"
            ).join(keys, keys.columns, "left_semi")
            affected_files = {
                row.file_name
                for row in matched_rows.select("file_name").distinct().collect()
            }
            current_files = [
                file.split("/")[-2:] for file in affected_rows.inputFiles()
            ]
            retained_files = sorted(
                f"{version}/{file}"
                for version, file in current_files
                if file not in affected_files
            )
            paths = [
                f"{self.path}/{name}/{version}/{file}"
                for version, file in current_files
                if file in affected_files
            ]
            affected_rows = (
                self.spark.read.schema(affected_rows.schema).parquet(*paths)
                if paths
                else affected_rows.limit(0)
            )
        with self.publish(name) as path:
            yield affected_rows, path
            files.write_json(self.spark, f"{path}/{_MANIFEST}", retained_files)

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building and publishing it first if there is no committed version."""
        return self.read(name) if self.latest(name) else self.write(name, build())

    def save(self, name: str, artifact: Any) -> str:
        """Publish any object with a ``save(path)`` method, and return that path."""
        with self.publish(name) as path:
            artifact.save(path)
        return path

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and publish them as JSON."""
        log.info("%s: %s", name, metrics)
        with self.publish(name) as path:
            files.write_json(self.spark, f"{path}/{_REPORT_FILE}", metrics)

    def read_report(self, name: str) -> Any:
        """Read the latest committed version of a report."""
        return files.read_json(self.spark, f"{self.locate(name)}/{_REPORT_FILE}")

    def report_once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the stored report, computing and publishing it first if there is no committed version."""
        if not self.latest(name):
            self.report(name, compute())
        return self.read_report(name)

    def _is_usable(self, path: str) -> bool:
        marker = f"{path}/{_COMPLETION_MARKER}"
        if not files.exists(self.spark, marker):
            return False
        return (
            self.inputs is None
            or files.read_json(self.spark, marker)["inputs"] == self.inputs
        )

    def _versions(self, name: str) -> list[int]:
        entries = files.list_names(self.spark, f"{self.path}/{name}")
        return [int(entry[1:]) for entry in entries if _VERSION.fullmatch(entry)]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/v{version:05d}"
