"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.concurrency import run_concurrently
from stayrisk.sources.csv_exports import (
    validate_lines,
    count_lines_by_status,
    quarantined_lines,
    valid_stays,
)
from stayrisk.sources.scratch import cached
from stayrisk.streaming.job import StreamingJob
from stayrisk.streaming.tables import AppendTable


class ExportLoader(StreamingJob):
    """Load each line from ``stream_export_lines`` exactly once, into the typed ``stays`` table or ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.stays = AppendTable(self.folder.child("stays"))
        self.quarantine = AppendTable(self.folder.child("quarantine"))
        self._tallies = AppendTable(self.folder.child("tallies"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_lines(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as validated_lines:
            run_concurrently(
                self.folder.spark,
                lambda: self.stays.append(valid_stays(validated_lines), batch_id),
                lambda: self.quarantine.append(
                    quarantined_lines(validated_lines), batch_id
                ),
                lambda: self._tallies.append(
                    count_lines_by_status(validated_lines), batch_id
                ),
            )

    def tally(self) -> DataFrame:
        """Return cumulative counts of total, valid, quarantined and skipped lines per export."""
        batch_counts = self._tallies.read()
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_counts.drop("file_name").columns
        )
        return batch_counts.groupBy("file_name").agg(*sum_exprs)
