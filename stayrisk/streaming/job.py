"""Base class for resumable streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayrisk.operators.bounded import local_table
from stayrisk.session import configure_rocksdb_state_store
from stayrisk.sources import files
from stayrisk.sources.job_folder import JobFolder

_CHECKPOINT = "checkpoint"


class StreamingJob(ABC):
    """A streaming transformation with idempotent micro-batch writes for exactly-once semantics."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.folder = JobFolder.open(spark, type(self).__name__, output_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the stream of new or updated rows to pass to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed after a restart."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        configure_rocksdb_state_store(stream.sparkSession)
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder.path}/{_CHECKPOINT}")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, respecting the source's batch size limits, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        if files.list_names(self.folder.spark, self.folder.path) == [_CHECKPOINT]:
            # No input has arrived yet. Write empty placeholder tables for the first real batch to replace.
            self.store(
                local_table(self.folder.spark, [], self.transform(stream).schema), 0
            )
