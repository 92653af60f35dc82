"""Incrementally maintain the first-stay cohort from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.recodes import readmission_label
from stayrisk.operators.selection import (
    MESSAGE_VERSION_COLUMNS,
    is_eligible_for_readmission,
)
from stayrisk.schema import DISCHARGE, KEY, LABEL, PATIENT
from stayrisk.streaming.job import StreamingJob
from stayrisk.streaming.tables import UpsertTable


class CohortUpdater(StreamingJob):
    """Upsert the latest version of each patient's earliest stay.

    That message is the patient's streaming state. Excluded patients are soft-deleted with a tombstone row but
    keep their state, so a later stay cannot replace the first one and a correction can still restore them.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._patients = UpsertTable(self.folder.child("cohort"), [PATIENT])

    def transform(self, stream: DataFrame) -> DataFrame:
        entry = F.struct(KEY, "message_id", DISCHARGE, readmission_label().alias(LABEL))
        ordering_key = F.struct(
            F.bitwise_not(KEY).alias("earliness"), *MESSAGE_VERSION_COLUMNS
        )
        first_stays = stream.groupBy(PATIENT).agg(
            F.max_by(entry, ordering_key).alias("entry")
        )
        return first_stays.select(PATIENT, "entry.*").withColumn(
            "is_removed", ~is_eligible_for_readmission()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._patients.upsert(batch, batch_id)

    def cohort(self) -> DataFrame:
        """Return the current cohort, excluding soft-deleted patients."""
        return self._patients.read().filter(~F.col("is_removed")).drop("is_removed")
