"""Daily quality metrics for incoming stays and delivered scores. Late rows update the day they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.constants import typed_literal
from stayrisk.functions.numeric import DECISION_THRESHOLD
from stayrisk.functions.recodes import (
    INVALID_GENDER,
    UNKNOWN,
    readmission_label,
    utc_day,
)
from stayrisk.operators.confusion import (
    PROB,
    confusion_cells,
    is_valid_probability,
    with_accuracy,
)
from stayrisk.operators.profiling import count_flags, missing_flags
from stayrisk.schema import LABEL, STAY_COLUMNS
from stayrisk.streaming.job import StreamingJob
from stayrisk.streaming.tables import UpsertTable


class MissingValueMonitor(StreamingJob):
    """Count missing values per column and UTC day. Message IDs are kept in state to deduplicate resent messages."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._days = UpsertTable(
            self.folder.child("daily_missing"), ["sent_day", "column_name"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flags = missing_flags(
            stream_df, dict.fromkeys(STAY_COLUMNS, (UNKNOWN, INVALID_GENDER))
        )
        flagged_df = stream_df.withColumns(
            {**flags, "sent_day": utc_day("sent_at")}
        ).dropDuplicates(["message_id"])
        return (
            count_flags(
                flagged_df, [F.col(name) for name in STAY_COLUMNS], by=["sent_day"]
            )
            .select(
                "sent_day", "n_rows", F.posexplode("counts").alias("place", "n_missing")
            )
            .select(
                "sent_day",
                typed_literal(STAY_COLUMNS, "array<string>")[F.col("place")].alias(
                    "column_name"
                ),
                F.col("n_rows").alias("n_messages"),
                "n_missing",
                (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df, batch_id)

    def profile(self) -> DataFrame:
        """Return message and missing-value counts per day and column."""
        return self._days.read()


class ModelMonitor(StreamingJob):
    """Track confusion counts and failed scores per model, split and UTC day."""

    _GROUP = ("model_name", "split_name", "scored_day")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._days = UpsertTable(self.folder.child("daily_confusion"), self._GROUP)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_predicted_positive = F.when(
            is_valid_probability(), F.col(PROB) > DECISION_THRESHOLD
        )
        n_failed = F.count_if(~is_valid_probability()).alias("n_failed")
        labeled_df = stream_df.withColumns(
            {LABEL: readmission_label(), "scored_day": utc_day("scored_at")}
        )
        return with_accuracy(
            labeled_df.groupBy(*self._GROUP).agg(
                n_failed, *confusion_cells(is_predicted_positive)
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df, batch_id)

    def figures(self) -> DataFrame:
        """Return the failed score count, confusion counts and accuracy per model, split and day."""
        return self._days.read()
