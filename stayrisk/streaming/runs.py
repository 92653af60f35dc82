"""Scheduled entry points for the streaming jobs. Each processes new input since the last run and returns the result.

Use the same ``output_dir`` for every run; it holds the output tables and the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.sources.csv_exports import stream_export_lines
from stayrisk.sources.tables import read_table, stream_table
from stayrisk.streaming.cohort import CohortUpdater
from stayrisk.streaming.ingestion import ExportLoader
from stayrisk.streaming.monitoring import MissingValueMonitor, ModelMonitor
from stayrisk.streaming.scoring import StayScorer

FILES_PER_BATCH = 1000


def ingest_export_stream(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    line_end: str | None = None,
) -> DataFrame:
    """Ingest new CSV exports from ``csv_dir``, loading each line exactly once, and return the counts per export."""
    job = ExportLoader(spark, output_dir)
    job.catch_up(stream_export_lines(spark, csv_dir, files_per_batch, line_end))
    return job.tally()


def update_cohort_from_stream(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the first-stay cohort from the message feed, handling late-arriving earlier stays and corrections."""
    job = CohortUpdater(spark, output_dir)
    job.catch_up(stream_table(spark, feed_dir, "encounter_feed", files_per_batch))
    return job.cohort()


def score_stay_stream(
    spark: SparkSession,
    feed_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each stay's risk score from the message feed, using the logistic models in ``data_dir``."""
    job = StayScorer(read_table(spark, data_dir, "linear_terms"), output_dir)
    job.catch_up(stream_table(spark, feed_dir, "encounter_feed", files_per_batch))
    return job.scores()


def monitor_missing_values(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the daily missing-value rate per column from the message feed."""
    job = MissingValueMonitor(spark, output_dir)
    job.catch_up(stream_table(spark, feed_dir, "encounter_feed", files_per_batch))
    return job.profile()


def monitor_model_scores(
    spark: SparkSession,
    scores_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each model's daily confusion counts, accuracy and failed score count from ``scores_dir``."""
    job = ModelMonitor(spark, output_dir)
    job.catch_up(stream_table(spark, scores_dir, "risk_scores", files_per_batch))
    return job.figures()
