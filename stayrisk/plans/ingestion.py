"""Ingestion jobs for CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.schema import STAY_COLUMNS
from stayrisk.sources.csv_exports import (
    validate_lines,
    is_valid,
    quarantined_lines,
    read_export_lines,
    cast_fields,
)
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize
from stayrisk.sources.tables import STAYS, read_table


def load_exports(out: JobFolder, csv_dir: str, line_end: str | None) -> DataFrame:
    """Parse exports once, write invalid lines to ``quarantine``, and return the valid stays with their ``raw_line``."""
    parsed_df = materialize(
        cast_fields(validate_lines(read_export_lines(out.spark, csv_dir, line_end)))
    )
    out.write("quarantine", quarantined_lines(parsed_df))
    return parsed_df.filter(is_valid()).select(*STAY_COLUMNS, "raw_line")


def ingest_exports(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    line_end: str | None = None
) -> DataFrame:
    """Load CSV exports with headers into a typed ``stays`` table, writing invalid lines to ``quarantine``.

    The output directory can be used as the ``data_dir`` of any job that reads only stays.
    """
    out = JobFolder.open(spark, "ingest_exports", output_dir)
    return out.write(STAYS, load_exports(out, csv_dir, line_end).select(*STAY_COLUMNS))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid archived export lines with their file, line number and reason so the sender can fix them."""
    invalid_df = quarantined_lines(
        validate_lines(read_table(spark, data_dir, "encounter_lines"))
    )
    return JobFolder.open(spark, "quarantine_bad_lines", output_dir).write(
        "quarantine", invalid_df
    )
