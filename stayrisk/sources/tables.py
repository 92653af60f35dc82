"""Read Parquet input tables from a data directory and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrisk.schema import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    NODE_SCHEMA,
    SCORE_SCHEMA,
    STAY_SCHEMA,
    TERM_SCHEMA,
)
from stayrisk.session import configure_codegen_method_limit
from stayrisk.sources import files
from stayrisk.sources.job_folder import JobFolder

# Output name that jobs use when publishing a stays table.
STAYS = "stays"

TABLE_SCHEMAS = {
    "encounters": STAY_SCHEMA,
    "encounter_lines": LINE_SCHEMA,
    "encounter_feed": FEED_SCHEMA,
    "risk_scores": SCORE_SCHEMA,
    "linear_terms": TERM_SCHEMA,
    "tree_nodes": NODE_SCHEMA,
}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order. Raise ``ValueError`` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "Table does not match its declared schema: " + "; ".join(mismatches)
        )
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    If ``encounters`` is missing, fall back to the stays that an ingestion or merge job published to ``data_dir``.
    """
    configure_codegen_method_limit(spark)
    path = f"{data_dir}/{name}.parquet"
    job_folder = JobFolder(spark, str(data_dir))
    is_job_output = (
        name == "encounters"
        and not files.exists(spark, path)
        and job_folder.latest(STAYS)
    )
    return enforce_schema(
        job_folder.read(STAYS) if is_job_output else spark.read.parquet(path),
        TABLE_SCHEMAS[name],
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of table ``name``."""
    configure_codegen_method_limit(spark)
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
