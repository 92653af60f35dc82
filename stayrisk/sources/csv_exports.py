"""Read CSV exports of stays (with headers) line by line, validate them, and cast them to the declared schema.

Spark's CSV reader silently repairs malformed quotes, drops some control characters and skips only a file's
first header. Lines are therefore read as text, then validated and split with string functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from stayrisk.functions.conditions import any_of
from stayrisk.schema import IDS, KEY, STAY_COLUMNS, STAY_SCHEMA
from stayrisk.session import configure_codegen_method_limit
from stayrisk.sources import files

VALID = "valid"
SKIPPED = "skipped"
QUARANTINE_REASONS = ("bad_shape", "missing_id", "bad_integer")

_HEADER_START = f"{KEY},"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_QUOTING = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"

_INTEGER_FIELDS = [field for field in STAY_SCHEMA if field.dataType != StringType()]


def read_export_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a CSV file or a directory of them as one (``file_name``, ``raw_line``) row per line.

    If exports are too large for a single file, all of them may instead be supplied as part files under
    ``file_name=<export>`` partition directories. Without ``line_sep``, any standard line separator is accepted.
    """
    return _load_lines_with_file_name(spark, spark.read, path, line_sep)


def stream_export_lines(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream lines from incoming files in the same format as ``read_export_lines``."""
    return _load_lines_with_file_name(
        spark,
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        input_dir,
        line_sep,
    )


def _load_lines_with_file_name(
    spark: SparkSession, reader, path: str, line_sep: str | None
) -> DataFrame:
    configure_codegen_method_limit(spark)
    is_partitioned = files.glob_exists(spark, f"{path}/file_name=*")
    lines = reader.schema(
        "value string, file_name string" if is_partitioned else "value string"
    ).text(path, lineSep=line_sep)
    # Spark URI-encodes file names but leaves "+" as is. Escape it so url_decode does not turn it into a space.
    file_name = (
        F.col("file_name")
        if is_partitioned
        else F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    )
    # Spark reads an empty partition value as null.
    return lines.select(
        F.coalesce(file_name, F.lit("")).alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed string ``fields`` and its ``status``: valid, skipped, or the first validation error."""
    line, fields = F.col("raw_line"), F.col("fields")
    bad_shape, missing_id, bad_integer = QUARANTINE_REASONS
    status = (
        F.when(line.isNull() | (line == "") | line.startswith(_HEADER_START), SKIPPED)
        .when(fields.isNull() | (F.size(fields) != len(STAY_COLUMNS)), bad_shape)
        .when(any_of(_get_field_text(name) == "" for name in IDS), missing_id)
        .when(any_of(map(_is_bad_integer, _INTEGER_FIELDS)), bad_integer)
        .otherwise(VALID)
    )
    # explode blocks predicate pushdown so each line is split once. With a plain alias, filters would split it per field.
    return lines.withColumn(
        "fields", F.explode(F.array(_split_fields(line)))
    ).withColumn("status", status)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    unquoted = F.transform(
        raw_fields,
        lambda field: F.when(
            field.startswith('"'),
            F.replace(
                F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
            ),
        ).otherwise(field),
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_QUOTING), unquoted
    )


def _get_field_text(name: str) -> Column:
    return F.get("fields", STAY_COLUMNS.index(name))


def _is_bad_integer(field: StructField) -> Column:
    text = _get_field_text(field.name)
    return (text != "") & (
        ~text.rlike(_INTEGER) | text.try_cast(field.dataType).isNull()
    )


def cast_fields(validated_lines: DataFrame) -> DataFrame:
    """Replace ``fields`` with typed stay columns. Empty, missing or unparseable fields become null."""
    cast_exprs = [
        f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(STAY_SCHEMA)
    ]
    return validated_lines.selectExpr(
        *validated_lines.drop("fields").columns, *cast_exprs
    )


def is_valid() -> Column:
    """Return a predicate matching lines that passed validation."""
    return F.col("status") == VALID


def valid_stays(validated_lines: DataFrame) -> DataFrame:
    """Return one typed stay record per valid line."""
    return cast_fields(validated_lines.filter(is_valid())).select(*STAY_COLUMNS)


def quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the failure ``reason``."""
    invalid_lines = validated_lines.filter(F.col("status").isin(*QUARANTINE_REASONS))
    return invalid_lines.drop("fields", *STAY_COLUMNS).withColumnRenamed(
        "status", "reason"
    )


def count_lines_by_status(validated_lines: DataFrame) -> DataFrame:
    """Count total, valid, quarantined and skipped lines per file."""
    status = F.col("status")
    return validated_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_valid()).alias("n_valid"),
        F.count_if(status.isin(*QUARANTINE_REASONS)).alias("n_quarantined"),
        F.count_if(status == SKIPPED).alias("n_skipped"),
    )
