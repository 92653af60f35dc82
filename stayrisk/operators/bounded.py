"""Collect and join helpers that check a DataFrame's size before holding it in memory or broadcasting it."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stayrisk import limits
from stayrisk.sources.scratch import materialize


def local_table(
    spark: SparkSession, records: Iterable[dict], schema: str | StructType
) -> DataFrame:
    """Create a small in-memory DataFrame that Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"4L + zeroifnull(octet_length({value}))"
    if isinstance(data_type, ArrayType):
        return f"zeroifnull(aggregate({value}, 4L, (n, item) -> n + {_value_size_sql('item', data_type.elementType)}))"
    if isinstance(data_type, StructType):
        return _fields_size_sql(data_type, f"{value}.")
    return "8L"


def _fields_size_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    )


def is_small(table: DataFrame) -> bool:
    """Return whether a table is within the broadcast row and byte limits, measured on the executors."""
    n_rows, n_bytes = table.selectExpr(
        "count(*)", f"zeroifnull(sum({_fields_size_sql(table.schema)}))"
    ).first()
    return n_rows <= limits.SMALL_TABLE_ROWS and n_bytes <= limits.SMALL_TABLE_BYTES


def _collect_if_small(summary: DataFrame) -> list[Row] | None:
    """Collect all rows if they are within the size limits, otherwise return None.

    For rows over the per-row byte budget, only the size is fetched until the total is known to fit.
    """
    size_sql = _fields_size_sql(summary.schema)
    row_budget = limits.SMALL_TABLE_BYTES // limits.SMALL_TABLE_ROWS
    with_size = summary.selectExpr(
        f"{size_sql} AS size", f"if({size_sql} <= {row_budget}, struct(*), NULL) AS row"
    )
    fetched = with_size.take(limits.SMALL_TABLE_ROWS + 1)
    if (
        len(fetched) > limits.SMALL_TABLE_ROWS
        or sum(n_bytes for n_bytes, _ in fetched) > limits.SMALL_TABLE_BYTES
    ):
        return None
    rows = [row for _, row in fetched]
    return summary.collect() if None in rows else rows


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary in driver memory (``isLocal()``) if it is small, otherwise in shared storage.

    Collected rows are sorted so that floating-point sums over them do not depend on the input order.
    """
    if summary.isLocal():
        return summary
    rows = _collect_if_small(summary)
    if rows is None:
        return materialize(summary)
    table = pa.Table.from_pylist(
        [row.asDict(recursive=True) for row in rows], to_arrow_schema(summary.schema)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_nested(field.type)
    ]
    return summary.sparkSession.createDataFrame(
        table.sort_by(sort_keys) if sort_keys else table, summary.schema
    )


def collect_small(summary: DataFrame, description: str) -> list[Row]:
    """Collect a small result, such as one row per model. Raise ``ValueError`` if it exceeds the row limit."""
    rows = summary.take(limits.SMALL_TABLE_ROWS + 1)
    if len(rows) > limits.SMALL_TABLE_ROWS:
        raise ValueError(f"More than {limits.SMALL_TABLE_ROWS} {description}")
    return rows


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-safe inner or left join to a lookup table with one row per join key.

    A small lookup table is broadcast. Otherwise the fact rows are salted, and each lookup row is replicated
    only for the salts that occur with its key, so only hot keys fan out.
    """
    lookup = materialize_summary(lookup)
    return _broadcast_or_salted_join(facts, lookup, on, how, lookup.isLocal())


def join_stored(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a stored table like ``join_lookup``, but measure its size on the executors instead of collecting it."""
    return _broadcast_or_salted_join(facts, lookup, on, how, is_small(lookup))


def _broadcast_or_salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    if broadcast:
        return facts.join(F.broadcast(lookup), list(on), how)
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(limits.JOIN_SALTS))
    salted_facts = materialize(facts.withColumn("_salt", salt))
    salted_lookup = salted_facts.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")
