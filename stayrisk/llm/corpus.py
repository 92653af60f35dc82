"""Shared operator helpers for identifying documents and materializing intermediate tables.

A document table has an integer ``doc_id``, a string ``text`` and any other columns. Both may be null or duplicated,
so operators use a composite key: ``doc`` is the ID with nulls sorted last, and ``twin`` is a text hash that
distinguishes different texts with the same ID. Rows with the same key are treated as the same document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.operators.bounded import is_small
from stayrisk.sources.scratch import materialize

DOCUMENT_KEY = ["doc", "twin"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def nulls_last(column: str) -> Column:
    """Convert an integer column to a non-null sort key that orders nulls last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_MAX_ID))


def document_key_columns() -> list[Column]:
    """Return the expressions for a document table's ``DOCUMENT_KEY`` columns."""
    return [
        nulls_last("doc_id").alias("doc"),
        F.xxhash64(text_or_empty()).alias("twin"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing input columns of the same name in place."""
    inputs = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            inputs | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory and clean up shuffle files used only to compute them."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP, None) is not None:
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP)


def store_for_join(rows: DataFrame) -> DataFrame:
    """Call ``store`` and add a broadcast hint if the result is small, to avoid shuffling the other side of a join."""
    stored = store(rows)
    return F.broadcast(stored) if is_small(stored) else stored
