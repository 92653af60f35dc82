"""Builders for small document DataFrames. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "twin",
    "host",
    "keys",
    "count",
    "words",
    "item",
    "lot",
    "tokens",
    "level0",
    "odd.name",
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no passage with text from a different seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiounrstlé", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame from tuples and Arrow types keyed by column name, coalesced to two partitions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    ).coalesce(2)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_types: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, *extra) tuples, appending ``CONFLICTING_COLUMNS``."""
    padded_rows = (row + ("spare",) * len(CONFLICTING_COLUMNS) for row in rows)
    return make_df(
        spark,
        padded_rows,
        doc_id="int64",
        text="string",
        **extra_types,
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    return make_df(spark, rows, doc_id="int64", label="int32")


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \n\t ",
        make_random_text(900, 40_000),
        "ab" * 20_000,
        "\0😀 " + make_random_text(901, 30),
    ]
    duplicate_rows = [(first_id + 10, make_random_text(902, 60))] * 2
    duplicate_id_rows = [
        (first_id + 11, make_random_text(903, 60)),
        (first_id + 11, make_random_text(904, 60)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_rows,
        *duplicate_id_rows,
        (None, make_random_text(905, 60)),
        (None, None),
    ]


def count_row_values(rows: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, rows.select(*columns).collect()))
