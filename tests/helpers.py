"""Test helpers for building small tables, running jobs and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stayrisk.sources.tables import TABLE_SCHEMAS

SPARSE_VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using an input table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the named input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_pandas(df: DataFrame, *sort_by: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_by]) if sort_by else table
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    pd.testing.assert_frame_equal(
        actual.select(float_columns).to_pandas(),
        expected.select(float_columns).to_pandas(),
        rtol=1e-9,
        atol=1e-11,
    )


@contextmanager
def running(**steps: Callable) -> Iterator[dict[str, Future]]:
    """Run slow steps concurrently. Each test waits on its own future, so it only sees that step's failure."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(step) for name, step in steps.items()}
    finally:
        pool.shutdown(cancel_futures=True)
