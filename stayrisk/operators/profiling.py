"""Multi-column data profiling. The number of Spark jobs does not grow with the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayrisk.operators.bounded import local_table, materialize_summary
from stayrisk.operators.ordering import exact_quartiles, with_position
from stayrisk.schema import LABEL
from stayrisk.sources.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct counts use 2^14 sketch entries: exact below that, with a standard error of 0.8% above.
_SKETCH_BITS = 14

# Number of input partitions whose sketches are pre-aggregated before the final merge.
_SKETCHES_PER_MERGE = 256


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    data_type: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, with ``keep_cols``, ``column_name`` and ``value_col``."""
    cast_df = df.selectExpr(
        *keep_cols, *(f"CAST(`{name}` AS {data_type}) AS `{name}`" for name in columns)
    )
    return cast_df.unpivot(list(keep_cols), None, "column_name", value_col).filter(
        F.col(value_col).isNotNull()
    )


def fill_missing_column_stats(
    columns: Sequence[str], stats_df: DataFrame, zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row to the per-column statistics for each column that has no non-null values."""
    names_df = local_table(
        stats_df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    return names_df.join(F.broadcast(stats_df), "column_name", "left").fillna(
        0, list(zero_fill_cols)
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name``, non-null ``level_text`` and the ``by`` columns."""
    long_df = stack_columns(df, columns, "level_text", "string", by)
    return long_df.groupBy("column_name", "level_text", *by).agg(
        F.count("*").alias("n_rows")
    )


def rank_levels(
    counts_df: DataFrame, output_col: str, ascending: bool = False
) -> DataFrame:
    """Rank each column's levels by count, starting at 1 and breaking ties by code point."""
    count_key = F.col("n_rows") if ascending else -F.col("n_rows")
    ranked_df = with_position(
        materialize_summary(counts_df),
        ["column_name"],
        F.struct(count_key.alias("n"), "level_text"),
        output_col,
    )
    return ranked_df.withColumn(output_col, (F.col(output_col) + 1).cast("int"))


def most_frequent(value_col: str, count_col: str = "n_rows") -> Column:
    """Aggregate level counts to the ``value_col`` of the most frequent level, breaking ties by lowest level."""
    return F.min_by(value_col, F.struct((-F.col(count_col)).alias("n"), "level_text"))


def level_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's cardinality and most frequent level; ``one_hot_width`` is the sum of the cardinalities."""
    summary_df = (
        level_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_levels"),
            most_frequent("level_text").alias("top_level"),
            F.max("n_rows").alias("top_count"),
        )
    )
    full_summary_df = materialize_summary(
        fill_missing_column_stats(columns, summary_df, ["n_levels", "top_count"])
    )
    one_hot_width = sum(
        row.n_levels for row in full_summary_df.select("n_levels").collect()
    )
    return full_summary_df.withColumn(
        "one_hot_width", F.lit(one_hot_width).cast("bigint")
    )


def positive_rates(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute the stay count, positive count and positive rate per group."""
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("n_stays"), F.sum(LABEL).alias("positives")
    )
    return counts_df.withColumn("rate", F.col("positives") / F.col("n_stays"))


def rates_by_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``positive_rates`` per level of non-null recoded columns, plus the ratio to the overall rate."""
    rates_df = positive_rates(
        stack_columns(df, columns, "level_text", "string", [LABEL]),
        ["column_name", "level_text"],
    )
    column_window = Window.partitionBy("column_name")
    overall_rate = F.sum("positives").over(column_window) / F.sum("n_stays").over(
        column_window
    )
    return rates_df.withColumn("relative_rate", F.try_divide("rate", overall_rate))


def missing_flags(
    df: DataFrame, markers: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Build a condition per column that matches nulls and, for string columns, the missing-value markers."""
    dtypes = dict(df.dtypes)

    def is_missing(name: str) -> Column:
        value = F.col(name)
        return (
            value.isNull() | value.isin(*markers[name])
            if dtypes[name] == "string" and markers[name]
            else value.isNull()
        )

    return {name: is_missing(name) for name in markers}


def count_flags(
    df: DataFrame, flags: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_rows`` and a ``counts`` array with the number of rows where each flag is true."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.array(*map(F.count_if, flags)).alias("counts")
    )


def _summary_aggs() -> list[Column]:
    return [
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


SUMMARY_COLUMNS = (
    "mean_value",
    "std_dev",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
)


def describe_exact(df: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null count, plus exact statistics and quartiles for integer columns.

    The input is scanned twice: once for the non-null counts, and once for the value frequencies from which
    the other statistics are derived.
    """
    columns_df = local_table(
        df.sparkSession,
        [
            {"column_name": name, "column_no": position, "data_type": data_type}
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ],
        "column_name string, column_no int, data_type string",
    )
    non_null_counts_df = (
        df.agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.count, df.columns)).alias("counts"),
        )
        .select("n_rows", F.posexplode("counts").alias("place", "n_filled"))
        .withColumn("column_no", F.col("place") + 1)
    )
    long_df = stack_columns(df, numeric_columns(df), "value", "bigint")
    frequencies_df = materialize(
        long_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    value = F.col("value").cast("double")
    means_df = frequencies_df.groupBy("column_name").agg(
        (F.sum(n * value) / F.sum(n)).alias("mean_value")
    )
    variance = F.try_divide(F.sum(n * (value - F.col("mean_value")) ** 2), F.sum(n) - 1)
    summary_df = (
        frequencies_df.join(F.broadcast(means_df), "column_name")
        .groupBy("column_name", "mean_value")
        .agg(
            F.sqrt(variance).alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        columns_df.join(non_null_counts_df, "column_no")
        .join(summary_df, "column_name", "left")
        .join(
            exact_quartiles(frequencies_df, ["column_name"], "value", copies="n"),
            "column_name",
            "left",
        )
        .select(*columns_df.columns, "n_rows", "n_filled", *SUMMARY_COLUMNS)
    )


def describe_approx(df: DataFrame) -> DataFrame:
    """Compute summary statistics for the integer columns in one pass; only the quartiles are approximate."""
    columns = numeric_columns(df)
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    summary_df = (
        stack_columns(df, columns, "value", "bigint")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_filled"),
            *_summary_aggs(),
            quartiles.alias("quartiles"),
        )
        .withColumns({f"q{25 * k}": F.col("quartiles")[k - 1] for k in (1, 2, 3)})
    )
    return fill_missing_column_stats(columns, summary_df, ["n_filled"]).select(
        "column_name", "n_filled", *SUMMARY_COLUMNS
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count (theta sketch) in one pass."""
    # Hashing gives all columns the same type and counts empty strings, which the sketch would otherwise skip.
    hashed_df = df.selectExpr(
        *(
            f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
            for name in df.columns
        )
    )
    approx_distinct = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    estimates_df = (
        stack_columns(hashed_df, df.columns, "value", "bigint")
        .groupBy("column_name", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.count("*").alias("n_filled"),
            F.theta_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            approx_distinct.alias("approx_distinct"),
        )
    )
    return fill_missing_column_stats(
        df.columns, estimates_df, ["n_filled", "approx_distinct"]
    )


def get_lowest_key_rows(df: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    """Return the rows with the lowest keys. Only the key column is fully scanned; the rest use predicate pushdown."""
    max_key = max(
        (row[key_col] for row in df.select(key_col).orderBy(key_col).take(n_rows)),
        default=None,
    )
    return df.filter(F.col(key_col) <= max_key).orderBy(key_col).limit(n_rows)
