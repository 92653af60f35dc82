"""Exact ranks, running totals and order statistics that never sort a whole group in one task.

Rows are first range-partitioned on the sort key into *slices* of roughly equal size. Window functions
run within each slice, and only one summary row per slice is combined across the group. Grouping columns
must not be null.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stayrisk import limits
from stayrisk.functions.conditions import as_flag
from stayrisk.functions.constants import typed_literal
from stayrisk.operators.bounded import join_lookup, materialize_summary

SLICE = "_slice"

_SAMPLES_PER_SLICE = 16
_SLICES_PER_CORE = 4
_SMALLEST_SLICE = 500


def with_slices(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a slice number that is non-decreasing in ``sort_key``. Equal keys share a slice.

    Slice boundaries are sampled and embedded in the plan as literals, so a recomputed task assigns the
    same slices. They only affect load balancing. Computing them scans ``df`` twice.
    """
    n_rows = 0 if df.isLocal() else df.count()
    target_parallelism = min(
        _SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        n_rows // _SMALLEST_SLICE,
    )
    n_slices = min(
        max(target_parallelism, math.ceil(n_rows / limits.ROWS_PER_SLICE)),
        limits.MAX_SLICES,
    )
    if n_slices <= 1:
        return df.withColumn(SLICE, F.lit(0))

    stride = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
    sample_df = df.select(sort_key.alias("key")).sample(
        n_slices * stride / n_rows, seed=0
    )
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, index: index % stride == stride - 1,
    )
    boundaries = json.loads(
        sample_df.agg(F.to_json(F.array_distinct(boundary_keys))).first()[0]
    )
    return _count_edges_below(
        df, sort_key, boundaries, ArrayType(sample_df.schema["key"].dataType)
    )


def _count_edges_below(
    df: DataFrame, sort_key: Column, boundaries: list, boundaries_type: ArrayType
) -> DataFrame:
    """Assign slice numbers by binary search, unrolled into one projection per bit, which Spark compiles to one loop."""
    sliced_df = df.withColumn(SLICE, F.lit(0))
    slice_bits = F.col(SLICE)
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = typed_literal(
            boundaries[2**power - 1 :: 2 ** (power + 1)], boundaries_type
        )
        sliced_df = sliced_df.withColumn(
            SLICE, 2 * slice_bits + as_flag(F.get(midpoints, slice_bits) < sort_key)
        )
    return sliced_df


def within_slice_window(by: Sequence[str], sort_key: Column) -> WindowSpec:
    """Return a window partitioned by group and slice, and ordered by ``sort_key``."""
    return Window.partitionBy(*by, SLICE).orderBy(sort_key)


def across_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries, of which there are at most about ``limits.MAX_SLICES``."""
    return Window.partitionBy(*by).orderBy(SLICE)


def sum_preceding(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of the window, excluding the current row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def window_total(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the entire window partition."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def running_totals(
    sliced_df: DataFrame, by: Sequence[str], sort_key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add each value column's sum over the group's preceding rows (``<col>_before``) and all its rows (``<col>_total``).

    ``sliced_df`` must come from ``with_slices`` with the same ``sort_key``, which must be unique within a group.
    """
    slice_keys = [*by, SLICE]
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *slice_keys,
            *(
                sum_preceding(name, across_slices_window(by)).alias(f"_{name}_offset")
                for name in value_cols
            ),
            *(
                window_total(name, across_slices_window(by)).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    return (
        sliced_df.withColumns(
            {
                f"{name}_before": sum_preceding(name, within_slice_window(by, sort_key))
                for name in value_cols
            }
        )
        .join(offsets_df, slice_keys)
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before") + F.col(f"_{name}_offset")
                for name in value_cols
            }
        )
        .drop(*(f"_{name}_offset" for name in value_cols))
    )


def with_position(
    df: DataFrame, by: Sequence[str], sort_key: Column, output_col: str = "position"
) -> DataFrame:
    """Add a 0-based row number within each group, in ascending order of a unique ``sort_key``."""
    if df.isLocal():
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(sort_key))
            .cast("bigint")
            - 1,
        )
    return with_position_from_slices(
        with_slices(df, sort_key), by, sort_key, output_col
    ).drop(SLICE)


def with_position_from_slices(
    sliced_df: DataFrame, by: Sequence[str], sort_key: Column, output_col: str
) -> DataFrame:
    """Add row numbers as in ``with_position`` to a DataFrame that already has a slice column."""
    totals_df = running_totals(
        sliced_df.withColumn("_rows", F.lit(1)), by, sort_key, ["_rows"]
    )
    return totals_df.select(*sliced_df.columns, F.col("_rows_before").alias(output_col))


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Sequence[Column]],
    copies: str | None = None,
) -> DataFrame:
    """Return each group's size (``n_values``) and its exact values (``picked``) at given 0-based sorted positions.

    ``positions_fn`` maps the group size to the target positions. The first pass counts the values per slice; the
    second shuffles only the distinct values of slices that contain a target position. ``copies`` names an
    optional frequency weight column.
    """
    slice_keys = [*by, SLICE]
    count_agg = F.sum("_copies").alias("count")
    weighted_df = df.select(
        *by, value_col, (F.col(copies) if copies else F.lit(1)).alias("_copies")
    )
    sliced_df = with_slices(
        weighted_df.filter(F.col(value_col).isNotNull()), F.col(value_col)
    )
    target_positions = F.array(*positions_fn(F.col("n_values")))

    def is_in_range(position: Column) -> Column:
        return (position >= F.col("first")) & (
            position < F.col("first") + F.col("count")
        )

    target_slices_df = materialize_summary(
        sliced_df.groupBy(*slice_keys)
        .agg(count_agg)
        .withColumn("first", sum_preceding("count", across_slices_window(by)))
        .withColumn("n_values", window_total("count", across_slices_window(by)))
        .filter(F.exists(target_positions, is_in_range))
        .drop("count")
    )
    return (
        join_lookup(sliced_df, target_slices_df, slice_keys)
        .groupBy(*slice_keys, "first", "n_values", value_col)
        .agg(count_agg)
        .withColumn(
            "first",
            F.col("first")
            + sum_preceding("count", within_slice_window(by, F.col(value_col))),
        )
        .select("*", F.posexplode(target_positions).alias("wanted_no", "position"))
        .filter(is_in_range(F.col("position")))
        .groupBy(*by, "n_values")
        .agg(
            F.sort_array(F.collect_list(F.struct("wanted_no", value_col)))[
                value_col
            ].alias("picked")
        )
    )


def quantile_position(n_values: Column, k: int, n_buckets: int) -> Column:
    """Return the position at or below quantile ``k / n_buckets``: ``k * (n - 1) // n_buckets`` in integer arithmetic."""
    return F.call_function("div", (n_values - 1) * k, F.lit(n_buckets))


def exact_quartiles(
    df: DataFrame, by: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Compute ``q25``, ``q50`` and ``q75`` per group, interpolating linearly between adjacent values."""

    def get_bounding_positions(n_values: Column) -> list[Column]:
        lower_positions = [quantile_position(n_values, k, 4) for k in (1, 2, 3)]
        return lower_positions + [
            F.least(position + 1, n_values - 1) for position in lower_positions
        ]

    def interpolate_quartile(k: int) -> Column:
        lower, upper = (
            F.col("picked")[index].cast("double") for index in (k - 1, k + 2)
        )
        return lower + (upper - lower) * ((F.col("n_values") - 1) * k % 4 / 4)

    order_stats_df = order_statistics(df, by, value_col, get_bounding_positions, copies)
    return order_stats_df.select(
        *by, *(interpolate_quartile(k).alias(f"q{25 * k}") for k in (1, 2, 3))
    )
