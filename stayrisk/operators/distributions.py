"""Moments, histograms and density curves, computed from value frequencies so that the input is scanned only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.conditions import first_match
from stayrisk.functions.numeric import boxcox1p, normal_density
from stayrisk.operators.bounded import materialize_summary
from stayrisk.operators.ordering import (
    SLICE,
    quantile_position,
    running_totals,
    with_slices,
)
from stayrisk.operators.profiling import stack_columns
from stayrisk.operators.scaling import Moments

MAX_BINS = 50
CURVE_POINTS = 100

# A curve extends this many bandwidths beyond the data; densities below the floor are reported as 0.
_CURVE_MARGIN = 3
_DENSITY_FLOOR = 1e-12


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n``) per ``column_name`` and non-null numeric ``value``."""
    unpivoted = stack_columns(df, columns, "value", "double")
    return materialize_summary(
        unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    )


def cumulative_frequencies(frequencies: DataFrame) -> DataFrame:
    """Add the count of rows with a lower value (``n_before``) and the total count (``n_total``) per column."""
    value = F.col("value")
    return running_totals(
        with_slices(materialize_summary(frequencies), value),
        ["column_name"],
        value,
        ["n"],
    ).drop(SLICE)


def apply_boxcox_to_frequencies(
    frequencies: DataFrame, exponents: Mapping[str, float]
) -> DataFrame:
    """Apply ``boxcox1p`` to the columns listed in ``exponents`` and re-aggregate the frequencies."""
    if not exponents:
        return frequencies
    name, value = F.col("column_name"), F.col("value")
    transformed = first_match(
        (
            (name == column, boxcox1p(value, power))
            for column, power in exponents.items()
        ),
        value,
    )
    return materialize_summary(
        frequencies.groupBy(name, transformed.alias("value"))
        .agg(F.sum("n").alias("n"))
        .dropna()
    )


def moments_from_frequencies(
    frequencies: DataFrame, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute each column's moments from its frequencies, matching ``fit_moments`` on the source rows."""
    stats = _distribution_stats(frequencies).select(
        "column_name", "n_values", "fit_mean", "fit_std", "skew"
    )
    moments_by_column = {name: Moments(*moments) for name, *moments in stats.collect()}
    return {name: moments_by_column.get(name, Moments()) for name in columns}


def _distribution_stats(frequencies: DataFrame) -> DataFrame:
    """Compute the count, range, mean, population standard deviation and skewness of each column."""
    n, value = F.col("n"), F.col("value")

    def central_moment(order: int) -> Column:
        return F.sum(n * (value - F.col("fit_mean")) ** order) / F.sum(n)

    mean = F.when(F.count("*") == 1, F.min(value)).otherwise(
        F.sum(n * value) / F.sum(n)
    )
    return (
        frequencies.join(
            F.broadcast(frequencies.groupBy("column_name").agg(mean.alias("fit_mean"))),
            "column_name",
        )
        .groupBy("column_name", "fit_mean")
        .agg(
            F.sum(n).alias("n_values"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sqrt(central_moment(2)).alias("fit_std"),
            F.try_divide(central_moment(3), central_moment(2) ** 1.5).alias("skew"),
        )
    )


def _non_constant_stats(frequencies: DataFrame) -> DataFrame:
    return _distribution_stats(frequencies).filter(F.col("low") < F.col("high"))


def _standardized(value: Column) -> Column:
    return (value - F.col("fit_mean")) / F.col("fit_std")


def _interquartile_ranges(frequencies: DataFrame) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= position, F.col("value")))

    def quartile(k: int) -> Column:
        position = quantile_position(F.col("n_total"), k, 4)
        fraction = (F.max("n_total") - 1) * k % 4 / 4
        return (
            value_at(position)
            + (value_at(position + 1) - value_at(position)) * fraction
        )

    return (
        cumulative_frequencies(frequencies)
        .groupBy("column_name")
        .agg((quartile(3) - quartile(1)).alias("iqr"))
    )


def compute_histograms(frequencies: DataFrame) -> DataFrame:
    """Compute equal-width density histograms on the standardised scale, including empty bins.

    The number of bins follows the Freedman-Diaconis rule, falling back to the square-root rule when the
    interquartile range is zero. Constant columns are skipped.
    """
    n_values = F.col("n_values")
    n_bins = F.col("n_bins")
    bin_no = F.col("bin_no")
    low = F.col("low")
    span = F.col("high") - F.col("low")
    uncapped_bins = F.coalesce(
        F.ceil(F.try_divide(span * F.cbrt(n_values), 2 * F.col("iqr"))),
        F.floor(F.sqrt(n_values)),
    )
    bin_specs = materialize_summary(
        _non_constant_stats(frequencies)
        .join(_interquartile_ranges(frequencies), "column_name")
        .withColumn("n_bins", F.least(uncapped_bins, F.lit(MAX_BINS)).cast("int"))
    )
    bin_index = F.least(
        F.floor(n_bins * (F.col("value") - low) / span), n_bins - 1
    ).cast("int")
    counts = (
        frequencies.join(F.broadcast(bin_specs), "column_name")
        .groupBy("column_name", bin_index.alias("bin_no"))
        .agg(F.sum("n").alias("n_stays"))
    )
    return (
        bin_specs.withColumn("bin_no", F.explode(F.sequence(F.lit(0), n_bins - 1)))
        .join(counts, ["column_name", "bin_no"], "left")
        .fillna(0, ["n_stays"])
        .select(
            "column_name",
            "bin_no",
            _standardized(low + span * bin_no / n_bins).alias("lower_edge"),
            _standardized(low + span * (bin_no + 1) / n_bins).alias("upper_edge"),
            "n_stays",
            (F.col("n_stays") / n_values / (span / n_bins / F.col("fit_std"))).alias(
                "density"
            ),
        )
    )


def compute_density_curves(frequencies: DataFrame) -> DataFrame:
    """Compute a Gaussian KDE (Scott's bandwidth) and the normal density on the standardised scale."""
    n_values = F.col("n_values")
    bandwidth = F.col("bandwidth")
    z_point = F.col("z_point")
    start = _standardized(F.col("low")) - _CURVE_MARGIN * bandwidth
    end = _standardized(F.col("high")) + _CURVE_MARGIN * bandwidth
    grid = (
        _non_constant_stats(frequencies)
        .withColumn("bandwidth", F.sqrt(n_values / (n_values - 1)) * n_values**-0.2)
        .withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
        )
        .withColumn(
            "z_point", start + (end - start) * F.col("point_no") / (CURVE_POINTS - 1)
        )
    )
    kernel = (
        normal_density((z_point - _standardized(F.col("value"))) / bandwidth)
        / bandwidth
    )

    def zero_if_negligible(density: Column) -> Column:
        return F.when(density < _DENSITY_FLOOR, 0.0).otherwise(density)

    return (
        frequencies.join(F.broadcast(grid), "column_name")
        .groupBy("column_name", "point_no", "z_point", "fit_mean", "fit_std")
        .agg(F.sum(kernel * F.col("n") / n_values).alias("smoothed"))
        .select(
            "column_name",
            "point_no",
            "z_point",
            zero_if_negligible(F.col("smoothed")).alias("kernel_density"),
            zero_if_negligible(normal_density(z_point)).alias("normal_density"),
            "fit_mean",
            "fit_std",
        )
    )
