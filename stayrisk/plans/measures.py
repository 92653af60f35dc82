"""Distribution analysis of the cohort's count measures: skewness, outliers, densities and Box-Cox exponents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.concurrency import run_concurrently
from stayrisk.functions.constants import typed_literal
from stayrisk.operators.bounded import local_table, materialize_summary
from stayrisk.operators.boxcox import fit_boxcox
from stayrisk.operators.distributions import (
    compute_density_curves,
    apply_boxcox_to_frequencies,
    compute_histograms,
    moments_from_frequencies,
    value_frequencies,
)
from stayrisk.operators.scaling import find_outliers, fit_moments, skewed_columns
from stayrisk.plans.inputs import read_cohort, materialize_cohort
from stayrisk.schema import IDS, MEASURES
from stayrisk.sources.job_folder import JobFolder

# Measures to plot before and after the Box-Cox transform, respectively.
PLOTTED_MEASURES = tuple(name for name in MEASURES if name != "num_procedures")
PLOTTED_BOXCOX_MEASURES = ("num_medications", "time_in_hospital", "number_emergency")


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by their skewness in the cohort, and flag those that need de-skewing."""
    moments = fit_moments(read_cohort(spark, data_dir), MEASURES)
    ranked_cols = sorted(
        moments,
        key=lambda name: (moments[name].skew is None, -(moments[name].skew or 0), name),
    )
    records = [
        {
            "column_name": name,
            **moments[name]._asdict(),
            "is_skewed": moments[name].is_skewed,
            "skew_rank": rank,
        }
        for rank, name in enumerate(ranked_cols, start=1)
    ]
    schema = "column_name string, n_values bigint, skew double, is_skewed boolean, skew_rank int"
    return local_table(spark, records, schema)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort stays with an absolute z-score above four in more than two measures."""
    cohort = materialize_cohort(spark, data_dir, *IDS, *MEASURES)
    return find_outliers(cohort, fit_moments(cohort, MEASURES), IDS)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the standardised measures, deriving the number of bins from the data."""
    return compute_histograms(
        value_frequencies(read_cohort(spark, data_dir), PLOTTED_MEASURES)
    )


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standardised measure's kernel density estimate (KDE) and the normal density, to assess normality."""
    return compute_density_curves(
        value_frequencies(read_cohort(spark, data_dir), PLOTTED_MEASURES)
    )


def boxcox_lambdas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the Box-Cox exponent that brings each skewed measure closest to a normal distribution."""
    frequencies = value_frequencies(read_cohort(spark, data_dir), MEASURES)
    moments = moments_from_frequencies(frequencies, MEASURES)
    records = [
        {
            "column_name": name,
            "skew": moments[name].skew,
            "boxcox_lambda": fit.exponent,
            **fit._asdict(),
        }
        for name, fit in fit_boxcox(frequencies, skewed_columns(moments)).items()
    ]
    schema = "column_name string, n_values bigint, skew double, boxcox_lambda double, correlation double"
    return JobFolder.open(spark, "boxcox_lambdas", output_dir).write(
        "exponents", local_table(spark, records, schema)
    )


def deskew_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the raw, log and Box-Cox skewness of each skewed measure, and write the Box-Cox distributions."""
    frequencies = value_frequencies(read_cohort(spark, data_dir), MEASURES)
    raw_moments = moments_from_frequencies(frequencies, MEASURES)
    skewed_cols = skewed_columns(raw_moments)
    exponents = {
        name: fit.exponent for name, fit in fit_boxcox(frequencies, skewed_cols).items()
    }
    boxcox_df = apply_boxcox_to_frequencies(frequencies, exponents)
    plot_df = materialize_summary(
        boxcox_df.filter(F.col("column_name").isin(*PLOTTED_BOXCOX_MEASURES))
    )
    out = JobFolder.open(spark, "deskew_comparison", output_dir)
    log_moments, boxcox_moments, _ = run_concurrently(
        spark,
        lambda: moments_from_frequencies(
            apply_boxcox_to_frequencies(frequencies, dict.fromkeys(skewed_cols, 0.0)),
            skewed_cols,
        ),
        lambda: moments_from_frequencies(boxcox_df, skewed_cols),
        lambda: out.write_all(
            histograms=lambda: compute_histograms(plot_df),
            density_curves=lambda: compute_density_curves(plot_df),
        ),
    )
    stage_moments = {
        "skew_raw": raw_moments,
        "skew_log": log_moments,
        "skew_boxcox": boxcox_moments,
    }
    records = [
        {
            "column_name": name,
            **{stage: stage_moments[stage][name].skew for stage in stage_moments},
        }
        for name in skewed_cols
    ]
    return local_table(
        spark,
        records,
        "column_name string, skew_raw double, skew_log double, skew_boxcox double",
    )


def deskewed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, KDE and normal density of three measures after Box-Cox, to assess the transform."""
    return distributions_after_boxcox(read_cohort(spark, data_dir))


def distributions_after_boxcox(cohort: DataFrame) -> DataFrame:
    """Compute the ``deskewed_histograms`` results. Unskewed measures are not transformed and have a null exponent."""
    frequencies = value_frequencies(cohort, PLOTTED_BOXCOX_MEASURES)
    skewed_cols = skewed_columns(
        moments_from_frequencies(frequencies, PLOTTED_BOXCOX_MEASURES)
    )
    exponents = {
        name: fit.exponent for name, fit in fit_boxcox(frequencies, skewed_cols).items()
    }
    boxcox_df = apply_boxcox_to_frequencies(frequencies, exponents)
    histograms_df = (
        compute_histograms(boxcox_df)
        .withColumnRenamed("bin_no", "point_no")
        .withColumn("series", F.lit("histogram"))
    )
    curves_df = (
        compute_density_curves(boxcox_df)
        .withColumnsRenamed({"kernel_density": "kernel", "normal_density": "normal"})
        .unpivot(
            ["column_name", "point_no", "z_point"],
            ["kernel", "normal"],
            "series",
            "density",
        )
    )
    exponent_col = typed_literal(exponents, "map<string,double>")[
        F.col("column_name")
    ].alias("boxcox_lambda")
    return histograms_df.unionByName(curves_df, allowMissingColumns=True).select(
        "column_name",
        "series",
        "point_no",
        "lower_edge",
        "upper_edge",
        "n_stays",
        "z_point",
        "density",
        exponent_col,
    )
