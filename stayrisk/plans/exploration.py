"""End-to-end exploratory data analysis, from CSV exports to a report folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.concurrency import run_concurrently
from stayrisk.functions import recodes
from stayrisk.functions.constants import typed_literal
from stayrisk.operators import profiling
from stayrisk.operators.distributions import (
    compute_density_curves,
    compute_histograms,
    value_frequencies,
)
from stayrisk.operators.scaling import fit_moments
from stayrisk.operators.selection import select_cohort
from stayrisk.plans.features import write_exploratory_tables
from stayrisk.plans.ingestion import load_exports
from stayrisk.plans.measures import PLOTTED_MEASURES, distributions_after_boxcox
from stayrisk.plans.profiles import first_look
from stayrisk.recipes import EXPLORATORY
from stayrisk.schema import MEASURES, OUTCOME, STAY_COLUMNS
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize


def exploration_report(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    line_end: str | None = None
) -> DataFrame:
    """Profile every column in a folder of CSV exports, both as loaded ('raw') and in the cleaned 'cohort'.

    The profile is returned and written as ``columns``. The output folder also receives the quarantined lines, the
    auxiliary tables of ``profile_report``, all tables of ``prepare_exploratory``, and the distributions of the
    measures before and after the Box-Cox transform.
    """
    job_folder = JobFolder.open(spark, "exploration_report", output_dir)
    loaded = load_exports(job_folder, csv_dir, line_end)
    stays = loaded.select(*STAY_COLUMNS)
    cohort = materialize(
        select_cohort(loaded, ["raw_line"], in_place=True).drop("raw_line")
    )
    frequencies = value_frequencies(cohort, PLOTTED_MEASURES)

    def profile_columns() -> DataFrame:
        raw_profile = _describe("raw", stays, [recodes.UNKNOWN, recodes.INVALID_GENDER])
        return raw_profile.unionByName(
            _describe("cohort", EXPLORATORY.clean(cohort, [OUTCOME]), [recodes.UNKNOWN])
        )

    def write_reports() -> dict[str, DataFrame]:
        return job_folder.write_all(
            columns=profile_columns,
            histograms=lambda: compute_histograms(frequencies),
            density_curves=lambda: compute_density_curves(frequencies),
            deskewed_histograms=lambda: distributions_after_boxcox(cohort),
            **first_look(stays),
        )

    reports, _ = run_concurrently(
        spark,
        write_reports,
        lambda: write_exploratory_tables(job_folder, loaded, cohort, "raw_line"),
    )
    return reports["columns"]


def _describe(stage: str, rows: DataFrame, missing_markers: Sequence[str]) -> DataFrame:
    rows = rows.withColumn(OUTCOME, recodes.readmission_yes_no())
    level_stats = (
        profiling.level_counts(rows, rows.columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_levels"),
            profiling.most_frequent("level_text").alias("top_level"),
            F.sum(
                F.when(F.col("level_text").isin(*missing_markers), F.col("n_rows"))
            ).alias("n_marked"),
        )
    )
    skewness = {
        name: moments.skew
        for name, moments in fit_moments(rows, MEASURES).items()
        if moments.skew is not None
    }
    return (
        profiling.describe_exact(rows)
        .join(F.broadcast(level_stats), "column_name", "left")
        .select(
            F.lit(stage).alias("stage"),
            *("column_name", "n_rows", "n_filled"),
            (F.col("n_rows") - F.col("n_filled") + F.zeroifnull("n_marked")).alias(
                "n_missing"
            ),
            F.zeroifnull("n_levels").alias("n_levels"),
            "top_level",
            *profiling.SUMMARY_COLUMNS,
            typed_literal(skewness, "map<string,double>")[F.col("column_name")].alias(
                "skew"
            ),
        )
    )
