"""Jobs that select, recode and maintain the study cohort."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.recodes import COARSE_RECODES, DIABETES_GROUP, diagnosis_group
from stayrisk.operators.changes import (
    as_stay_table,
    diff_cohorts,
    refreshed_cohort,
    find_affected_patients,
    upsert_stays,
)
from stayrisk.operators.confusion import PROB, is_valid_probability
from stayrisk.operators.in_place import select_rows_in_place
from stayrisk.operators.preparation import Recipe
from stayrisk.operators.profiling import positive_rates, rates_by_level
from stayrisk.operators.selection import (
    newest_messages,
    select_cohort,
    selection_funnel,
)
from stayrisk.plans.inputs import read_cohort, read_scores, read_stays
from stayrisk.schema import DIAGNOSIS_GROUPS, KEY, LABEL, PATIENT, STAY_COLUMNS
from stayrisk.sources import files
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize, write_and_read
from stayrisk.sources.tables import STAYS, read_table

# Path relative to a cohort version directory. The leading underscore hides it from readers of the cohort table.
_APPLIED_MESSAGES = "_applied/messages"


def first_stay_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled study cohort: each patient's first stay, unless it ended in death or hospice care."""
    out = JobFolder.open(spark, "first_stay_cohort", output_dir)
    return out.write("cohort", read_cohort(spark, data_dir, wide=True))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, patients and readmissions remaining after each cohort selection step."""
    return selection_funnel(read_stays(spark, data_dir))


def diagnosis_groups(
    spark: SparkSession, data_dir: str, *, diabetes_group: str = DIABETES_GROUP
) -> DataFrame:
    """Map each stay's three diagnosis codes to diagnosis groups."""
    return (
        Recipe(DIAGNOSIS_GROUPS, diabetes_group=diabetes_group)
        .clean(read_stays(spark, data_dir), [KEY])
        .distinct()
    )


def coarse_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each stay into coarse groups for age, race, speciality, admission, discharge, visits and diabetes."""
    return read_stays(spark, data_dir).select(KEY, *_coarse_groups()).distinct()


def _coarse_groups() -> list[Column]:
    return [recode().alias(name) for name, recode in COARSE_RECODES.items()]


def readmission_by_diagnosis_group(
    spark: SparkSession, data_dir: str, *, diabetes_group: str = DIABETES_GROUP
) -> DataFrame:
    """Compute the cohort's 30-day readmission rate by primary diagnosis group."""
    group = diagnosis_group(F.col("diag_1"), diabetes_group).alias("diag_1_group")
    return positive_rates(read_cohort(spark, data_dir), [group])


def readmission_with_diabetes_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by primary diagnosis group, separating diabetes from the digestive diseases."""
    return readmission_by_diagnosis_group(spark, data_dir, diabetes_group="Diabetes")


def readmission_by_coarse_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's readmission rate per coarse group, to show which groupings are associated with risk."""
    return rates_by_level(
        read_cohort(spark, data_dir).select(LABEL, *_coarse_groups()),
        list(COARSE_RECODES),
    )


def align_scores_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join per-stay score summaries to the cohort, to find unscored stays and unmatched scores."""
    valid_prob = F.when(is_valid_probability(), F.col(PROB))
    score_stats = (
        read_scores(spark, data_dir)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_models"),
            F.count(valid_prob).alias("n_usable"),
            F.min(valid_prob).alias("min_prob"),
            F.max(valid_prob).alias("max_prob"),
        )
    )
    cohort = read_cohort(spark, data_dir).select(
        KEY, F.lit(True).alias("in_cohort"), PATIENT, LABEL
    )
    return cohort.join(score_stats, KEY, "full").fillna(
        {"in_cohort": False, "n_models": 0, "n_usable": 0}
    )


def merge_feed_into_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new, late-arriving and corrected stays into the stored ``stays`` table.

    The first run in a directory initialises the table. Later runs build on its latest complete version, so an
    interrupted merge can be completed by rerunning it, and subsequent feeds can be merged in any order.
    """
    out = JobFolder.open(spark, "merge_feed_into_encounters", output_dir)
    out.write_once(
        STAYS, lambda: as_stay_table(read_stays(spark, data_dir), in_place=True)
    )
    feed = read_table(spark, data_dir, "encounter_feed")
    return upsert_stays(out, feed, in_place=True).select(*STAY_COLUMNS, "origin")


def refresh_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored ``cohort`` from a feed and return the patients whose entry changed.

    The latest message per stay is persisted, so a feed may be incremental or cumulative. For a small feed, only the
    cohort files containing affected patients are rewritten and compared.
    """
    out = JobFolder.open(spark, "refresh_cohort", output_dir)
    stays = read_stays(spark, data_dir)
    feed = read_table(spark, data_dir, "encounter_feed")
    out.write_once("cohort", lambda: select_cohort(stays, in_place=True))
    applied_path = f"{out.locate('cohort')}/{_APPLIED_MESSAGES}"
    messages = (
        [spark.read.parquet(applied_path), feed]
        if files.exists(spark, applied_path)
        else [feed]
    )
    affected_patients = find_affected_patients(
        stays, reduce(DataFrame.unionByName, messages), feed
    )
    latest_messages = materialize(select_rows_in_place(newest_messages, *messages))
    # Commit the new cohort together with its messages, after writing the changes, so an interrupted run loses neither.
    with out.rewrite("cohort", affected_patients) as (old, path):
        new = write_and_read(
            refreshed_cohort(
                old, stays, latest_messages, affected_patients, in_place=True
            ),
            path,
        )
        latest_messages.write.parquet(f"{path}/{_APPLIED_MESSAGES}")
        return out.write("changes", diff_cohorts(old, new))
