"""Row selection by key: deduplicated stays, latest messages and the first-stay cohort.

With ``in_place``, a table read directly from Parquet avoids a shuffle of full rows; see ``select_rows_in_place``.
This is worthwhile when many of its columns are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayrisk.functions.recodes import readmission_label
from stayrisk.operators.in_place import select_rows_in_place
from stayrisk.schema import DISCHARGE, KEY, LABEL, PATIENT

# Discharge codes for death or hospice care, after which no readmission is expected.
DEATH_OR_HOSPICE = (11, 13, 14, 19, 20, 21)

# Sort columns that determine the latest message for a stay, in order of precedence.
MESSAGE_VERSION_COLUMNS = ("sent_at", "message_id")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each map task
    emits at most ``n`` rows per key and a hot key does not skew the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def distinct_stays(stays: DataFrame) -> DataFrame:
    """Deduplicate stays by ID, assuming rows with the same ID are identical."""
    return first_per_key(stays, [KEY], [PATIENT])


def newest_messages(feed: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the latest message for each stay, regardless of arrival order. Null versions sort as oldest."""
    if in_place:
        return select_rows_in_place(newest_messages, feed)
    return first_per_key(
        feed, [KEY], [F.desc_nulls_last(name) for name in MESSAGE_VERSION_COLUMNS]
    )


def is_eligible_for_readmission() -> Column:
    """Return a predicate for stays that did not end in death or hospice care. A null discharge code is eligible."""
    return F.col(DISCHARGE).isNull() | ~F.col(DISCHARGE).isin(*DEATH_OR_HOSPICE)


def select_cohort(
    stays: DataFrame, tie_break: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Select each patient's first stay and add its ``label``. Patients whose first stay is ineligible are dropped."""
    if in_place:
        cohort = select_rows_in_place(lambda df: select_cohort(df, tie_break), stays)
        return cohort.withColumn(LABEL, readmission_label())
    first_stays = first_per_key(stays, [PATIENT], [KEY, *tie_break])
    return first_stays.filter(is_eligible_for_readmission()).withColumn(
        LABEL, readmission_label()
    )


def selection_funnel(stays: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """Count rows, patients and readmissions after each step of ``select_cohort`` in a single scan."""

    def first_row_value(value: Column) -> Column:
        return F.min_by(value, F.struct(*tie_break)) if tie_break else F.min(value)

    per_stay = stays.groupBy(KEY, PATIENT).agg(
        F.count("*").alias("count"),
        F.sum(readmission_label()).alias("positive_rows"),
        first_row_value(readmission_label()).alias(LABEL),
        first_row_value(is_eligible_for_readmission()).alias("kept"),
    )
    per_patient = per_stay.groupBy(PATIENT).agg(
        F.sum("count").alias("rows"),
        F.sum("positive_rows").alias("positive_rows"),
        F.count("*").alias("stays"),
        F.sum(LABEL).alias("positive_stays"),
        F.min_by(LABEL, KEY).alias("first_label"),
        F.min_by("kept", KEY).cast("int").alias("first_kept"),
    )
    one, eligible = F.lit(1), F.col("first_kept")
    counts_by_step = {
        "raw": (F.col("rows"), one, F.col("positive_rows")),
        "distinct_stays": (F.col("stays"), one, F.col("positive_stays")),
        "first_stays": (one, one, F.col("first_label")),
        "cohort": (eligible, eligible, eligible * F.col("first_label")),
    }
    steps, rows_before = [], F.col("rows")
    for step_no, (name, (rows, patients, positives)) in enumerate(
        counts_by_step.items(), start=1
    ):
        metrics = {
            "n_rows": rows,
            "n_patients": patients,
            "positives": positives,
            "n_removed": rows_before - rows,
        }
        totals = (
            F.coalesce(F.sum(expr), F.lit(0)).alias(metric)
            for metric, expr in metrics.items()
        )
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"), F.lit(name).alias("step_name"), *totals
            )
        )
        rows_before = rows
    return per_patient.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
