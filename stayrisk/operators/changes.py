"""Apply new, late-arriving and corrected stays to the stored stay table and cohort.

Set ``in_place`` only when the inputs are read directly from Parquet, as ``select_rows_in_place`` requires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk import limits
from stayrisk.functions.conditions import first_match
from stayrisk.functions.recodes import readmission_label
from stayrisk.operators.in_place import select_rows_in_place
from stayrisk.operators.selection import (
    MESSAGE_VERSION_COLUMNS,
    distinct_stays,
    newest_messages,
    select_cohort,
)
from stayrisk.schema import FEED_SCHEMA, KEY, LABEL, PATIENT
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.scratch import materialize
from stayrisk.sources.tables import STAYS


def as_stay_table(stays: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate stays and add the ``origin`` and null message version columns used by later upserts.

    Stays are range-partitioned by ID so that a feed of recent stays affects few files.
    """
    null_version_columns = {
        name: F.lit(None).cast(FEED_SCHEMA[name].dataType)
        for name in MESSAGE_VERSION_COLUMNS
    }
    deduplicated = (
        select_rows_in_place(distinct_stays, stays)
        if in_place
        else distinct_stays(stays)
    )
    return deduplicated.repartitionByRange(KEY).withColumns(
        {"origin": F.lit("kept"), **null_version_columns}
    )


def upsert_stays(
    job_folder: JobFolder, feed: DataFrame, in_place: bool = False
) -> DataFrame:
    """Upsert a feed into the folder's stay table, rewriting only the affected files, and return the updated table.

    A message replaces a row only if it is newer than the stored version, so upserts are idempotent and feeds can be
    applied in any order. ``origin`` records whether a stay is unchanged since the initial load ('kept'), was replaced
    ('updated') or came only from messages ('inserted').
    """
    latest = materialize(newest_messages(feed, in_place))
    can_broadcast = latest.count() <= limits.BROADCAST_KEYS

    def select_keys(df: DataFrame) -> DataFrame:
        return F.broadcast(df.select(KEY)) if can_broadcast else df.select(KEY)

    with job_folder.rewrite(STAYS, select_keys(latest)) as (target, path):
        version = F.struct(*MESSAGE_VERSION_COLUMNS)
        stored = target.join(select_keys(latest), KEY, "left_semi").select(
            KEY, "origin", version.alias("stored_version")
        )
        changes = materialize(
            latest.join(stored, KEY, "left")
            .filter(F.col("origin").isNull() | (version > F.col("stored_version")))
            .withColumn(
                "origin",
                F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
                    "inserted"
                ),
            )
            .drop("stored_version")
        )

        def filter_unchanged(df: DataFrame) -> DataFrame:
            return df.join(select_keys(changes), KEY, "left_anti")

        unchanged = (
            filter_unchanged(target)
            if can_broadcast
            else select_rows_in_place(filter_unchanged, target)
        )
        unchanged.unionByName(changes).write.parquet(path)
    return job_folder.read(STAYS)


def get_latest_stays(stays: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest message for each stay, falling back to its stored row."""
    return newest_messages(stays.unionByName(messages, allowMissingColumns=True)).drop(
        *MESSAGE_VERSION_COLUMNS
    )


def find_affected_patients(
    stays: DataFrame, messages: DataFrame, feed: DataFrame
) -> DataFrame | None:
    """Return all patients ever linked to a stay in the feed, with a broadcast hint; None above the broadcast limit."""
    if feed.count() > limits.BROADCAST_KEYS:
        return None
    id_pairs = stays.select(KEY, PATIENT).union(messages.select(KEY, PATIENT))
    patients = materialize(
        id_pairs.join(F.broadcast(feed.select(KEY)), KEY, "left_semi")
        .select(PATIENT)
        .distinct()
    )
    return F.broadcast(patients) if patients.count() <= limits.BROADCAST_KEYS else None


def refreshed_cohort(
    cohort: DataFrame,
    stays: DataFrame,
    messages: DataFrame,
    affected: DataFrame | None,
    in_place: bool = False,
) -> DataFrame:
    """Return replacements for the given ``cohort`` rows, which must include those of all ``affected`` patients.

    Only affected patients are recomputed, from their ``stays`` with all ``messages`` applied, so no other stored stays
    are shuffled. If ``affected`` is None (too many to broadcast), a full recompute is cheaper and is used instead.
    """
    if affected is None and in_place:
        members = select_rows_in_place(
            lambda versions: select_cohort(newest_messages(versions)), stays, messages
        )
        return members.drop(*MESSAGE_VERSION_COLUMNS).withColumn(
            LABEL, readmission_label()
        )
    if affected is None:
        return select_cohort(get_latest_stays(stays, messages))
    latest = get_latest_stays(
        stays.join(affected, PATIENT, "left_semi"), messages
    ).join(affected, PATIENT, "left_semi")
    return (
        cohort.join(affected, PATIENT, "left_anti")
        .unionByName(select_cohort(latest))
        .select(*cohort.columns)
    )


def diff_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per patient who entered or left the cohort, or whose selected stay or label changed."""

    def select_with_prefix(cohort: DataFrame, prefix: str) -> DataFrame:
        return cohort.select(
            PATIENT,
            F.col(KEY).alias(f"{prefix}_{KEY}"),
            F.col(LABEL).alias(f"{prefix}_{LABEL}"),
        )

    old_stay = F.col("old_encounter_id")
    new_stay = F.col("new_encounter_id")
    change_rules = [
        (old_stay.isNull(), "entered"),
        (new_stay.isNull(), "left"),
        (old_stay != new_stay, "replaced"),
        (F.col("old_label") != F.col("new_label"), "relabelled"),
    ]
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), PATIENT, "full")
        .select(
            PATIENT,
            first_match(change_rules, None).alias("change_kind"),
            old_stay,
            new_stay,
            "old_label",
            "new_label",
        )
        .filter(F.col("change_kind").isNotNull())
    )
