"""Test repeated feed upserts and incremental cohort refreshes."""

import pyarrow.parquet as pq
import pytest

from stayrisk import limits
from stayrisk.operators.changes import as_stay_table, upsert_stays
from stayrisk.plans import cohort
from stayrisk.plans.cohort_sql import MERGE_FEED_INTO_ENCOUNTERS_SQL
from stayrisk.plans.inputs import read_cohort
from stayrisk.plans.inputs_sql import build_cohort_sql
from stayrisk.schema import STAY_COLUMNS
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.tables import STAYS, read_table
from tests.helpers import assert_same_rows, run_sql, write_tables

MERGED_COHORT_SQL = f"SELECT * EXCLUDE (origin) FROM {build_cohort_sql(f'({MERGE_FEED_INTO_ENCOUNTERS_SQL})')}"


def test_upsert_is_order_independent_and_rewrites_only_affected_files(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "encounter_feed")
    out = JobFolder(spark, str(tmp_path))
    stays_df = as_stay_table(read_table(spark, odd_dir, "encounters"))
    initial_df = out.write(STAYS, stays_df.repartitionByRange(6, "encounter_id"))
    updated_id = (
        feed_df.join(initial_df, "encounter_id", "left_semi").first().encounter_id
    )
    merged_df = upsert_stays(out, feed_df.filter(f"encounter_id = {updated_id}"))
    assert (
        len(set(merged_df.inputFiles()) & set(initial_df.inputFiles())) == 5
        and merged_df.count() == initial_df.count()
    )

    for batch_filter in (
        "message_id >= 120",
        "false",
        "message_id < 120",
        "message_id % 2 = 0",
    ):
        merged_df = upsert_stays(out, feed_df.filter(batch_filter))
    assert_same_rows(
        merged_df.select(*STAY_COLUMNS, "origin"),
        run_sql(odd_dir, MERGE_FEED_INTO_ENCOUNTERS_SQL),
    )
    assert_same_rows(
        cohort.first_stay_cohort(spark, out.path), run_sql(odd_dir, MERGED_COHORT_SQL)
    )


@pytest.mark.parametrize("broadcast_keys", [limits.BROADCAST_KEYS, 5])
def test_refresh_retains_earlier_feed_with_and_without_broadcast(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(limits, "BROADCAST_KEYS", broadcast_keys)
    stays, feed = (
        pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in ("encounters", "encounter_feed")
    )
    out = JobFolder(spark, str(tmp_path / "out"))
    for batch_index in (0, 1):
        data_dir = write_tables(
            tmp_path / str(batch_index),
            encounters=stays,
            encounter_feed=feed[batch_index::2],
        )
        cohort.refresh_cohort(spark, data_dir, out.path)
    assert_same_rows(out.read("cohort"), run_sql(odd_dir, MERGED_COHORT_SQL))


def test_refresh_applies_new_messages_and_is_idempotent(spark, odd_dir, tmp_path):
    stays, feed = (
        pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in ("encounters", "encounter_feed")
    )
    earlier_dir = write_tables(
        tmp_path / "earlier", encounters=stays, encounter_feed=feed[:100]
    )
    out = JobFolder(spark, str(tmp_path / "out"))
    change_counts = [
        cohort.refresh_cohort(spark, data_dir, out.path).count()
        for data_dir in (earlier_dir, odd_dir, odd_dir)
    ]
    assert change_counts[0] > 0 and change_counts[1] > 0 and change_counts[2] == 0
    assert_same_rows(out.read("cohort"), run_sql(odd_dir, MERGED_COHORT_SQL))


def test_small_feed_rewrites_only_affected_cohort_files(spark, odd_dir, tmp_path):
    stays, feed = (
        pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in ("encounters", "encounter_feed")
    )
    out = JobFolder(spark, str(tmp_path / "out"))
    initial_df = out.write(
        "cohort", read_cohort(spark, odd_dir).repartitionByRange(6, "patient_nbr")
    )
    cohort_row = initial_df.filter("label = 0").first()
    correction = {**feed[0], **cohort_row.asDict(), "readmitted": "<30"}
    data_dir = write_tables(
        tmp_path / "data", encounters=stays, encounter_feed=[correction]
    )

    changes_df = cohort.refresh_cohort(spark, data_dir, out.path)
    assert changes_df.select("patient_nbr", "change_kind").collect() == [
        (cohort_row.patient_nbr, "relabelled")
    ]
    assert len(set(out.read("cohort").inputFiles()) & set(initial_df.inputFiles())) == 5
    assert_same_rows(out.read("cohort"), run_sql(data_dir, MERGED_COHORT_SQL))


def test_feed_too_large_to_broadcast_is_upserted_in_place(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(limits, "BROADCAST_KEYS", 5)
    feed_df = read_table(spark, odd_dir, "encounter_feed")
    out = JobFolder(spark, str(tmp_path))
    out.write(
        STAYS, as_stay_table(read_table(spark, odd_dir, "encounters"), in_place=True)
    )
    for batch_filter in ("message_id >= 120", "true"):
        merged_df = upsert_stays(out, feed_df.filter(batch_filter), in_place=True)
    assert_same_rows(
        merged_df.select(*STAY_COLUMNS, "origin"),
        run_sql(odd_dir, MERGE_FEED_INTO_ENCOUNTERS_SQL),
    )
