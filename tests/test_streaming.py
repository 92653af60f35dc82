"""Test that streaming jobs match batch results across micro-batches, late data, failures and restarts."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stayrisk.operators.bounded import local_table
from stayrisk.plans.evaluation_sql import CONFUSION_AND_ACCURACY_SQL
from stayrisk.plans.inputs_sql import LATEST_MESSAGES, build_cohort_sql
from stayrisk.plans.stored_models_sql import linear_scores
from stayrisk.schema import STAY_COLUMNS
from stayrisk.sources.csv_exports import stream_export_lines
from stayrisk.sources.job_folder import JobFolder
from stayrisk.sources.tables import stream_table
from stayrisk.streaming import runs
from stayrisk.streaming.ingestion import ExportLoader
from stayrisk.streaming.monitoring import ModelMonitor
from stayrisk.streaming.tables import UpsertTable
from tests.helpers import as_pandas, assert_same_rows, run_sql, write_rows
from tests.odd_tables import CSV_HEADER, START_TIME, csv_line


def land_files_incrementally(data_dir, table_name, landing_dir, n_files=2):
    """Write a table to the landing directory one file at a time, yielding the directory path after each write."""
    records = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    for file_index in range(n_files):
        write_rows(
            landing_dir / f"{file_index}.parquet",
            table_name,
            records[file_index::n_files],
        )
        yield str(landing_dir)


def fail_before_checkpoint_commit(job, stream_df):
    """Fail a job after it writes its first batch but before the checkpoint commit, forcing a replay on restart."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)


def test_exports_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert runs.ingest_export_stream(spark, str(landing_dir), output_dir).isEmpty()
    line = csv_line({"encounter_id": 1, "patient_nbr": 2})
    # The truncated line is intentionally malformed.
    (landing_dir / "a.csv").write_text(
        "\n".join([CSV_HEADER, line, line, "", "cut,short", CSV_HEADER])
    )
    fail_before_checkpoint_commit(
        ExportLoader(spark, output_dir), stream_export_lines(spark, str(landing_dir), 1)
    )
    (landing_dir / "b.csv").write_text(CSV_HEADER)
    (landing_dir / "c.csv").write_text(line)

    line_counts_df = runs.ingest_export_stream(
        spark, str(landing_dir), output_dir, files_per_batch=1
    )
    assert sorted(line_counts_df.collect()) == [
        ("a.csv", 6, 2, 1, 3),
        ("b.csv", 1, 0, 0, 1),
        ("c.csv", 1, 1, 0, 0),
    ]
    loader = ExportLoader(spark, output_dir)
    assert loader.stays.read().count() == 3
    assert loader.quarantine.read().collect() == [("a.csv", "cut,short", "bad_shape")]


def test_updates_remove_and_restore_patient_in_cohort(spark, tmp_path):
    def ingest_and_get_cohort_ids(message_id, *updates):
        messages = [
            {"message_id": message_id + i, "sent_at": START_TIME, "patient_nbr": 1}
            | {"encounter_id": encounter_id, "discharge_disposition_id": disposition_id}
            for i, (encounter_id, disposition_id) in enumerate(updates)
        ]
        write_rows(
            tmp_path / "landing" / f"{message_id}.parquet", "encounter_feed", messages
        )
        cohort_df = runs.update_cohort_from_stream(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
        return [row.encounter_id for row in cohort_df.collect()]

    assert ingest_and_get_cohort_ids(10, (50, 1)) == [50]
    assert ingest_and_get_cohort_ids(20, (40, 11), (45, 1)) == []
    assert ingest_and_get_cohort_ids(30, (40, None)) == [40]


def test_streamed_cohort_matches_reference_sql(spark, odd_dir, tmp_path):
    *_, landing_dir = land_files_incrementally(odd_dir, "encounter_feed", tmp_path)
    query = f"""SELECT patient_nbr, encounter_id, message_id, discharge_disposition_id, label
        FROM {build_cohort_sql("encounter_feed", "encounter_id, sent_at DESC, message_id DESC")}"""
    assert_same_rows(
        runs.update_cohort_from_stream(spark, landing_dir, files_per_batch=1),
        run_sql(odd_dir, query),
    )


def test_stale_message_does_not_overwrite_score(spark, odd_dir, tmp_path):
    for landing_dir in land_files_incrementally(
        odd_dir, "encounter_feed", tmp_path / "landing"
    ):
        scores_df = runs.score_stay_stream(
            spark, landing_dir, odd_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        scores_df,
        run_sql(
            odd_dir,
            linear_scores(LATEST_MESSAGES, "encounter_id, message_id, patient_nbr"),
        ),
    )


def test_missing_value_monitor_deduplicates_resent_messages(spark, odd_dir, tmp_path):
    for landing_dir in land_files_incrementally(
        odd_dir, "encounter_feed", tmp_path / "landing"
    ):
        profile_df = runs.monitor_missing_values(
            spark, landing_dir, str(tmp_path / "out")
        )
    messages_pdf = pd.read_parquet(f"{odd_dir}/encounter_feed.parquet").drop_duplicates(
        "message_id"
    )
    stays_pdf = messages_pdf[list(STAY_COLUMNS)]
    expected = (stays_pdf.isna() | stays_pdf.isin(["?", "Unknown/Invalid"])).groupby(
        messages_pdf.sent_at.dt.date
    )
    actual = as_pandas(profile_df).pivot(index="sent_day", columns="column_name")
    for metric, agg_func in {
        "n_messages": "count",
        "n_missing": "sum",
        "missing_share": "mean",
    }.items():
        pd.testing.assert_frame_equal(
            actual[metric], expected.agg(agg_func), check_like=True, check_names=False
        )


def test_daily_confusion_counts_are_idempotent_on_batch_replay(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    *_, landing_dir = land_files_incrementally(
        odd_dir, "risk_scores", tmp_path / "landing"
    )
    fail_before_checkpoint_commit(
        ModelMonitor(spark, output_dir),
        stream_table(spark, landing_dir, "risk_scores", 1),
    )
    daily_df = runs.monitor_model_scores(
        spark, landing_dir, output_dir, files_per_batch=1
    )

    count_cols = ("tn", "fp", "fn", "tp")
    totals_df = (
        daily_df.dropna(subset="accuracy")
        .groupBy("model_name", "split_name")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    assert_same_rows(
        totals_df, run_sql(odd_dir, CONFUSION_AND_ACCURACY_SQL).drop_columns("accuracy")
    )
    daily_counts = (
        as_pandas(daily_df)
        .groupby("scored_day")[["n_failed", *count_cols]]
        .sum()
        .sum(axis=1)
    )
    scored_at = pd.read_parquet(f"{odd_dir}/risk_scores.parquet").scored_at
    assert daily_counts.to_dict() == scored_at.dt.date.value_counts().to_dict()


def test_snapshots_preserve_upsert_table_contents(spark, tmp_path):
    table = UpsertTable(
        JobFolder(spark, str(tmp_path)), ["key"], ["version"], snapshot_every=2
    )
    batches = [{"a": 5, "b": 1}, {"a": 3, "b": 2}, {"a": 4, "c": 1}]
    for batch_id in (0, 1, 1, 2):
        records = [
            {"key": key, "version": version}
            for key, version in batches[batch_id].items()
        ]
        table.upsert(local_table(spark, records, "key string, version int"), batch_id)
    assert dict(table.read().collect()) == {"a": 5, "b": 2, "c": 1}
    assert not any("batch-0000000000" in path for path in table.read().inputFiles())
