"""Test CSV export ingestion. All lines, including the malformed ones, are synthetic."""

import csv
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stayrisk.operators.bounded import local_table
from stayrisk.operators.preparation import Preparation
from stayrisk.plans.features import prepare_standard
from stayrisk.plans.ingestion import ingest_exports
from stayrisk.plans.ingestion_sql import VALIDATED_LINES, QUARANTINE_BAD_LINES_SQL
from stayrisk.schema import STAY_COLUMNS
from stayrisk.sources.csv_exports import validate_lines, read_export_lines, valid_stays
from stayrisk.sources.job_folder import JobFolder
from tests.helpers import assert_same_rows, run_sql
from tests.odd_tables import CSV_HEADER, csv_line


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    lines_df = pq.read_table(f"{odd_dir}/encounter_lines.parquet").to_pandas()
    for file_name, raw_lines in lines_df.groupby("file_name").raw_line:
        (folder / file_name).write_text(
            "\r\n".join(raw_lines.fillna("")), encoding="utf-8", newline=""
        )
    return str(folder)


def test_csv_round_trip_preserves_special_characters(spark):
    rng = random.Random(1)
    tokens = ['"', '"', ",", "\\", " ", "\t", "#", "'", "a", "é", "null", "\x00", "￿"]

    def make_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5))) or None

    stays = [
        dict.fromkeys(STAY_COLUMNS)
        | {
            "encounter_id": n,
            "patient_nbr": -n,
            "race": make_text(),
            "readmitted": make_text(),
        }
        for n in range(1500)
    ]
    lines = [
        {"raw_line": csv_line(stay, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))}
        for stay in stays
    ]
    loaded_df = valid_stays(
        validate_lines(local_table(spark, lines, "raw_line string"))
    )
    assert loaded_df.toArrow().sort_by("encounter_id").to_pylist() == stays


def test_long_quoted_field_is_not_truncated(spark):
    note = 'said "no", ' * 50_000
    line = csv_line({"encounter_id": 1, "patient_nbr": 2, "medical_specialty": note})
    loaded_df = valid_stays(
        validate_lines(local_table(spark, [{"raw_line": line}], "raw_line string"))
    )
    assert loaded_df.first().medical_specialty == note


def test_ingestion_is_idempotent_and_loads_quarantines_or_skips_every_line(
    spark, csv_dir, odd_dir, tmp_path
):
    ingest_exports(spark, csv_dir, str(tmp_path))
    stays_df = ingest_exports(spark, csv_dir, str(tmp_path))
    status_counts = Counter(
        run_sql(odd_dir, f"SELECT status FROM {VALIDATED_LINES}")["status"].to_pylist()
    )
    assert set(status_counts) == {
        "valid",
        "skipped",
        "bad_shape",
        "missing_id",
        "bad_integer",
    }
    out = JobFolder(spark, str(tmp_path))
    assert stays_df.count() == out.read("stays").count() == status_counts["valid"]
    expected = run_sql(
        odd_dir, f"SELECT file_name, raw_line, reason FROM ({QUARANTINE_BAD_LINES_SQL})"
    )
    assert_same_rows(out.read("quarantine"), expected)


def test_reads_partitioned_export_with_multiple_part_files(spark, tmp_path):
    (tmp_path / "file_name=007").mkdir()
    for part in ("a", "b"):
        (tmp_path / "file_name=007" / part).write_text(part)
    assert sorted(read_export_lines(spark, str(tmp_path)).collect()) == [
        ("007", "a"),
        ("007", "b"),
    ]


def test_conflicting_duplicate_stays_resolve_to_first_line_in_sort_order(
    spark, tmp_path
):
    stays = [
        {"encounter_id": 20, "patient_nbr": 1, "race": "A", "readmitted": "NO"},
        {"encounter_id": 10, "patient_nbr": 1, "race": "C", "readmitted": "NO"},
        {"encounter_id": 10, "patient_nbr": 1, "race": "?", "readmitted": "<30"},
        {
            "encounter_id": 30,
            "patient_nbr": 2,
            "race": "A",
            "discharge_disposition_id": 13,
        },
        {"encounter_id": 40, "patient_nbr": 2, "race": "A"},
        {
            "encounter_id": 50,
            "patient_nbr": 3,
            "race": "B",
            "discharge_disposition_id": 12,
            "readmitted": ">30",
        },
    ]
    (tmp_path / "stays.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, stays), "cut,short"])
    )
    prepared_df = prepare_standard(
        spark, str(tmp_path / "stays.csv"), str(tmp_path / "out")
    )
    assert sorted(prepared_df.select("encounter_id", "race", "label").collect()) == [
        (10, 1, 1),
        (50, 0, 0),
    ]
    out = JobFolder(spark, str(tmp_path / "out"))
    assert out.read_report("shapes") == {
        "before": {"rows": 6, "columns": 50},
        "after": {"rows": 2, "columns": 46},
    }
    assert out.read("quarantine").collect() == [("stays.csv", "cut,short", "bad_shape")]


def test_prepare_standard_with_all_options_enabled(spark, csv_dir, tmp_path):
    options = {
        "dummies": True,
        "deskew": True,
        "standardize": True,
        "diagnosis_groups": True,
    }
    prepared_df = prepare_standard(spark, csv_dir, str(tmp_path), **options)
    preparation = Preparation.load(
        spark, JobFolder(spark, str(tmp_path)).locate("preparation")
    )
    assert prepared_df.columns == ["encounter_id", "patient_nbr", "features", "label"]
    assert (
        "time_in_hospital" in preparation.exponents
        and "diag_1_group" in preparation.vocabulary.columns
    )
    assert sum(
        row.features["values"][0] for row in prepared_df.collect()
    ) == pytest.approx(0, abs=1e-9)
