"""Test end-to-end jobs that turn CSV exports into reports or models. The conflicting stay records are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayrisk.plans import cohort, features, ingestion
from stayrisk.plans.cohort_sql import COHORT_FUNNEL_SQL, FIRST_STAY_COHORT_SQL
from stayrisk.plans.features_sql import PREPARE_COMPACT_SQL, PREPARE_EXPLORATORY_SQL
from stayrisk.plans.measures_sql import MEASURE_HISTOGRAMS_SQL
from stayrisk.sources.job_folder import JobFolder
from tests.helpers import assert_same_rows, run_sql
from tests.odd_tables import CSV_HEADER, csv_line


def export_stays(folder, stays) -> str:
    (folder / "stays.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, stays), "cut,short"]), encoding="utf-8"
    )
    return str(folder)


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    return JobFolder(spark, str(tmp_path_factory.mktemp("deliveries")))


@pytest.fixture(scope="module")
def stays(small_dir):
    return pq.read_table(f"{small_dir}/encounters.parquet").to_pylist()[:600]


@pytest.fixture(scope="module")
def csv_dir(stays, tmp_path_factory):
    return export_stays(tmp_path_factory.mktemp("csv"), stays)


@pytest.fixture(scope="module")
def loaded_dir(spark, csv_dir, out, tmp_path_factory):
    """Ingest the exported stays and write them to a standard Parquet data directory."""
    folder = tmp_path_factory.mktemp("loaded")
    loaded_df = ingestion.ingest_exports(spark, csv_dir, out.child("ingested").path)
    pq.write_table(loaded_df.toArrow(), folder / "encounters.parquet")
    return str(folder)


def test_ingestion_output_can_be_used_as_data_dir(spark, out, loaded_dir):
    cohort_df = cohort.first_stay_cohort(spark, out.child("ingested").path)
    assert_same_rows(cohort_df, run_sql(loaded_dir, FIRST_STAY_COHORT_SQL))
