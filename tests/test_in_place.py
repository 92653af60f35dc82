"""Test that in-place cohort selection matches shuffle-based selection, using synthetic stays."""

import pytest

from stayrisk import limits
from stayrisk.operators.selection import select_cohort
from stayrisk.sources.scratch import materialize
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("small_table_rows", [limits.SMALL_TABLE_ROWS, 1])
def test_in_place_matches_shuffle_with_duplicates_nulls_and_multiple_files(
    spark, monkeypatch, small_table_rows
):
    monkeypatch.setattr(limits, "SMALL_TABLE_ROWS", small_table_rows)
    stays_df = materialize(
        spark.range(0, 15_000, numPartitions=3).selectExpr(
            "nullif(id % 9000, 7) AS encounter_id",
            "nullif(id % 9000 * 31 % 7001, 0) AS patient_nbr",
            "int(nullif(id % 15, 0)) AS discharge_disposition_id",
            "if(id % 4 = 0, '<30', NULL) AS readmitted",
            "string(hash(id) % 3) AS raw_line",
        )
    ).filter("raw_line != '2'")
    assert_same_rows(
        select_cohort(stays_df, ["raw_line"], in_place=True),
        select_cohort(stays_df, ["raw_line"]),
    )
    assert select_cohort(stays_df.filter("false"), in_place=True).isEmpty()
