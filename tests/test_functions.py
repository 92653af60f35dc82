"""Unit tests for column expressions, using hand-picked values."""

import math
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from stayrisk.functions import numeric, recodes, vectors
from stayrisk.operators.bounded import local_table
from tests.helpers import SPARSE_VECTOR_TYPE


def evaluate_expression(spark, expression, column_ddl: str, values: list) -> list:
    df = local_table(
        spark, [{column_ddl.split()[0]: value} for value in values], column_ddl
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "group, codes",
    {
        "Circulatory": ["390", "459.9", "785", "785.00", " 428 "],
        "Respiratory": ["460", "519", "786"],
        "Digestive": ["520", "579", "787", "250", "250.83", "V250", "E8250"],
        "Genitourinary": ["580", "629", "788"],
        "Musculoskeletal": ["710", "739"],
        "Injury": ["800", "999"],
        "Neoplasms": ["140", "239"],
        "Other": [
            "V57",
            "E888",
            "8",
            "139",
            "240",
            "389",
            "630",
            "740",
            "785.5",
            "789",
            "4280",
            "",
            "428d",
            " ?",
        ],
        "Missing": ["?", "Missing", None],
    }.items(),
)
def test_diagnosis_groups(spark, group, codes):
    assert set(
        evaluate_expression(
            spark, recodes.diagnosis_group(F.col("code")), "code string", codes
        )
    ) == {group}


def test_diagnosis_group_supports_separate_diabetes_group(spark):
    group_expr = recodes.diagnosis_group(F.col("code"), diabetes_group="Diabetes")
    assert evaluate_expression(spark, group_expr, "code string", ["250.01", "530"]) == [
        "Diabetes",
        "Digestive",
    ]


@pytest.mark.parametrize(
    "recode, column, expected",
    [
        (
            recodes.readmission_label,
            "readmitted string",
            {"<30": 1, ">30": 0, "<30 ": 0, None: 0},
        ),
        (
            recodes.age_group,
            "age string",
            {"[20-30)": "<30", "[30-40)": "30-60", "[60-70)": ">60", None: ">60"},
        ),
        (
            recodes.race_group,
            "race string",
            {"Caucasian": "0", "AfricanAmerican": "1", "?": "2", "Asian": "3"},
        ),
        (recodes.inpatient_group, "number_inpatient int", {1: "0", 2: "1", None: "1"}),
        (recodes.emergency_group, "number_emergency int", {5: "0", 6: "1", None: "1"}),
        (
            recodes.admission_group,
            "admission_source_id int",
            {3: "0", 7: "1", 4: "2", None: "2"},
        ),
        (
            recodes.discharge_group,
            "discharge_disposition_id int",
            {1: "1", 2: "0", None: "0"},
        ),
        (
            recodes.specialty_group,
            "medical_specialty string",
            {
                "Cardiology-Pediatric": "0",
                "Surgery-Cardiovascular": "3",
                "Surgeon": "5",
                "?": "4",
                "Missing": "5",
            },
        ),
    ],
)
def test_coarse_recodes(spark, recode, column, expected):
    assert evaluate_expression(spark, recode(), column, list(expected)) == list(
        expected.values()
    )


def test_utc_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    days_df = (
        session.range(-1, 1)
        .select(F.timestamp_micros("id").alias("at"))
        .select(recodes.utc_day("at"))
    )
    assert [row[0] for row in days_df.collect()] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_normal_quantile(spark):
    probabilities = [1e-13, 1e-4, 0.02424, 0.02426, 0.3, 0.5, 0.9, 0.9999]
    actual = evaluate_expression(
        spark, numeric.normal_quantile(F.col("p")), "p double", probabilities
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=2e-9
    )


@pytest.mark.parametrize(
    "exponent, expected", [(0, math.log(4)), (2, 7.5), (-1, 0.75), (1e-12, math.log(4))]
)
def test_boxcox(spark, exponent, expected):
    actual = evaluate_expression(
        spark, numeric.boxcox1p(F.col("x"), exponent), "x int", [3, 0, -1, None]
    )
    assert actual == [pytest.approx(expected), 0, None, None]


def test_log_loss_does_not_overflow(spark):
    actual = evaluate_expression(
        spark,
        numeric.log_loss(F.col("z"), F.lit(1)),
        "z double",
        [-2000.0, 0.0, 2000.0],
    )
    assert actual == pytest.approx([2000, math.log(2), 0])


def test_sparse_vector_arithmetic(spark):
    pair = {
        "a": {"indices": [0, 2], "values": [4.0, 1.0]},
        "b": {"indices": [0, 1], "values": [8.0, 1.0]},
    }
    interpolated = vectors.interpolate(F.col("a"), F.col("b"), F.lit(0.25))
    df = local_table(spark, [pair], f"a {SPARSE_VECTOR_TYPE}, b {SPARSE_VECTOR_TYPE}")
    vector, product = df.select(
        vectors.to_mllib_vector(interpolated, 4),
        vectors.dot(interpolated, [1, 10, 100, 1000]),
    ).first()
    assert vector == SparseVector(4, {0: 5.0, 1: 0.25, 2: 0.75})
    assert product == 82.5
