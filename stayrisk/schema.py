"""Column roles and declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "encounter_id"
PATIENT = "patient_nbr"
OUTCOME = "readmitted"
LABEL = "label"
DISCHARGE = "discharge_disposition_id"

IDS = (KEY, PATIENT)

# Integer-coded categorical columns.
CODES = ("admission_type_id", DISCHARGE, "admission_source_id")

# Numeric count columns, in schema order.
MEASURES = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)

DIAGNOSES = ("diag_1", "diag_2", "diag_3")
DIAGNOSIS_GROUPS = tuple(f"{name}_group" for name in DIAGNOSES)
LAB_RESULTS = ("max_glu_serum", "a1c_result")

DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

STAY_COLUMNS = (
    *IDS,
    "race",
    "gender",
    "age",
    "weight",
    *CODES,
    "time_in_hospital",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    *DIAGNOSES,
    "number_diagnoses",
    *LAB_RESULTS,
    *DRUGS,
    "med_change",
    "diabetes_med",
    OUTCOME,
)


def stay_columns_except(*excluded: str) -> tuple[str, ...]:
    """Return the stay columns in schema order, omitting those in ``excluded``."""
    return tuple(name for name in STAY_COLUMNS if name not in excluded)


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_STAY_TYPES = {
    **dict.fromkeys(STAY_COLUMNS, StringType()),
    **dict.fromkeys(IDS, LongType()),
    **dict.fromkeys(CODES + MEASURES, IntegerType()),
}

STAY_SCHEMA = _struct(**_STAY_TYPES)

FEED_SCHEMA = _struct(message_id=LongType(), sent_at=TimestampType(), **_STAY_TYPES)

LINE_SCHEMA = _struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    raw_line=StringType(),
)

SCORE_SCHEMA = _struct(
    encounter_id=LongType(),
    model_name=StringType(),
    split_name=StringType(),
    prob=DoubleType(),
    readmitted=StringType(),
    scored_at=TimestampType(),
)

TERM_SCHEMA = _struct(
    term_id=LongType(),
    model_name=StringType(),
    feature=StringType(),
    level_text=StringType(),
    coefficient=DoubleType(),
)

NODE_SCHEMA = _struct(
    node_id=LongType(),
    model_name=StringType(),
    model_kind=StringType(),
    tree_no=LongType(),
    node_no=LongType(),
    feature=StringType(),
    threshold=DoubleType(),
    leaf_value=DoubleType(),
)
