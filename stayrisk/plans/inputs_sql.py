"""DuckDB SQL fragments shared by the jobs' reference queries.

The business rules are deliberately reimplemented rather than imported, so the SQL is an independent check.
"""

from collections.abc import Iterable, Mapping

LABEL = "CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END"
YES_NO_LABEL = "CASE WHEN readmitted = '<30' THEN 'Yes' ELSE 'No' END"
IS_ELIGIBLE = "coalesce(discharge_disposition_id NOT IN (11, 13, 14, 19, 20, 21), true)"


def first_stays_sql(table: str, order_by: str = "encounter_id") -> str:
    """Build a subquery that selects each patient's first stay."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY {order_by}) = 1)"


def build_cohort_sql(table: str, order_by: str = "encounter_id") -> str:
    """Build a subquery that selects the labelled cohort of eligible first stays."""
    return f"(SELECT *, {LABEL} AS label FROM {first_stays_sql(table, order_by)} WHERE {IS_ELIGIBLE})"


def diagnosis_group(column: str) -> str:
    """Build an expression that maps a diagnosis code column to its disease group."""
    code = f"TRY_CAST({column} AS DOUBLE)"
    return rf"""CASE
        WHEN {column} IS NULL OR {column} IN ('?', 'Missing') THEN 'Missing'
        WHEN contains({column}, '250') THEN 'Digestive'
        WHEN NOT regexp_full_match({column}, ' *[0-9]+(\.[0-9]+)? *') THEN 'Other'
        WHEN {code} >= 390 AND {code} < 460 OR {code} = 785 THEN 'Circulatory'
        WHEN {code} >= 460 AND {code} < 520 OR {code} = 786 THEN 'Respiratory'
        WHEN {code} >= 520 AND {code} < 580 OR {code} = 787 THEN 'Digestive'
        WHEN {code} >= 580 AND {code} < 630 OR {code} = 788 THEN 'Genitourinary'
        WHEN {code} >= 710 AND {code} < 740 THEN 'Musculoskeletal'
        WHEN {code} >= 800 AND {code} < 1000 THEN 'Injury'
        WHEN {code} >= 140 AND {code} < 240 THEN 'Neoplasms'
        ELSE 'Other' END"""


def filled(column: str) -> str:
    """Build an expression that replaces the '?' placeholder with 'Missing'."""
    return f"CASE WHEN {column} = '?' THEN 'Missing' ELSE {column} END"


def select_list(expressions: Mapping[str, str]) -> str:
    """Build a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(
        f"{expression} AS {alias}" for alias, expression in expressions.items()
    )


def unpivot_sql(
    table: str, columns: Iterable[str], data_type: str = "VARCHAR", keep: str = ""
) -> str:
    """Build an unpivot subquery that returns the ``keep`` columns, ``column_name`` and ``cell``, including nulls."""
    structs = ", ".join(
        f"{{'column_name': '{name}', 'cell': CAST({name} AS {data_type})}}"
        for name in columns
    )
    return f"(SELECT {keep}{', ' if keep else ''}unnest([{structs}], recursive := true) FROM {table})"


COHORT = build_cohort_sql("encounters")
DISTINCT_STAYS = "(SELECT DISTINCT * FROM encounters)"
LATEST_MESSAGES = """(SELECT * FROM encounter_feed
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY sent_at DESC, message_id DESC) = 1)"""

DIAGNOSIS_GROUPS = {f"diag_{n}_group": diagnosis_group(f"diag_{n}") for n in (1, 2, 3)}

MERGED_LAB_RESULTS = {
    "max_glu_serum": "CASE WHEN max_glu_serum = '>300' THEN '>200' ELSE max_glu_serum END",
    "a1c_result": "CASE WHEN a1c_result = '>8' THEN '>7' ELSE a1c_result END",
}

COARSE_GROUPS = {
    "age_group": """CASE WHEN age IN ('[0-10)', '[10-20)', '[20-30)') THEN '<30'
        WHEN age IN ('[30-40)', '[40-50)', '[50-60)') THEN '30-60' ELSE '>60' END""",
    "race_group": "CASE race WHEN 'Caucasian' THEN '0' WHEN 'AfricanAmerican' THEN '1' WHEN '?' THEN '2' ELSE '3' END",
    "specialty_group": """CASE WHEN contains(medical_specialty, 'Cardiology') THEN '0'
        WHEN contains(medical_specialty, 'GeneralPractice') THEN '1'
        WHEN contains(medical_specialty, 'InternalMedicine') THEN '2'
        WHEN contains(medical_specialty, 'Surgery') THEN '3'
        WHEN contains(medical_specialty, '?') THEN '4' ELSE '5' END""",
    "admission_group": """CASE WHEN admission_source_id IN (1, 2, 3) THEN '0'
        WHEN admission_source_id = 7 THEN '1' ELSE '2' END""",
    "discharge_group": "CASE WHEN discharge_disposition_id = 1 THEN '1' ELSE '0' END",
    "inpatient_group": "CASE WHEN number_inpatient <= 1 THEN '0' ELSE '1' END",
    "emergency_group": "CASE WHEN number_emergency < 6 THEN '0' ELSE '1' END",
    "diabetic": """CASE WHEN contains(diag_1, '250') OR contains(diag_2, '250') OR contains(diag_3, '250')
        THEN 'Yes' ELSE 'No' END""",
}
