"""DuckDB SQL equivalents of the feature preparation jobs."""

from collections.abc import Mapping

from stayrisk.plans.inputs_sql import (
    YES_NO_LABEL,
    COARSE_GROUPS,
    COHORT,
    DIAGNOSIS_GROUPS,
    MERGED_LAB_RESULTS,
    LATEST_MESSAGES,
    unpivot_sql,
    filled,
    select_list,
)
from stayrisk.schema import CODES, DIAGNOSES, IDS, MEASURES, stay_columns_except


def _feature_expressions(
    dropped: tuple[str, ...], overrides: Mapping[str, str]
) -> dict[str, str]:
    columns = stay_columns_except(*IDS, "readmitted", "weight", "payer_code", *dropped)
    return {
        name: f"CAST({name} AS VARCHAR)" if name in CODES else name for name in columns
    } | dict(overrides)


def _categorical_columns(features: Mapping[str, str]) -> list[str]:
    return [name for name in features if name not in MEASURES]


def label_codes(features: Mapping[str, str]) -> dict[str, str]:
    """Build expressions that label-encode each categorical column as its zero-based dense rank, preserving nulls."""
    return {
        name: f"CASE WHEN {name} IS NOT NULL THEN (dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT END"
        for name in _categorical_columns(features)
    }


STANDARD_FEATURES = _feature_expressions(
    ("examide", "citoglipton"),
    {name: filled(name) for name in ("race", "medical_specialty", *DIAGNOSES)},
)
EXPLORATORY_FEATURES = _feature_expressions(
    ("examide", "citoglipton", "medical_specialty"),
    {name: filled(name) for name in ("race", *DIAGNOSES)}
    | MERGED_LAB_RESULTS
    | DIAGNOSIS_GROUPS,
)
COMPACT_FEATURES = _feature_expressions(
    DIAGNOSES,
    {"age": COARSE_GROUPS["age_group"], "diabetic": COARSE_GROUPS["diabetic"]},
)
_REDUCED_FEATURES = [
    "discharge_disposition_id",
    "number_inpatient",
    "age",
    "time_in_hospital",
    "diag_1_group",
]

_Z_SCORES = {
    m: f"({m} - avg({m}) OVER ()) / coalesce(nullif(stddev_pop({m}) OVER (), 0), 1)"
    for m in MEASURES
}

PREPARE_CLEAN_COHORT_SQL = (
    f"SELECT encounter_id, {select_list(STANDARD_FEATURES)}, label FROM {COHORT}"
)

PREPARE_TREE_FEATURES_SQL = f"""
SELECT * REPLACE ({select_list(label_codes(STANDARD_FEATURES) | _Z_SCORES)}) FROM ({PREPARE_CLEAN_COHORT_SQL})
"""

_EXPLORATORY = f"(SELECT encounter_id, {select_list(EXPLORATORY_FEATURES)}, {YES_NO_LABEL} AS readmitted FROM {COHORT})"

PREPARE_EXPLORATORY_SQL = f"""
SELECT * REPLACE ({select_list(label_codes(EXPLORATORY_FEATURES) | _Z_SCORES)}) FROM {_EXPLORATORY}
"""

PREPARE_COMPACT_SQL = f"SELECT encounter_id, {select_list(COMPACT_FEATURES)}, {YES_NO_LABEL} AS readmitted FROM {COHORT}"

_LOGGED_IF_SKEWED = (
    {
        m: f"""CASE WHEN (SELECT coalesce(abs(avg(pow(z, 3))), 0) <= 0.75 FROM (SELECT {_Z_SCORES[m]} AS z FROM compact))
        THEN {m} WHEN {m} >= 0 THEN ln(1.0 + {m}) END"""
        for m in MEASURES
    }
    | {"number_inpatient": COARSE_GROUPS["inpatient_group"]}
)

PREPARE_COMPACT_ENCODED_SQL = f"""
WITH compact AS (SELECT encounter_id, {select_list(COMPACT_FEATURES)}, label FROM {COHORT})
SELECT * REPLACE ({select_list(label_codes(COMPACT_FEATURES) | _LOGGED_IF_SKEWED)}) FROM compact
"""

LABEL_VOCABULARY_SQL = f"""
SELECT column_name, cell AS level_text,
    (row_number() OVER (PARTITION BY column_name ORDER BY cell) - 1)::INT AS level_code, count(*) AS n_stays
FROM {unpivot_sql(f"({PREPARE_CLEAN_COHORT_SQL})", _categorical_columns(STANDARD_FEATURES))} WHERE cell IS NOT NULL GROUP BY 1, 2
"""

DUMMY_COLUMNS_SQL = f"""
SELECT column_name, cell AS level_text, column_name || '_' || cell AS feature,
    (row_number() OVER (ORDER BY column_name, cell) - 1)::INT AS slot_no, n_ones
FROM (
    SELECT column_name, cell, count(*) AS n_ones
    FROM {unpivot_sql(_EXPLORATORY, _categorical_columns(EXPLORATORY_FEATURES))} WHERE cell IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n_ones DESC, cell) > 1)
"""

_FIT_EXPRESSIONS = {
    name: (
        f"[avg({name}), coalesce(nullif(stddev_pop({name}), 0), 1)]"
        if name in MEASURES
        else f"list_sort(list_distinct(list({name})))"
    )
    for name in STANDARD_FEATURES
}
_TRANSFORM_EXPRESSIONS = {
    name: (
        f"(s.{name} - f.{name}[1]) / f.{name}[2]"
        if name in MEASURES
        else f"IF(s.{name} IS NULL, NULL, coalesce(list_position(f.{name}, s.{name}) - 1, len(f.{name})))::INT"
    )
    for name in STANDARD_FEATURES
}

PREPARE_NEW_STAYS_SQL = f"""
SELECT encounter_id, {select_list(_TRANSFORM_EXPRESSIONS)}
FROM (SELECT encounter_id, {select_list(STANDARD_FEATURES)} FROM {LATEST_MESSAGES}) s,
    (SELECT {select_list(_FIT_EXPRESSIONS)} FROM ({PREPARE_CLEAN_COHORT_SQL})) f
"""


def _unpivot_reduced_features(table: str) -> str:
    with_diagnosis_group = (
        f"(SELECT *, {DIAGNOSIS_GROUPS['diag_1_group']} AS diag_1_group FROM {table})"
    )
    return unpivot_sql(with_diagnosis_group, _REDUCED_FEATURES, keep="encounter_id")


ONE_HOT_NEW_STAYS_SQL = f"""
WITH slots AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({_REDUCED_FEATURES}, column_name),
        CASE WHEN column_name IN {MEASURES} THEN cell::BIGINT END, cell) - 1)::INT AS slot_no
    FROM (SELECT DISTINCT column_name, cell FROM {_unpivot_reduced_features(COHORT)} WHERE cell IS NOT NULL))
SELECT encounter_id, column_name, cell AS level_text, slot_no
FROM {_unpivot_reduced_features(LATEST_MESSAGES)} LEFT JOIN slots USING (column_name, cell)
"""
