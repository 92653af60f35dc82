"""DuckDB reference queries for the cohort jobs."""

from stayrisk.plans.inputs_sql import (
    COARSE_GROUPS,
    COHORT,
    DIAGNOSIS_GROUPS,
    DISTINCT_STAYS,
    LATEST_MESSAGES,
    unpivot_sql,
    build_cohort_sql,
    first_stays_sql,
    select_list,
)

FIRST_STAY_COHORT_SQL = f"SELECT * FROM {COHORT}"

_FUNNEL_COUNTS = """count(*) AS n_rows, count(DISTINCT patient_nbr) AS n_patients,
    count(*) FILTER (readmitted = '<30') AS positives"""

COHORT_FUNNEL_SQL = f"""
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY step_no) - n_rows, 0) AS n_removed FROM (
    SELECT 1 AS step_no, 'raw' AS step_name, {_FUNNEL_COUNTS} FROM encounters
    UNION ALL SELECT 2, 'distinct_stays', {_FUNNEL_COUNTS} FROM {DISTINCT_STAYS}
    UNION ALL SELECT 3, 'first_stays', {_FUNNEL_COUNTS} FROM {first_stays_sql("encounters")}
    UNION ALL SELECT 4, 'cohort', {_FUNNEL_COUNTS} FROM {COHORT})
"""

DIAGNOSIS_GROUPS_SQL = (
    f"SELECT encounter_id, {select_list(DIAGNOSIS_GROUPS)} FROM {DISTINCT_STAYS}"
)

COARSE_RECODES_SQL = (
    f"SELECT encounter_id, {select_list(COARSE_GROUPS)} FROM {DISTINCT_STAYS}"
)

_RATE = (
    "count(*) AS n_stays, count(*) FILTER (label = 1) AS positives, avg(label) AS rate"
)

READMISSION_BY_DIAGNOSIS_GROUP_SQL = f"""
SELECT {DIAGNOSIS_GROUPS["diag_1_group"]} AS diag_1_group, {_RATE} FROM {COHORT} GROUP BY 1
"""

READMISSION_WITH_DIABETES_GROUP_SQL = f"""
SELECT IF(diag_1 LIKE '%250%', 'Diabetes', {DIAGNOSIS_GROUPS["diag_1_group"]}) AS diag_1_group, {_RATE}
FROM {COHORT} GROUP BY 1
"""

READMISSION_BY_COARSE_GROUP_SQL = f"""
WITH recoded AS (SELECT label, {select_list(COARSE_GROUPS)} FROM {COHORT})
SELECT column_name, cell AS level_text, {_RATE},
    avg(label) / (SELECT nullif(avg(label), 0) FROM recoded) AS relative_rate
FROM {unpivot_sql("recoded", COARSE_GROUPS, keep="label")} GROUP BY 1, 2
"""

ALIGN_SCORES_WITH_COHORT_SQL = f"""
SELECT encounter_id, patient_nbr IS NOT NULL AS in_cohort, patient_nbr, label,
    count(model_name) AS n_models, count(*) FILTER (prob BETWEEN 0 AND 1) AS n_usable,
    min(prob) FILTER (prob BETWEEN 0 AND 1) AS min_prob, max(prob) FILTER (prob BETWEEN 0 AND 1) AS max_prob
FROM {COHORT} FULL JOIN risk_scores USING (encounter_id) GROUP BY ALL
"""

MERGE_FEED_INTO_ENCOUNTERS_SQL = f"""
SELECT *, 'kept' AS origin FROM {DISTINCT_STAYS} ANTI JOIN encounter_feed USING (encounter_id)
UNION ALL
SELECT * EXCLUDE (message_id, sent_at),
    CASE WHEN encounter_id IN (SELECT encounter_id FROM encounters) THEN 'updated' ELSE 'inserted' END
FROM {LATEST_MESSAGES}
"""

REFRESH_COHORT_SQL = f"""
WITH merged AS ({MERGE_FEED_INTO_ENCOUNTERS_SQL})
SELECT patient_nbr,
    CASE WHEN o.encounter_id IS NULL THEN 'entered' WHEN n.encounter_id IS NULL THEN 'left'
        WHEN o.encounter_id <> n.encounter_id THEN 'replaced'
        WHEN o.label <> n.label THEN 'relabelled' END AS change_kind,
    o.encounter_id AS old_encounter_id, n.encounter_id AS new_encounter_id, o.label AS old_label, n.label AS new_label
FROM {COHORT} o FULL JOIN {build_cohort_sql("merged")} n USING (patient_nbr)
WHERE change_kind IS NOT NULL
"""
