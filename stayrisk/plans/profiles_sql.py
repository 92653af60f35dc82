"""DuckDB SQL equivalents of the data profiling jobs."""

from stayrisk.plans.inputs_sql import (
    YES_NO_LABEL,
    COHORT,
    MERGED_LAB_RESULTS,
    unpivot_sql,
    filled,
    select_list,
)
from stayrisk.schema import CODES, IDS, MEASURES, STAY_COLUMNS, stay_columns_except

_LABELLED_ENCOUNTERS = (
    f"(SELECT * REPLACE ({YES_NO_LABEL} AS readmitted) FROM encounters)"
)
_COUNT_RANK = "row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell)::INT AS count_rank"

PROFILE_REPORT_SQL = f"""
WITH filled AS (
    SELECT column_name, count(*) AS n_rows, count(cell) AS n_filled
    FROM {unpivot_sql("encounters", STAY_COLUMNS)} GROUP BY 1),
summary AS (
    SELECT column_name, avg(cell) AS mean_value, stddev_samp(cell) AS std_dev, min(cell) AS min_value,
        quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50, quantile_cont(cell, 0.75) AS q75,
        max(cell) AS max_value
    FROM {unpivot_sql("encounters", IDS + CODES + MEASURES, "BIGINT")} GROUP BY 1)
SELECT column_name, list_position({list(STAY_COLUMNS)}, column_name)::INT AS column_no,
    CASE WHEN column_name IN {IDS} THEN 'bigint' WHEN column_name IN {CODES + MEASURES} THEN 'int'
        ELSE 'string' END AS data_type,
    * EXCLUDE (column_name)
FROM filled LEFT JOIN summary USING (column_name)
"""

MISSING_PROFILE_SQL = f"""
WITH cells AS {unpivot_sql(_LABELLED_ENCOUNTERS, STAY_COLUMNS)},
flags AS (
    SELECT 'raw' AS stage, column_name, cell IS NULL OR cell IN ('?', 'Unknown/Invalid') AS is_missing FROM cells
    UNION ALL
    SELECT 'cleaned', column_name,
        cell IS NULL OR cell = '?' AND column_name NOT IN ('race', 'diag_1', 'diag_2', 'diag_3')
    FROM cells WHERE column_name NOT IN ('weight', 'payer_code', 'medical_specialty'))
SELECT stage, column_name, count(*) FILTER (is_missing) AS n_missing, n_missing / count(*) AS missing_share,
    row_number() OVER (PARTITION BY stage ORDER BY n_missing DESC, column_name)::INT AS missing_rank
FROM flags GROUP BY 1, 2
"""

CATEGORY_SHARES_SQL = f"""
SELECT column_name, cell AS level_text, count(*) AS n_rows, count(*) / (SELECT count(*) FROM encounters) AS row_share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*), cell)::INT AS share_rank
FROM {unpivot_sql(_LABELLED_ENCOUNTERS, ("race", "gender", "age", "a1c_result", "med_change", "readmitted"))}
WHERE cell IS NOT NULL AND NOT (column_name = 'gender' AND cell = 'Unknown/Invalid') GROUP BY 1, 2
"""

VALUE_COUNTS_SQL = f"""
SELECT column_name, cell AS level_text, count(*) AS n_rows, {_COUNT_RANK}
FROM {unpivot_sql("encounters", stay_columns_except(*IDS))} WHERE cell IS NOT NULL GROUP BY 1, 2
"""

READMITTED_PROFILE_SQL = f"""
WITH returned AS (SELECT * REPLACE ({filled("race")} AS race) FROM {COHORT} WHERE label = 1)
SELECT column_name, cell AS level_text, count(*) AS n_stays, {_COUNT_RANK}
FROM {unpivot_sql("returned", ("race", "gender", "age", "discharge_disposition_id", "admission_source_id", *MEASURES))}
WHERE cell IS NOT NULL GROUP BY 1, 2
QUALIFY count_rank <= CASE column_name WHEN 'admission_source_id' THEN 25 WHEN 'time_in_hospital' THEN 25
    WHEN 'num_medications' THEN 40 WHEN 'num_lab_procedures' THEN 50 ELSE count_rank END
"""

LAB_RESULTS_BY_OUTCOME_SQL = f"""
WITH results AS (SELECT {select_list(MERGED_LAB_RESULTS)}, readmitted FROM {_LABELLED_ENCOUNTERS})
SELECT column_name, cell AS level_text, readmitted, count(*) AS n_rows
FROM {unpivot_sql("results", MERGED_LAB_RESULTS, keep="readmitted")} WHERE cell IS NOT NULL GROUP BY ALL
"""

COLUMN_LEVEL_SUMMARY_SQL = f"""
WITH counts AS (
    SELECT column_name, cell, count(cell) AS n
    FROM {unpivot_sql(COHORT, stay_columns_except(*IDS, "readmitted"))} GROUP BY 1, 2)
SELECT column_name, count(cell) AS n_levels, first(cell ORDER BY n DESC, cell) AS top_level, max(n) AS top_count,
    (sum(count(cell)) OVER ())::BIGINT AS one_hot_width
FROM counts GROUP BY 1
"""
