"""DuckDB SQL equivalents of the stratified fold and class weight jobs."""

from stayrisk.plans.inputs_sql import COHORT

STRATIFIED_FOLDS_SQL = f"""
SELECT encounter_id, label, (5 * r // m)::INT AS fold_of_5, (9 * r // m)::INT AS fold_of_9
FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY encounter_id) - 1 AS r,
        count(*) OVER (PARTITION BY label) AS m
    FROM {COHORT})
"""

CLASS_WEIGHTS_SQL = f"""
SELECT encounter_id, label, n / (2 * m) AS balanced_weight, IF(label = 1, (n - m) / m, 1) AS positive_weight
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY label) AS m FROM {COHORT})
"""
