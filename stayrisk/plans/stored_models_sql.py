"""DuckDB SQL equivalents of the jobs that apply pretrained models."""

from stayrisk.plans.inputs_sql import (
    COHORT,
    DIAGNOSIS_GROUPS,
    DISTINCT_STAYS,
    unpivot_sql,
)
from stayrisk.schema import CODES, MEASURES, STAY_COLUMNS

_PREDICTION = "CASE WHEN prob > 0.5 THEN 1 ELSE 0 END AS prediction"


def linear_scores(stays_sql: str, keep: str) -> str:
    """Build a query for the ``keep`` columns, probability and prediction per stay and stored logistic model."""
    return f"""
WITH inputs AS (SELECT *, {DIAGNOSIS_GROUPS["diag_1_group"]} AS diag_1_group, 1 AS intercept FROM {stays_sql}),
cells AS {unpivot_sql("inputs", (*STAY_COLUMNS, "diag_1_group", "intercept"), keep=keep)},
addends AS (
    SELECT model_name, {keep}, 0 AS addend FROM inputs, (SELECT DISTINCT model_name FROM linear_terms)
    UNION ALL
    SELECT model_name, {keep}, coefficient * TRY_CAST(cell AS DOUBLE)
    FROM cells JOIN linear_terms ON feature = column_name
    WHERE feature = 'intercept' OR level_text IS NULL AND feature IN {MEASURES}
    UNION ALL
    SELECT model_name, {keep}, coefficient
    FROM cells JOIN linear_terms ON feature = column_name AND level_text = cell WHERE feature <> 'intercept')
SELECT model_name, {keep}, 1 / (1 + exp(-sum(addend))) AS prob, {_PREDICTION} FROM addends GROUP BY model_name, {keep}
"""


def _with_leaves(stays_sql: str) -> str:
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in MEASURES + CODES)
    return f"""
WITH RECURSIVE stays AS {stays_sql},
walk AS (
    SELECT encounter_id, tree_nodes.* FROM stays, tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT encounter_id, tree_nodes.* FROM (
        SELECT encounter_id, model_name, tree_no,
            2 * node_no + coalesce((CASE feature {feature_cases} END) > threshold, false)::INT AS node_no
        FROM walk JOIN stays USING (encounter_id) WHERE feature IS NOT NULL)
    JOIN tree_nodes USING (model_name, tree_no, node_no)),
leaves AS (SELECT * FROM walk QUALIFY node_no = max(node_no) OVER (PARTITION BY encounter_id, model_name, tree_no)),
models AS (SELECT model_name, bool_and(model_kind = 'forest') AS is_forest FROM tree_nodes GROUP BY 1),
pairs AS (SELECT model_name, is_forest, encounter_id FROM models, stays)"""


SCORE_WITH_LINEAR_MODELS_SQL = linear_scores(DISTINCT_STAYS, "encounter_id")

SCORE_WITH_TREE_MODELS_SQL = f"""{_with_leaves(DISTINCT_STAYS)}
SELECT model_name, encounter_id,
    CASE WHEN is_forest THEN coalesce(sum(leaf_value), 0) / nullif(count(tree_no), 0)
        ELSE 1 / (1 + exp(-coalesce(sum(leaf_value), 0))) END AS prob,
    {_PREDICTION}
FROM pairs LEFT JOIN leaves USING (model_name, encounter_id) GROUP BY model_name, encounter_id, is_forest
"""

LEAF_FEATURES_SQL = f"""{_with_leaves(COHORT)},
slotted AS (SELECT *, dense_rank() OVER (PARTITION BY model_name ORDER BY tree_no, node_no) - 1 AS slot FROM leaves)
SELECT model_name, encounter_id, coalesce(string_agg(slot, ',' ORDER BY slot), '') AS leaf_slots,
    coalesce(max(max(slot)) OVER (PARTITION BY model_name) + 1, 0)::INT AS n_slots
FROM pairs LEFT JOIN slotted USING (model_name, encounter_id) GROUP BY 1, 2
"""
