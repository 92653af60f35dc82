"""DuckDB reference queries for the evaluation jobs."""

from stayrisk.plans.inputs_sql import (
    COARSE_GROUPS,
    DIAGNOSIS_GROUPS,
    DISTINCT_STAYS,
    LABEL,
    unpivot_sql,
    select_list,
)

_GROUP = "model_name, split_name"
_SCORED = f"(SELECT {_GROUP}, encounter_id, prob, {LABEL} AS label FROM risk_scores WHERE prob BETWEEN 0 AND 1)"
_CLASSES = (
    "count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives"
)

# Rank-sum (Mann-Whitney U) formula for AUC. Expects rows from _with_mid_rank.
_AUC = """(sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc"""


def _with_mid_rank(rows: str, by: str) -> str:
    return f"""(SELECT *, rank() OVER (PARTITION BY {by} ORDER BY prob)
        + (count(*) OVER (PARTITION BY {by}, prob) - 1) / 2 AS mid_rank FROM {rows})"""


def confusion_counts_sql(predicate: str) -> str:
    """Build the SQL aggregates for a confusion matrix, where ``predicate`` identifies predicted positives."""
    return f"""count(*) FILTER (label = 0 AND NOT {predicate}) AS tn, count(*) FILTER (label = 0 AND {predicate}) AS fp,
        count(*) FILTER (label = 1 AND NOT {predicate}) AS fn, count(*) FILTER (label = 1 AND {predicate}) AS tp"""


CLASS_BALANCE_SQL = f"""
SELECT *, positives / n_rows AS positive_share, (sum(n_rows) OVER model)::BIGINT AS model_rows,
    sum(positives) OVER model / model_rows AS model_positive_share, n_rows / model_rows AS split_share
FROM (SELECT {_GROUP}, count(*) AS n_rows, {_CLASSES} FROM (SELECT *, {LABEL} AS label FROM risk_scores) GROUP BY ALL)
WINDOW model AS (PARTITION BY model_name)
"""

_DECILES = f"""(
SELECT * EXCLUDE (edges), (1 + len([edge FOR edge IN edges IF edge < prob]))::INT AS decile
FROM {_SCORED} JOIN (
    SELECT {_GROUP}, [probs[1 + k * (len(probs) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT {_GROUP}, list(prob ORDER BY prob) AS probs FROM {_SCORED} GROUP BY ALL)) USING ({_GROUP}))"""

SCORE_DECILES_SQL = f"""
SELECT model_name, encounter_id, split_name, prob, decile, decile >= 9 AS is_high_risk FROM {_DECILES}
"""

LIFT_TABLE_SQL = f"""
SELECT {_GROUP}, decile, count(*) AS amount, sum(label)::BIGINT AS readmitted, min(prob) AS min_prob,
    max(prob) AS max_prob, avg(label) AS pct_readmitted,
    avg(label) / nullif(avg(avg(label)) OVER (PARTITION BY {_GROUP}), 0) AS lift
FROM {_DECILES} GROUP BY 1, 2, 3
"""

TOP_DECILE_CONFUSION_SQL = f"""
SELECT {_GROUP}, tp, fp, fn, tn FROM (SELECT {_GROUP}, {confusion_counts_sql("decile >= 9")} FROM {_DECILES} GROUP BY ALL)
"""

CONFUSION_AND_ACCURACY_SQL = f"""
SELECT {_GROUP}, {confusion_counts_sql("prob > 0.5")}, (tp + tn) / count(*) AS accuracy FROM {_SCORED} GROUP BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT {_GROUP}, class, count(*) FILTER (label = class) AS n_support,
        count(*) FILTER ((prob > 0.5)::INT = class) AS predicted,
        count(*) FILTER (label = class AND (prob > 0.5)::INT = class) AS correct
    FROM {_SCORED}, (VALUES (0), (1)) classes(class) GROUP BY ALL),
scores AS (
    SELECT {_GROUP}, class::VARCHAR AS class_name, coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
        coalesce(correct / nullif(n_support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        n_support
    FROM counts)
SELECT * FROM scores
UNION ALL
SELECT {_GROUP}, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(n_support)::BIGINT
FROM scores GROUP BY 1, 2
UNION ALL
SELECT {_GROUP}, 'weighted', weighted_avg(precision_score, n_support), weighted_avg(recall_score, n_support),
    weighted_avg(f1_score, n_support), sum(n_support)::BIGINT
FROM scores GROUP BY 1, 2
"""

ROC_CURVE_SQL = f"""
WITH corners AS (
    SELECT {_GROUP}, prob AS threshold,
        sum(negatives) OVER descending / nullif(sum(negatives) OVER whole, 0) AS fpr,
        sum(positives) OVER descending / nullif(sum(positives) OVER whole, 0) AS tpr
    FROM (SELECT {_GROUP}, prob, {_CLASSES} FROM {_SCORED} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {_GROUP}), descending AS (PARTITION BY {_GROUP} ORDER BY prob DESC)
    QUALIFY row_number() OVER descending = 1 OR positives IS DISTINCT FROM lead(positives) OVER descending
        OR negatives IS DISTINCT FROM lead(negatives) OVER descending)
SELECT {_GROUP}, row_number() OVER (PARTITION BY {_GROUP} ORDER BY threshold DESC) AS point_no, threshold, fpr, tpr
FROM corners
UNION ALL
SELECT {_GROUP}, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM corners GROUP BY 1, 2
"""

COMPARE_MODELS_SQL = f"""
WITH tested AS (SELECT * FROM {_SCORED} WHERE split_name = 'test'),
common AS (
    SELECT * FROM tested
    QUALIFY count(*) OVER (PARTITION BY encounter_id) = (SELECT count(DISTINCT model_name) FROM tested)),
areas AS (
    SELECT model_name, {_CLASSES}, {_AUC}
    FROM (SELECT DISTINCT model_name FROM tested) LEFT JOIN {_with_mid_rank("common", "model_name")} USING (model_name)
    GROUP BY 1),
flagged AS (
    SELECT model_name, sum(label) OVER descending AS tp, sum(1 - label) OVER descending AS fp
    FROM common WINDOW descending AS (PARTITION BY model_name ORDER BY prob DESC))
SELECT model_name, fpr_percent,
    IF(auc IS NULL, NULL, coalesce(max(tp) FILTER (100 * fp <= fpr_percent * negatives), 0) / positives) AS tpr,
    auc, positives + negatives AS n_stays
FROM (SELECT *, unnest(range(101))::INT AS fpr_percent FROM areas) LEFT JOIN flagged USING (model_name)
GROUP BY model_name, fpr_percent, auc, positives, negatives
"""

_SUBGROUPS = ("age_group", "race_group", "diag_1_group")

SUBGROUP_EVALUATION_SQL = f"""
WITH joined AS (
    SELECT {_GROUP}, label, prob, {select_list(COARSE_GROUPS | DIAGNOSIS_GROUPS)}
    FROM {_SCORED} JOIN {DISTINCT_STAYS} USING (encounter_id)),
cells AS {unpivot_sql("joined", _SUBGROUPS, keep=f"{_GROUP}, label, prob")}
SELECT {_GROUP}, column_name, cell AS level_text, count(*) AS n_stays, sum(label)::BIGINT AS positives,
    avg(prob) AS mean_prob, coalesce(avg((prob > 0.5)::INT) FILTER (label = 1), 0) AS recall_score, {_AUC}
FROM {_with_mid_rank("cells", f"{_GROUP}, column_name, cell")} GROUP BY 1, 2, 3, 4
"""

ROC_AUC_SQL = f"SELECT {_GROUP}, {_CLASSES}, {_AUC} FROM {_with_mid_rank(_SCORED, _GROUP)} GROUP BY 1, 2"
