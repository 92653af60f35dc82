"""DuckDB SQL equivalents of the measure distribution jobs."""

from stayrisk.plans.inputs_sql import COHORT, unpivot_sql
from stayrisk.schema import MEASURES

_WITH_Z_SCORES = f"""
WITH cells AS {unpivot_sql(COHORT, MEASURES, "BIGINT", keep="encounter_id, patient_nbr")},
shape AS (
    SELECT column_name, count(cell) AS n, avg(cell) AS mean, stddev_pop(cell) AS std, min(cell) AS low,
        max(cell) AS high, quantile_cont(cell, 0.75) - quantile_cont(cell, 0.25) AS iqr
    FROM cells GROUP BY 1),
scores AS (SELECT *, CASE WHEN low < high THEN (cell - mean) / std END AS z FROM cells JOIN shape USING (column_name)),
charted AS (SELECT * FROM shape WHERE low < high AND column_name <> 'num_procedures')"""

SKEW_PROFILE_SQL = f"""{_WITH_Z_SCORES}
SELECT column_name, count(cell) AS n_values, avg(z * z * z) AS skew, coalesce(abs(skew) > 0.75, false) AS is_skewed,
    row_number() OVER (ORDER BY skew DESC NULLS LAST, column_name)::INT AS skew_rank
FROM scores GROUP BY 1
"""

ZSCORE_OUTLIERS_SQL = f"""{_WITH_Z_SCORES}
SELECT encounter_id, patient_nbr, count(*)::INT AS n_extreme,
    string_agg(column_name, ',' ORDER BY list_position({list(MEASURES)}, column_name)) AS extreme_columns,
    max(abs(z)) AS max_abs_z
FROM scores WHERE abs(z) > 4 GROUP BY 1, 2 HAVING count(*) > 2
"""

MEASURE_HISTOGRAMS_SQL = f"""{_WITH_Z_SCORES},
layout AS (
    SELECT *, least(50, CASE WHEN iqr = 0 THEN floor(sqrt(n))
        ELSE ceil((high - low) * cbrt(n) / (2 * iqr)) END)::INT AS bins
    FROM charted),
counts AS (
    SELECT column_name, least(bins * (cell - low) // (high - low), bins - 1) AS bin_no, count(*) AS hits
    FROM cells JOIN layout USING (column_name) WHERE cell IS NOT NULL GROUP BY 1, 2)
SELECT column_name, bin_no::INT AS bin_no,
    (low + (high - low) * bin_no / bins - mean) / std AS lower_edge,
    (low + (high - low) * (bin_no + 1) / bins - mean) / std AS upper_edge,
    coalesce(hits, 0) AS n_stays, n_stays / (n * (upper_edge - lower_edge)) AS density
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layout) LEFT JOIN counts USING (column_name, bin_no)
"""

MEASURE_DENSITY_CURVES_SQL = f"""{_WITH_Z_SCORES},
widths AS (
    SELECT column_name, mean AS fit_mean, std AS fit_std, stddev_samp(z) * pow(n, -0.2) AS h,
        min(z) - 3 * h AS first_point, max(z) + 3 * h AS last_point
    FROM scores SEMI JOIN charted USING (column_name) GROUP BY column_name, mean, std, n),
points AS (
    SELECT *, first_point + (last_point - first_point) * point_no / 99 AS z_point
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM widths)),
curves AS (
    SELECT column_name, point_no, z_point, fit_mean, fit_std, exp(-z_point * z_point / 2) / sqrt(2 * pi()) AS normal,
        avg(exp(-pow((z_point - z) / h, 2) / 2) / h) / sqrt(2 * pi()) AS smoothed
    FROM points JOIN scores USING (column_name) GROUP BY ALL)
SELECT column_name, point_no, z_point, CASE WHEN smoothed < 1e-12 THEN 0 ELSE smoothed END AS kernel_density,
    CASE WHEN normal < 1e-12 THEN 0 ELSE normal END AS normal_density, fit_mean, fit_std
FROM curves
"""
