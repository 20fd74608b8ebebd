"""Reference SQL implementations of the labelling jobs."""

from wearline.plans.common_sql import BY_MACHINE, READINGS, event_exists
from wearline.plans.features_sql import ASOF_FEATURE_TABLE, rul_query

FAILURE_READINGS = (
    f"(SELECT *, {event_exists('failure_log')}::INT AS failed FROM {READINGS} r)"
)

RUL_LABELS = f"SELECT machineid, datetime, rul, rul_imputed FROM {rul_query(FAILURE_READINGS, 'failed')}"

LABEL_AUDIT = f"""
SELECT machineid, count(*) AS readings, count(*) - count(rul) AS missing, count(*) FILTER (rul_imputed = 1) AS imputed,
       count(*) FILTER (rul < 0) AS negative, count(*) FILTER (failure_flag = 1 AND rul > 0) AS nonzero_at_failure,
       count(*) FILTER (maint_flag = 0 AND hours_since_maint = 99999) AS no_maint_history,
       count(*) FILTER (checked AND rul < earlier) AS falling, count(*) FILTER (checked) - falling AS not_falling,
       avg(rul) AS mean_rul
FROM (SELECT *, lag(rul) OVER ({BY_MACHINE}) AS earlier,
             rul IS NOT NULL AND rul_imputed = 0 AND lag(failure_flag) OVER ({BY_MACHINE}) = 0 AS checked
      FROM ({ASOF_FEATURE_TABLE}))
GROUP BY machineid
"""

_LABELS_BY_UNIT = f"""
SELECT unnest(['hours', 'log']) AS unit, unnest([rul, ln(1 + rul)]) AS v, rul_imputed
FROM ({RUL_LABELS}) WHERE rul IS NOT NULL
"""

RUL_HISTOGRAM = f"""
WITH points AS MATERIALIZED ({_LABELS_BY_UNIT}),
ranges AS (
    SELECT unit, min(v) - if(min(v) = max(v), 0.5, 0) AS a, max(v) + if(min(v) = max(v), 0.5, 0) AS b
    FROM points GROUP BY ALL),
binned AS (
    SELECT unit, least(49, floor(50 * (v - a) / (b - a) + 1e-9))::INT AS bin, rul_imputed
    FROM points JOIN ranges USING (unit))
SELECT unit, bin, a + bin * (b - a) / 50 AS bin_start, a + (bin + 1) * (b - a) / 50 AS bin_end,
       count(rul_imputed) AS n, count(*) FILTER (rul_imputed = 1) AS n_imputed
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (unit, bin)
GROUP BY unit, bin, a, b
"""

RUL_DENSITY_CURVE = f"""
WITH points AS MATERIALIZED ({_LABELS_BY_UNIT}),
grid AS (
    SELECT unit, h, point, a + point * (b - a) / 199 AS x
    FROM (SELECT unit, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(count(*), -0.2) AS h,
                 unnest(range(200))::INT AS point
          FROM points GROUP BY unit HAVING a < b))
SELECT unit, point, x, if(estimate < 1e-12, 0, estimate) AS density
FROM (SELECT unit, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
      FROM grid JOIN points USING (unit) GROUP BY ALL)
"""
