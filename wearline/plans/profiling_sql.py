"""Reference SQL implementations of the profiling jobs."""

from wearline.plans.alignment_sql import BASELINE_READINGS, READINGS_AT_EVENTS
from wearline.plans.common_sql import (
    READINGS,
    CLEANED_TELEMETRY,
    expand_template,
    unpivot_sensors,
)
from wearline.schema import LOGS, TABLES

_PROFILED = {
    "telemetry": CLEANED_TELEMETRY,
    **{log.table: log.table for log in LOGS},
    "machines": "machines",
}
_QUARTILES = "quantile_cont($, 0.25) AS q1, quantile_cont($, 0.5) AS q2, quantile_cont($, 0.75) AS q3"

TABLE_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS repeated_rows,
           count(DISTINCT machineid) AS machine_count, min({time_expr}) AS first_time, max({time_expr}) AS last_time
    FROM {source}"""
    for name, source in _PROFILED.items()
    for time_expr in ["NULL::TIMESTAMP" if name == "machines" else "datetime"]
)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
           floor(10000 * null_count / nullif(count(*), 0) + 0.5) / 100 AS null_percent
    FROM {source}""" for name, source in _PROFILED.items() for column in TABLES[name])

CATEGORY_COUNTS = """
SELECT table_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, category)::INT AS place
FROM (SELECT 'error_log' AS table_name, errorid AS category FROM error_log
      UNION ALL SELECT 'failure_log', failure FROM failure_log
      UNION ALL SELECT 'maint_log', comp FROM maint_log
      UNION ALL SELECT 'machines', model FROM machines)
WHERE category IS NOT NULL
GROUP BY table_name, category
"""

DESCRIBE_SENSORS = expand_template(
    f"""
    SELECT '$' AS sensor, count($) AS n, avg($) AS mean, stddev_samp($) AS std, min($) AS minimum, {_QUARTILES},
           max($) AS maximum
    FROM {READINGS}""",
    separator=" UNION ALL ",
)

SENSOR_HISTOGRAM = f"""
WITH points AS {unpivot_sensors(READINGS)},
ranges AS (
    SELECT machineid, sensor, min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM points GROUP BY ALL),
counts AS (
    SELECT machineid, sensor, least(19, floor(20 * (x - a) / (b - a) + 1e-9))::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (machineid, sensor) GROUP BY ALL)
SELECT machineid, sensor, bin, a + bin * (b - a) / 20 AS bin_start, a + (bin + 1) * (b - a) / 20 AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN counts USING (machineid, sensor, bin)
"""


def _box_plot(source_query: str, keys: str) -> str:
    return f"""
    WITH source AS ({source_query}), points AS {unpivot_sensors("source")},
    boxes AS (SELECT {keys}, count(*) AS n, avg(x) AS mean, {expand_template(_QUARTILES, ["x"])} FROM points GROUP BY ALL),
    fenced AS (
        SELECT boxes.*, x, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM points JOIN boxes USING ({keys}))
    SELECT {keys}, n, mean, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
           max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL"""


SENSOR_BOX_STATS = _box_plot(f"FROM {READINGS}", "machineid, sensor")

EVENT_BOX_STATS = _box_plot(
    f"""FROM ({READINGS_AT_EVENTS}) WHERE category IS NOT NULL
        UNION ALL SELECT 'quiet', 'No Failures or Errors', * FROM {BASELINE_READINGS}""",
    "log_name, category, sensor",
)

SLICE_ROWS = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY datetime, machineid) - 1 AS row_no, * FROM {READINGS})
SELECT 'head' AS piece, * FROM numbered WHERE row_no < 3
UNION ALL SELECT 'tail', * FROM numbered WHERE row_no >= (SELECT count(*) - 3 FROM numbered)
UNION ALL SELECT 'range', * FROM numbered WHERE row_no BETWEEN 100 AND 149
"""

SORT_SERIES = f"""
SELECT row_number() OVER (ORDER BY machineid, datetime) AS row_no, *
FROM (SELECT *, count(*) AS copies FROM {CLEANED_TELEMETRY} GROUP BY ALL)
"""
