"""Reference SQL for the z-score anomaly jobs."""

from wearline.plans.common_sql import (
    READINGS,
    SENSOR_LIST,
    expand_template,
    hours,
    event_exists,
)

_ZSCORE_TEMPLATE = "CASE WHEN min($) OVER w = max($) OVER w THEN $ - $ ELSE ($ - avg($) OVER w) / stddev_pop($) OVER w END AS $_z"

_ANOMALIES = f"""(
FROM (SELECT *, {expand_template(_ZSCORE_TEMPLATE)} FROM {READINGS} WINDOW w AS (PARTITION BY machineid))
WHERE {expand_template("abs($_z) > 3", separator=" OR ")})
"""

ZSCORE_ANOMALIES = (
    f"SELECT machineid, datetime, {expand_template('$_z')} FROM {_ANOMALIES}"
)

ANOMALY_COUNTS = f"""
WITH found AS MATERIALIZED {_ANOMALIES}
SELECT 'total' AS grain, 'all' AS label, count(*) AS anomalies FROM found
UNION ALL SELECT 'machine', machineid::VARCHAR, count(*) FROM found GROUP BY ALL
UNION ALL SELECT 'day', strftime(datetime, '%Y-%m-%d'), count(*) FROM found GROUP BY ALL
UNION ALL SELECT 'month', strftime(datetime, '%Y-%m'), count(*) FROM found GROUP BY ALL
"""

ANOMALY_COOCCURRENCE = f"""
SELECT count(*) AS anomalies, count(*) FILTER (failed) AS at_failure, count(*) FILTER (serviced) AS at_maintenance,
       count(*) FILTER (failed AND serviced) AS at_both
FROM (SELECT {event_exists("failure_log")} AS failed, {event_exists("maint_log")} AS serviced FROM {_ANOMALIES} r)
"""

ANOMALIES_BEFORE_FAILURE = f"""
SELECT r.machineid, r.datetime, {SENSOR_LIST}, min(f.datetime) AS failure_time,
       min({hours("r.datetime", "f.datetime")}) AS hours_to_failure
FROM {_ANOMALIES} r
JOIN failure_log f ON f.machineid = r.machineid AND f.datetime BETWEEN r.datetime AND r.datetime + INTERVAL 24 HOUR
GROUP BY ALL
"""
