"""Reference SQL for the alignment jobs."""

from wearline.plans.common_sql import (
    EVENTS,
    READINGS,
    SENSOR_LIST,
    CLEANED_TELEMETRY,
    hours,
    event_exists,
)
from wearline.schema import COMPONENTS, LOGS

BASELINE_READINGS = f"(FROM {READINGS} r WHERE NOT {event_exists('failure_log')} AND NOT {event_exists('error_log')})"

COLLAPSE_EVENTS = "SELECT machineid, datetime, {} FROM {} WHERE datetime IS NOT NULL GROUP BY ALL".format(
    ", ".join(
        "".join(
            f"count(*) FILTER (log_name = '{log.name}' AND category = '{category}') AS {name}, "
            for name, category in log.count_columns.items()
        )
        + f"bool_or(log_name = '{log.name}')::INT AS {log.flag}"
        for log in LOGS
    ),
    EVENTS,
)

ATTACH_EVENTS_RAW = f"""
SELECT r.*, model, age, failure, errorid, comp, (f.machineid IS NOT NULL)::INT AS failure_flag,
       (e.machineid IS NOT NULL)::INT AS error_flag, (s.machineid IS NOT NULL)::INT AS maint_flag
FROM {CLEANED_TELEMETRY} r
LEFT JOIN machines m ON m.machineid = r.machineid
LEFT JOIN failure_log f ON f.machineid = r.machineid AND f.datetime = r.datetime
LEFT JOIN error_log e ON e.machineid = r.machineid AND e.datetime = r.datetime
LEFT JOIN maint_log s ON s.machineid = r.machineid AND s.datetime = r.datetime
"""

READINGS_AT_EVENTS = f"""
SELECT log_name, category, machineid, datetime, {SENSOR_LIST}
FROM {EVENTS} JOIN {READINGS} USING (machineid, datetime)
WHERE log_name <> 'maint'
"""

QUIET_READINGS = f"""
SELECT *, (NOT EXISTS (FROM {EVENTS} e WHERE log_name <> 'maint' AND e.datetime = q.datetime))::INT AS fleet_quiet
FROM {BASELINE_READINGS} q
"""

LABELLED_READINGS = f"""
SELECT failure AS label, machineid, datetime, {SENSOR_LIST} FROM failure_log JOIN {READINGS} USING (machineid, datetime)
UNION ALL SELECT 'No Failures or Errors', * FROM {BASELINE_READINGS}
"""

ASOF_WITHIN = "SELECT * FROM (SELECT DISTINCT machineid, datetime FROM telemetry) " + " ".join(
    f"""
    LEFT JOIN (
        SELECT r.machineid, r.datetime, e.datetime AS {log.name}_time, {log.category}
        FROM {READINGS} r JOIN {log.table} e ON e.machineid = r.machineid
            AND e.datetime BETWEEN r.datetime - INTERVAL {log.recent.total_seconds():.0f} SECOND AND r.datetime
        QUALIFY 1 = row_number() OVER (
            PARTITION BY r.machineid, r.datetime ORDER BY e.datetime DESC, {log.category} DESC NULLS LAST)
    ) USING (machineid, datetime)""" for log in LOGS
)

HOURS_SINCE_LAST_EVENT = f"""
SELECT r.machineid, r.datetime,
       s.datetime AS last_maint, coalesce({hours("s.datetime", "r.datetime")}, 99999) AS hours_since_maint,
       e.datetime AS last_error, coalesce({hours("e.datetime", "r.datetime")}, 99999) AS hours_since_error
FROM {READINGS} r
ASOF LEFT JOIN (FROM maint_log WHERE datetime IS NOT NULL) s ON s.machineid = r.machineid AND r.datetime > s.datetime
ASOF LEFT JOIN (FROM error_log WHERE datetime IS NOT NULL) e ON e.machineid = r.machineid AND r.datetime > e.datetime
"""

COHORT_ROWS = f"""
SELECT r.* FROM {READINGS} r JOIN machines USING (machineid)
WHERE (model = 'model4' AND age BETWEEN 10 AND 15) OR (model = 'model3' AND age = 7)
"""

FORECAST_INPUT_TABLE = f"""
SELECT r.*, CASE WHEN regexp_full_match(m.model, 'model[0-9]{{1,9}}') THEN m.model[6:]::INT END AS model, age,
       {event_exists("maint_log", f"comp IN {COMPONENTS}")}::INT AS maint_flag,
       {event_exists("failure_log", f"failure IN {COMPONENTS}")}::INT AS fail_flag
FROM {READINGS} r LEFT JOIN machines m USING (machineid)
"""
