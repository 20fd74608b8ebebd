"""SQL reference queries for the reliability jobs."""

from wearline.plans.common_sql import BY_MACHINE, EVENTS, expand_template, hours
from wearline.schema import COMPONENTS, ERROR_CODES

RUNNING_EVENT_COUNT = f"""
SELECT log_name, machineid, category,
       row_number() OVER (PARTITION BY log_name, machineid, category ORDER BY datetime) AS occurrence, datetime
FROM {EVENTS} WHERE datetime IS NOT NULL AND category IS NOT NULL
"""

EVENT_GAPS = f"""
SELECT * EXCLUDE (previous), {hours("previous", "datetime")} AS gap_hours,
       (datetime::DATE - previous::DATE)::INT AS gap_calendar_days,
       coalesce((epoch_us(datetime) - epoch_us(previous)) // 86400000000, 0)::INT AS gap_whole_days
FROM (SELECT *, lag(datetime) OVER (PARTITION BY log_name, machineid, category ORDER BY occurrence) AS previous
      FROM ({RUNNING_EVENT_COUNT}) WHERE log_name <> 'error')
"""

SERVICE_INTERVALS = f"""
SELECT *, {hours("lag(datetime) OVER (PARTITION BY machineid ORDER BY service_no)", "datetime")} AS interval_hours
FROM (SELECT machineid, row_number() OVER ({BY_MACHINE}) AS service_no, datetime
      FROM maint_log WHERE datetime IS NOT NULL)
"""

_AGES = f"""(
SELECT machineid, category AS comp, occurrence, datetime, gap_whole_days AS age_days
FROM ({EVENT_GAPS}) WHERE log_name = 'maint')
"""

COMPONENT_LIFE = f"""
WITH ages AS {_AGES}
SELECT model, comp, replacements, mean_days, fleet_replacements, fleet_mean_days
FROM (SELECT model, comp, count(*) AS replacements, avg(age_days) AS mean_days
      FROM ages JOIN machines USING (machineid) WHERE model IS NOT NULL GROUP BY ALL)
JOIN (SELECT comp, count(*) AS fleet_replacements, avg(age_days) AS fleet_mean_days FROM ages GROUP BY ALL) USING (comp)
"""

COMPONENT_AGE_TREND = f"""
SELECT comp, datetime, count(*) AS n, avg(smoothed) AS mean_days,
       1.96 * stddev_samp(smoothed) / sqrt(count(*)) AS margin_days
FROM (SELECT *, avg(age_days) OVER (PARTITION BY machineid, comp ORDER BY occurrence ROWS 29 PRECEDING) AS smoothed
      FROM {_AGES})
GROUP BY ALL
"""

MAINTENANCE_FAILURE_PAIRS = f"""
SELECT s.machineid, s.datetime AS maint_time, comp, f.datetime AS failure_time, failure,
       {hours("s.datetime", "f.datetime")} AS gap_hours
FROM maint_log s JOIN failure_log f ON f.machineid = s.machineid AND s.datetime < f.datetime
"""

LAST_MAINTENANCE_BEFORE_FAILURE = f"""
SELECT machineid, datetime, failure, last_maint, {hours("last_maint", "datetime")} AS hours_since_maint,
       last_replacement, {hours("last_replacement", "datetime")} AS hours_since_replacement
FROM failure_log f, LATERAL (
    SELECT max(s.datetime) AS last_maint, max(s.datetime) FILTER (s.comp = f.failure) AS last_replacement
    FROM maint_log s WHERE s.machineid = f.machineid AND s.datetime < f.datetime)
WHERE datetime IS NOT NULL
"""

MACHINES_WITHOUT_FAILURES = (
    "SELECT machineid FROM telemetry EXCEPT SELECT machineid FROM failure_log"
)

FAILURES_BY_MODEL = f"""
SELECT model, {expand_template("count(*) FILTER (failure = '$') AS $", COMPONENTS)},
       count(*) FILTER (failure NOT IN {COMPONENTS}) AS other_comp
FROM failure_log JOIN machines USING (machineid)
WHERE failure IS NOT NULL AND model IS NOT NULL
GROUP BY model
"""

ERRORS_BEFORE_FAILURE = f"""
WITH e AS (SELECT row_number() OVER () AS id, * FROM error_log WHERE datetime IS NOT NULL),
f AS (SELECT row_number() OVER () AS id, * FROM failure_log WHERE datetime IS NOT NULL),
linked AS (
    SELECT errorid, failure, count(DISTINCT f.id) AS preceded, count(DISTINCT e.id) AS followed
    FROM e JOIN f ON e.machineid = f.machineid AND f.datetime BETWEEN e.datetime AND e.datetime + INTERVAL 24 HOUR
    GROUP BY ALL),
counted AS (
    SELECT errorid, failure,
           (SELECT count(*) FROM f WHERE f.failure = components.failure) AS failure_count,
           coalesce(preceded, 0) AS failures_preceded,
           (SELECT count(*) FROM e WHERE e.errorid = codes.errorid) AS error_count,
           coalesce(followed, 0) AS errors_followed
    FROM unnest({list(ERROR_CODES)}) codes(errorid) JOIN unnest({list(COMPONENTS)}) components(failure) ON true
    LEFT JOIN linked USING (errorid, failure))
SELECT *, failures_preceded / nullif(failure_count, 0) AS preceded_share,
       errors_followed / nullif(error_count, 0) AS followed_share
FROM counted
"""

MACHINE_RELIABILITY = f"""
WITH logs AS (SELECT DISTINCT * FROM {EVENTS} WHERE datetime IS NOT NULL),
marked AS (
    SELECT *, EXISTS (FROM failure_log f WHERE f.machineid = l.machineid AND f.datetime = l.datetime
                      AND f.failure = l.category) AS failed
    FROM logs l),
gaps AS (
    SELECT machineid, {hours(f"lag(datetime) OVER ({BY_MACHINE})", "datetime")} AS gap
    FROM (SELECT DISTINCT machineid, datetime FROM logs WHERE log_name = 'failure'))
SELECT m.machineid, model, age,
       (SELECT count(DISTINCT t.datetime) FROM telemetry t WHERE t.machineid = m.machineid) AS readings,
       count(*) FILTER (log_name = 'error') AS error_count,
       count(*) FILTER (log_name = 'failure') AS failure_count,
       count(*) FILTER (log_name = 'maint' AND failed) AS reactive_replacements,
       count(*) FILTER (log_name = 'maint' AND NOT failed) AS planned_replacements,
       max(datetime) FILTER (log_name = 'failure') AS last_failure,
       (SELECT avg(gap) FROM gaps g WHERE g.machineid = m.machineid) AS mean_hours_between_failures
FROM machines m LEFT JOIN marked j ON j.machineid = m.machineid
GROUP BY m.machineid, model, age
"""
