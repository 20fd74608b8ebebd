"""Reference SQL for the feature table jobs."""

from wearline.plans.alignment_sql import (
    ASOF_WITHIN,
    COLLAPSE_EVENTS,
    HOURS_SINCE_LAST_EVENT,
)
from wearline.plans.common_sql import (
    BY_MACHINE,
    FORWARD_WINDOW,
    READINGS,
    SENSOR_LIST,
    expand_template,
    hours,
)
from wearline.schema import LOGS, MODELS

_ROLLING_MEANS = ("pressure_mean_6", "vibration_mean_12")
_MACHINE_FEATURES = f"(SELECT machineid, age, {expand_template('''(model IS NOT DISTINCT FROM '$')::INT AS $''', MODELS)} FROM machines)"


def time_to_event_query(relation: str, flag_col: str) -> str:
    """Build a subquery for the time from each reading to the next flagged event.

    `ahead` is the event timestamp, `known` is the observed hours until it, and `label` is `known` with nulls
    imputed by a repeating countdown from the machine's mean.
    """
    return f"""(
    SELECT *, coalesce(known, m - k % (floor(m) + 1)) AS label
    FROM (SELECT *, avg(epoch_us(ahead) - epoch_us(datetime)) OVER (PARTITION BY machineid) / 3600000000 AS m,
                 count(*) FILTER (known IS NULL) OVER ({BY_MACHINE}) - 1 AS k
          FROM (SELECT *, {hours("datetime", "ahead")} AS known
                FROM (SELECT machineid, datetime, min(datetime) FILTER ({flag_col} = 1) OVER {FORWARD_WINDOW} AS ahead
                      FROM {relation}))))"""


def rul_query(relation: str, flag_col: str) -> str:
    """Build a subquery for each reading's `datetime_failure`, `rul` and `rul_imputed`.

    RUL for machines that never fail is imputed from their cohort mean.
    """
    return f"""(
    WITH own AS MATERIALIZED {time_to_event_query(relation, flag_col)},
    cohorts AS (
        FROM cohort_rules
        UNION ALL SELECT machineid, model, age::BIGINT - 3, age::BIGINT + 3 FROM machines
        WHERE machineid NOT IN (SELECT machineid FROM cohort_rules)),
    totals AS (SELECT machineid, sum(label) AS total, count(*) AS n FROM own WHERE m IS NOT NULL GROUP BY ALL),
    borrowed AS (
        SELECT c.machineid, sum(total) / sum(n) AS cohort_mean
        FROM cohorts c JOIN machines peer ON peer.model = c.model AND peer.age BETWEEN min_age AND max_age
        JOIN totals ON totals.machineid = peer.machineid
        GROUP BY ALL)
    SELECT machineid, datetime, ahead AS datetime_failure,
           coalesce(label, cohort_mean - k % (floor(cohort_mean) + 1)) AS rul,
           (known IS NULL AND rul IS NOT NULL)::INT AS rul_imputed
    FROM own LEFT JOIN borrowed USING (machineid))"""


_EVENT_COLUMNS = ", ".join(
    f"{expand_template('coalesce($, 0)::INT AS $', log.count_columns)}, coalesce({log.flag}, 0) AS {log.name}_indicator"
    for log in LOGS
)

RUL_FEATURE_TABLE = f"""
WITH merged AS MATERIALIZED (
    SELECT machineid, datetime, {SENSOR_LIST}, {_EVENT_COLUMNS}, age, {expand_template("$", MODELS)}
    FROM {READINGS} LEFT JOIN ({COLLAPSE_EVENTS}) USING (machineid, datetime) LEFT JOIN {_MACHINE_FEATURES} USING (machineid))
SELECT merged.*, e.ahead AS datetime_error, e.label AS hours_to_next_error,
       s.ahead AS datetime_maint, s.label AS hours_to_next_maint, datetime_failure, rul,
       (e.known IS NULL AND e.label IS NOT NULL)::INT AS error_imputed,
       (s.known IS NULL AND s.label IS NOT NULL)::INT AS maint_imputed, rul_imputed,
       merged.datetime::DATE AS date, strftime(merged.datetime, '%H:%M') AS time
FROM merged
JOIN {time_to_event_query("merged", "error_indicator")} e USING (machineid, datetime)
JOIN {time_to_event_query("merged", "maint_indicator")} s USING (machineid, datetime)
JOIN {rul_query("merged", "failure_indicator")} USING (machineid, datetime)
"""

FEATURE_TABLE_STAGING = f"SELECT * REPLACE (date_trunc('minute', datetime) AS datetime) FROM ({RUL_FEATURE_TABLE})"

RECENT_EVENT_FLAGS = f"""
SELECT machineid, datetime, {expand_template("($_time IS NOT NULL)::INT AS $_flag", (log.name for log in LOGS))},
       maint_time AS datetime_maint
FROM ({ASOF_WITHIN})
"""

ASOF_FEATURE_TABLE = f"""
WITH flagged AS MATERIALIZED (FROM {READINGS} JOIN ({RECENT_EVENT_FLAGS}) USING (machineid, datetime)),
derived AS (
    SELECT machineid, datetime, min(datetime) FILTER (error_flag = 1) OVER {FORWARD_WINDOW} AS next_error,
           avg(pressure) OVER ({BY_MACHINE} ROWS 5 PRECEDING) AS pressure_mean_6,
           avg(vibration) OVER ({BY_MACHINE} ROWS 11 PRECEDING) AS vibration_mean_12
    FROM flagged)
SELECT flagged.*, age, {expand_template("$", MODELS)}, rul, rul_imputed, hours_since_maint,
       {hours("datetime", "coalesce(next_error, TIMESTAMP '2099-01-01')")} AS hours_to_next_error,
       {expand_template(f"coalesce(first_value($ IGNORE NULLS) OVER {FORWARD_WINDOW}, 0) AS $", _ROLLING_MEANS)}
FROM flagged
JOIN derived USING (machineid, datetime)
JOIN {rul_query("flagged", "failure_flag")} USING (machineid, datetime)
JOIN ({HOURS_SINCE_LAST_EVENT}) USING (machineid, datetime)
LEFT JOIN {_MACHINE_FEATURES} USING (machineid)
"""
