"""SQL reference queries for the sensor time-series jobs."""

from wearline.plans.common_sql import (
    BY_MACHINE,
    FORWARD_WINDOW,
    INTERACTION_LIST,
    READINGS,
    expand_template,
    hours,
)

_TREND_SENSORS = ("pressure", "vibration")

HOURLY_TELEMETRY = f"""
WITH measured AS (
    SELECT machineid, date_trunc('hour', datetime) AS datetime, {expand_template("avg($) AS $")}, count(*) AS readings
    FROM {READINGS} GROUP BY 1, 2)
SELECT machineid, datetime, {expand_template("$")}, coalesce(readings, 0) AS readings
FROM (SELECT machineid, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
      FROM measured GROUP BY machineid)
LEFT JOIN measured USING (machineid, datetime)
"""

GAP_TO_NEXT_ROW = f"""
SELECT *, {hours("next_time", "datetime")} AS gap_hours
FROM (SELECT machineid, datetime, lead(datetime) OVER ({BY_MACHINE}) AS next_time FROM {READINGS})
"""

BACKFILL_SENSORS = f"""
SELECT machineid, datetime, {expand_template("next_$ AS $")},
       {expand_template("(f.$ IS NULL AND next_$ IS NOT NULL)::INT", separator=" + ")} AS filled
FROM (SELECT *, {expand_template(f"first_value($ IGNORE NULLS) OVER {FORWARD_WINDOW} AS next_$")} FROM {READINGS}) f
"""

SENSOR_INTERACTIONS = f"SELECT machineid, datetime, {INTERACTION_LIST} FROM {READINGS}"

ROLLING_TIME_STATS = f"""
SELECT machineid, datetime, {expand_template("avg($) OVER recent AS $_mean, coalesce(stddev_samp($) OVER recent, 0) AS $_std")}
FROM {READINGS}
WINDOW recent AS (PARTITION BY machineid ORDER BY epoch_us(datetime) RANGE 7199999999 PRECEDING)
"""

FLEET_AVERAGE = f"""
SELECT datetime, count(*) AS machine_count, {expand_template("avg($_mean) AS $_mean, avg($_std) AS $_std")}
FROM ({ROLLING_TIME_STATS}) GROUP BY datetime
"""

FLEET_ROLLING_MEAN = f"""
SELECT *, {expand_template("CASE WHEN count($) OVER recent = 72 THEN avg($) OVER recent END AS $_smooth", _TREND_SENSORS)}
FROM (SELECT hour_start, {expand_template("avg($) AS $", _TREND_SENSORS)}
      FROM (SELECT date_trunc('hour', datetime) AS hour_start, machineid, {expand_template("avg($) AS $", _TREND_SENSORS)}
            FROM {READINGS} GROUP BY ALL)
      GROUP BY ALL)
WINDOW recent AS (ORDER BY hour_start ROWS 71 PRECEDING)
"""
