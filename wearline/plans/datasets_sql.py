"""Reference SQL for the dataset jobs."""

from collections.abc import Sequence

from wearline.plans.alignment_sql import HOURS_SINCE_LAST_EVENT
from wearline.plans.common_sql import (
    READINGS,
    SENSOR_LIST,
    expand_template,
    hours,
    event_exists,
)
from wearline.plans.features_sql import RUL_FEATURE_TABLE
from wearline.schema import MODELS, SENSORS

_RELATIVE_SPLIT = """
CASE WHEN datetime <= max(datetime) OVER () - INTERVAL 6 MONTH THEN 'train'
     WHEN datetime <= max(datetime) OVER () - INTERVAL 2 MONTH THEN 'validation' ELSE 'test' END AS split"""
_OVER_TRAIN_SPLIT = "FILTER (split = 'train') OVER ()"
_MINMAX_SCALE_TEMPLATE = f"($ - min($) {_OVER_TRAIN_SPLIT}) / coalesce(nullif(max($) {_OVER_TRAIN_SPLIT} - min($) {_OVER_TRAIN_SPLIT}, 0), 1) AS $"
_STANDARD_SCALE_TEMPLATE = f"($ - avg($) {_OVER_TRAIN_SPLIT}) / if(min($) {_OVER_TRAIN_SPLIT} = max($) {_OVER_TRAIN_SPLIT}, 1, stddev_pop($) {_OVER_TRAIN_SPLIT}) AS $"


def windows(
    source_sql: str,
    columns: Sequence[str],
    steps: int,
    partition_by: str = "machineid, split",
    usable: str = "true",
) -> str:
    """Build a subquery that collects each row's preceding `steps` rows into `features`.

    Keeps only full windows in which every row has non-null `columns` and satisfies `usable`.
    """
    not_null_condition = expand_template("$ IS NOT NULL", columns, " AND ")
    return f"""(
    SELECT *, list([{expand_template("$::DOUBLE", columns)}]) OVER earlier AS features
    FROM ({source_sql})
    WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY datetime ROWS BETWEEN {steps} PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) FILTER ({not_null_condition} AND {usable}) OVER earlier = {steps})"""


def _rul_windows(
    features_sql: str, duration_cols: Sequence[str], also: str = ""
) -> str:
    scaled_cols = [*duration_cols, "rotate", "pressure", "vibration", "volt"]
    columns = [
        "machineid",
        "age",
        *MODELS,
        *scaled_cols,
        "failure_indicator",
        "maint_indicator",
        "error_indicator",
    ]
    scaled_sql = f"SELECT * REPLACE ({expand_template(_MINMAX_SCALE_TEMPLATE, scaled_cols)}) FROM (SELECT *, {_RELATIVE_SPLIT} FROM ({features_sql}))"
    return f"""
    SELECT machineid, datetime, split, features, ln(1 + rul) AS target {also}
    FROM {windows(scaled_sql, columns, 24)} WHERE rul IS NOT NULL"""


SPLIT_BY_POSITION = f"""
SELECT machineid, datetime, row_no,
       CASE WHEN row_no < n * 5826 // 8761 THEN 'train' WHEN row_no < n * 7290 // 8761 THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY datetime, machineid) - 1 AS row_no, count(*) OVER () AS n FROM {READINGS})
WHERE row_no < n * 8754 // 8761
"""

STANDARD_SCALE = f"""
SELECT machineid, datetime, split, {expand_template(_STANDARD_SCALE_TEMPLATE)}
FROM (SELECT *, CASE WHEN datetime < '2015-09-01' THEN 'train' WHEN datetime < '2015-11-01' THEN 'validation'
                     ELSE 'test' END AS split
      FROM {READINGS} WHERE datetime >= '2014-06-01' AND datetime < '2016-01-01')
"""

MINMAX_SCALE = f"SELECT machineid, datetime, split, {expand_template(_MINMAX_SCALE_TEMPLATE)} FROM (SELECT *, {_RELATIVE_SPLIT} FROM {READINGS})"

_FLAGGED = f"""
SELECT *, {event_exists("maint_log")} AS serviced, {event_exists("failure_log")}::INT AS target FROM ({STANDARD_SCALE}) r
"""

SEQUENCES_WITHOUT_MAINTENANCE = f"""
SELECT machineid, datetime, split, features, target FROM {windows(_FLAGGED, SENSORS, 24, usable="NOT serviced")}
"""

FORECAST_SEQUENCES = f"""
SELECT machineid, datetime, split, features, [{SENSOR_LIST}] AS target
FROM {windows(f"FROM {READINGS} JOIN ({SPLIT_BY_POSITION}) USING (machineid, datetime)", SENSORS, 4)}
WHERE {expand_template("$ IS NOT NULL", separator=" AND ")}
"""

RUL_TRAINING_SET = _rul_windows(
    RUL_FEATURE_TABLE, ["hours_to_next_maint", "hours_to_next_error"]
)

PAST_ONLY_TRAINING_SET = _rul_windows(
    f"""SELECT f.*, {hours("last_maint", "datetime")} AS since_maint, {hours("last_error", "datetime")} AS since_error
        FROM ({RUL_FEATURE_TABLE}) f JOIN ({HOURS_SINCE_LAST_EVENT}) USING (machineid, datetime)""",
    ["since_maint", "since_error"],
    also=", rul_imputed",
)
