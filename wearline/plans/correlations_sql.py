"""Reference SQL for the correlation jobs."""

from collections.abc import Iterable
from itertools import combinations, product

from wearline.plans.common_sql import (
    INTERACTION_LIST,
    INTERACTIONS,
    READINGS,
    event_exists,
)
from wearline.schema import LOGS, SENSORS


def _pearson(
    source_sql: str,
    pairs: Iterable[tuple[str, str]],
    label_template: str,
    group_by: str = "",
) -> str:
    return f"WITH source AS MATERIALIZED ({source_sql}) " + " UNION ALL ".join(f"""
        SELECT {label_template.format(a=a, b=b)}, count(x) AS n,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
        FROM (SELECT machineid, if({b} IS NULL, NULL, {a}) AS x, if({a} IS NULL, NULL, {b}) AS y FROM source)
        {group_by}""" for a, b in pairs)


_FLAGS = ", ".join(f"{event_exists(log.table)}::INT AS {log.flag}" for log in LOGS)

CORRELATION_MATRIX = _pearson(
    f"SELECT r.*, age, {_FLAGS} FROM {READINGS} r LEFT JOIN machines USING (machineid)",
    product([*SENSORS, "age", *(log.flag for log in LOGS)], repeat=2),
    "'{a}' AS variable_a, '{b}' AS variable_b",
)

MACHINE_SENSOR_CORRELATIONS = _pearson(
    f"FROM {READINGS}",
    combinations(SENSORS, 2),
    "machineid, '{a}' AS sensor_a, '{b}' AS sensor_b",
    "GROUP BY machineid",
)

_WITH_FAILURE = _pearson(
    f"SELECT *, {INTERACTION_LIST}, {event_exists('failure_log', 'failure IS NOT NULL')}::INT AS failed FROM {READINGS} r",
    product([*SENSORS, *INTERACTIONS], ["failed"]),
    "'{a}' AS feature",
)

TARGET_CORRELATION = f"""
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature)::INT AS place FROM ({_WITH_FAILURE})
"""
