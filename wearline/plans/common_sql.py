"""Shared fragments for the reference SQL queries, using the DuckDB dialect and unqualified table names."""

from collections.abc import Iterable
from itertools import combinations

from wearline.schema import LOGS, SENSORS


def expand_template(
    template: str, names: Iterable[str] = SENSORS, separator: str = ", "
) -> str:
    """Substitute each name for `$` in the template and join the results with `separator`."""
    return separator.join(template.replace("$", name) for name in names)


def hours(start: str, end: str) -> str:
    """Build a SQL expression for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000.0::DOUBLE)"


def event_exists(table: str, condition: str = "true") -> str:
    """Build an EXISTS predicate matching an event `e` in `table` to the reading `r` on machine and timestamp."""
    return f"EXISTS (FROM {table} e WHERE e.machineid = r.machineid AND e.datetime = r.datetime AND {condition})"


SENSOR_LIST = expand_template("$")
INTERACTIONS = {
    f"{a}_{b}_interaction": f"{a} * {b}" for a, b in combinations(SENSORS, 2)
}
INTERACTION_LIST = ", ".join(
    f"{product} AS {name}" for name, product in INTERACTIONS.items()
)

# Avoid `isnan`: Parquet statistics exclude NaN, and DuckDB constant-folds it to false when they show a finite range.
CLEANED_TELEMETRY = f"(SELECT machineid, datetime, {expand_template('CASE WHEN isfinite($) THEN $ END AS $')} FROM telemetry)"
READINGS = f"(SELECT DISTINCT * FROM {CLEANED_TELEMETRY})"
EVENTS = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{log.name}' AS log_name, machineid, {log.category} AS category, datetime FROM {log.table}"
        for log in LOGS
    )
)
BY_MACHINE = "PARTITION BY machineid ORDER BY datetime"
FORWARD_WINDOW = f"({BY_MACHINE} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"


def unpivot_sensors(relation: str) -> str:
    """Build a subquery that unpivots the sensor columns into `sensor` (name) and `x` (value), dropping nulls."""
    sensor_template = (
        f"SELECT *, '$' AS sensor, $ AS x FROM {relation} WHERE $ IS NOT NULL"
    )
    return f"({expand_template(sensor_template, separator=' UNION ALL ')})"
