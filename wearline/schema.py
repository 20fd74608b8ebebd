"""Column names, category values and schemas of the fleet tables."""

from dataclasses import dataclass
from datetime import timedelta

MACHINE = "machineid"
TIME = "datetime"
KEY = [MACHINE, TIME]

# Sensor columns, and the known values for components, error codes and machine models.
SENSORS = ("volt", "rotate", "pressure", "vibration")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
ERROR_CODES = ("error1", "error2", "error3", "error4", "error5")
MODELS = ("model1", "model2", "model3", "model4")


@dataclass(frozen=True)
class EventLog:
    """Metadata for an event log, including its category column and the lookback window for recent events."""

    name: str
    category: str
    known_categories: tuple[str, ...]
    count_prefix: str
    recent: timedelta

    @property
    def table(self) -> str:
        return f"{self.name}_log"

    @property
    def flag(self) -> str:
        return f"{self.name}_flag"

    @property
    def count_columns(self) -> dict[str, str]:
        """Mapping from count column name to the known category it counts."""
        return {
            self.count_prefix + category: category for category in self.known_categories
        }


FAILURES = EventLog("failure", "failure", COMPONENTS, "fail_", timedelta(hours=12))
ERRORS = EventLog("error", "errorid", ERROR_CODES, "", timedelta(hours=12))
MAINTENANCE = EventLog("maint", "comp", COMPONENTS, "maint_", timedelta(days=14))
LOGS = (FAILURES, ERRORS, MAINTENANCE)

_KEY_TYPES = {TIME: "timestamp_ntz", MACHINE: "bigint"}
_NETWORK_ARRAYS = (
    *("input_mean", "input_scale"),
    *("lstm_kernel", "lstm_recurrent", "lstm_bias"),
    *("dense_kernel", "dense_bias"),
    *("output_kernel", "output_bias"),
)

TABLES = {
    "telemetry": {**_KEY_TYPES, **dict.fromkeys(SENSORS, "double")},
    **{log.table: {**_KEY_TYPES, log.category: "string"} for log in LOGS},
    "machines": {MACHINE: "bigint", "model": "string", "age": "int"},
    "cohort_rules": {
        MACHINE: "bigint",
        "model": "string",
        "min_age": "int",
        "max_age": "int",
    },
    "networks": {
        "network": "string",
        "steps": "int",
        **dict.fromkeys(_NETWORK_ARRAYS, "array<double>"),
    },
}

KEY_COLUMNS = {name: _KEY_TYPES[name] for name in KEY}
READING_COLUMNS = KEY_COLUMNS | TABLES["telemetry"]

# File name keywords that map an input file to its target table, in priority order.
FILE_KEYWORD_TO_TABLE = {
    "errors": "error_log",
    "failures": "failure_log",
    "machines": "machines",
    "maint": "maint_log",
    "telemetry": "telemetry",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
