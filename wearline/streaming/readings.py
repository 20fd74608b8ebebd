"""Streaming jobs for sensor readings: deduplication, hourly statistics, alerts and live RUL predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    expm1,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from wearline.functions import moments, named, times
from wearline.models.stored import StoredNetwork
from wearline.operators.frames import union_all
from wearline.operators.rolling import mean_and_stddev
from wearline.operators.scaling import Scaler
from wearline.operators.segments import Segments
from wearline.operators.windows import FEATURES, map_stored_windows
from wearline.plans.anomalies import Z_COLUMNS, exceeds_zscore_limit
from wearline.plans.datasets import WHOLE_HISTORY
from wearline.schema import (
    KEY,
    KEY_COLUMNS,
    MACHINE,
    MAINTENANCE,
    READING_COLUMNS,
    SENSORS,
    TIME,
)
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.sources.versioned import Days
from wearline.storage import exists
from wearline.streaming.job import StreamJob

_WINDOW_END = "window_end"
# Rewrite month partitions only when a batch exceeds this fraction of their readings, which bounds write amplification.
_REWRITE_FRACTION = 0.2


class CleanReadings(StreamJob[Fleet]):
    """Write each reading to a table exactly once, regardless of duplicate or late delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._table("readings", READING_COLUMNS, KEY)

    def prepare(self, source: Fleet) -> DataFrame:
        return normalize_telemetry(source.telemetry)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.readings.append_new(batch_df, version)

    def result(self) -> DataFrame:
        return self.readings.read()


class RollingStats(StreamJob[Fleet]):
    """Compute per-machine sensor means and sample standard deviations over sliding windows.

    Windows span `hours` hours (two by default) and end on every whole hour, inclusive. A reading is much smaller than
    its window aggregates, so the job stores the readings and recomputes the windows affected by each batch. A small
    batch upserts only those windows. A batch that is large relative to its month partitions rewrites the partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 2):
        super().__init__(spark, folder)
        if exists(spark, f"{folder}/seen"):
            raise ValueError(
                f"{folder} holds windows without their readings and cannot be resumed; use a new folder"
            )
        self.hours = hours
        self.readings = self._table("readings", READING_COLUMNS, KEY)
        schema = {MACHINE: "bigint", _WINDOW_END: "timestamp_ntz", "readings": "bigint"}
        schema |= {
            f"{sensor}_{stat}": "double"
            for sensor in SENSORS
            for stat in ("mean", "std")
        }
        self.windows = self._table(
            "windows",
            schema,
            [MACHINE, _WINDOW_END],
            time=_WINDOW_END,
            upserts=True,
            rebalance=False,
        )

    def prepare(self, source: Fleet) -> DataFrame:
        return normalize_telemetry(source.telemetry).dropna(subset=KEY)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.readings.commit(batch_df, version)
        days = Days.of(self._in_windows(batch_df), _WINDOW_END)
        lookback_days = self.hours // 24 + 1
        stored_df = self.readings.read(
            before=version, days=days.whole_months().widened(back=lookback_days)
        )
        if batch_df.count() > _REWRITE_FRACTION * stored_df.count():
            self.windows.rewrite(
                self._figures(stored_df, batch_df), days.months(), version
            )
        else:
            stored_df = self.readings.read(
                before=version, days=days.widened(back=lookback_days)
            )
            self.windows.commit(
                self._figures(stored_df, batch_df).where("changed"), version
            )

    def _in_windows(self, readings_df: DataFrame) -> DataFrame:
        window_ends = [
            times.hour_ceiling(TIME) + times.interval_literal(offset * times.HOUR)
            for offset in range(self.hours)
        ]
        return readings_df.withColumn(_WINDOW_END, explode(array(*window_ends)))

    def _figures(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Aggregate readings by window. Windows with a new reading are always flagged `changed`; others may be too."""
        readings_df = union_all([stored_df, batch_df.withColumn("changed", lit(True))])
        segments = Segments.plan(readings_df)
        exploded_df = self._in_windows(segments.distinct(readings_df))
        aggregations = {"readings": count("*"), "changed": count("changed") > 0}
        aggregations |= {sensor: moments.of(sensor) for sensor in SENSORS}
        # Only machines split into segments can have windows that span partitions and need an extra shuffle.
        is_split = col(MACHINE).isin(segments.long_keys.get(MACHINE, []))
        groups = exploded_df.where(~is_split).groupBy(
            *segments.partition, _WINDOW_END
        ), exploded_df.where(is_split).groupBy(MACHINE, _WINDOW_END)
        windows_df = union_all(group.agg(*named(aggregations)) for group in groups)
        stat_columns = [
            column for sensor in SENSORS for column in mean_and_stddev(sensor)
        ]
        return windows_df.select(
            MACHINE, _WINDOW_END, "readings", "changed", *stat_columns
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class ZscoreAlerts(StreamJob[Fleet]):
    """Emit one alert per reading with a sensor z-score beyond the limit, excluding readings at maintenance events.

    The fleet-wide baseline is fitted once on the readings in `history` before `baseline_end` and saved as
    `baseline.json`. `history` also supplies the maintenance log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: Fleet,
        baseline_end: str = WHOLE_HISTORY.validation,
        limit: float = 3,
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.maintenance = history.log(MAINTENANCE).select(*KEY)
        self.alerts = self._table(
            "alerts", KEY_COLUMNS | dict.fromkeys(Z_COLUMNS, "double"), KEY
        )
        baseline_path = f"{folder}/baseline.json"
        if not exists(spark, baseline_path):
            Scaler.standard(
                history.readings.where(
                    col(TIME) < times.timestamp_literal(baseline_end)
                ),
                SENSORS,
            ).save(spark, baseline_path)
        self.baseline = Scaler.load(spark, baseline_path)

    def prepare(self, source: Fleet) -> DataFrame:
        zscores = {
            name: self.baseline.scaled(sensor)
            for name, sensor in zip(Z_COLUMNS, SENSORS, strict=True)
        }
        return (
            normalize_telemetry(source.telemetry)
            .select(*KEY, *named(zscores))
            .where(exceeds_zscore_limit(self.limit))
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        days = Days.of(batch_df)
        maintenance_df = self.maintenance.where(days.cover(TIME)).distinct()
        self.alerts.append_new(
            batch_df.dropDuplicates(KEY).join(maintenance_df, KEY, "left_anti"),
            version,
            days,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LatestRul(StreamJob[Fleet]):
    """Predict each machine's current RUL from its latest complete readings, using the network stored in `history`.

    State is limited to one window of readings per machine. Late readings are merged into it in event-time order.
    """

    def __init__(self, spark: SparkSession, folder: str, history: Fleet):
        super().__init__(spark, folder)
        self.network = StoredNetwork.load(history.table("networks"), "rul", outputs=1)
        recent_type = f"array<struct<{TIME}: timestamp_ntz, sensors: array<double>>>"
        schema = {MACHINE: "bigint", "recent": recent_type, "predicted_log": "double"}
        self.machines = self._bucketed("machines", schema, [MACHINE], upserts=True)

    def prepare(self, source: Fleet) -> DataFrame:
        return source.telemetry.dropna()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_machines_df = batch_df.select(MACHINE).distinct()
        stored_df = self.machines.read(before=version, near=batch_df).join(
            batch_machines_df, MACHINE, "left_semi"
        )
        incoming_df = batch_df.select(*KEY, array(*SENSORS).alias("sensors"))
        # Spark also applies the rank limit before the shuffle, so a skewed machine's readings never all reach one task.
        recency_rank = row_number().over(
            Window.partitionBy(MACHINE).orderBy(desc(TIME))
        )
        windows_df = (
            incoming_df.unionByName(stored_df.select(MACHINE, inline("recent")))
            .distinct()
            .withColumn("age", recency_rank)
            .where(col("age") <= self.network.steps)
            .groupBy(MACHINE)
            .agg(sort_array(collect_list(struct(TIME, "sensors"))).alias("recent"))
        )
        is_full = size("recent") == self.network.steps
        features_df = windows_df.where(is_full).withColumn(
            FEATURES, col("recent.sensors")
        )
        scored_df = map_stored_windows(
            features_df,
            self.network.predict,
            ["predicted_log"],
            keep=[MACHINE, "recent"],
        )
        self.machines.commit(
            scored_df.unionByName(windows_df.where(~is_full), allowMissingColumns=True),
            version,
        )

    def result(self) -> DataFrame:
        return (
            self.machines.read()
            .where(col("predicted_log").isNotNull())
            .select(
                MACHINE,
                array_min(f"recent.{TIME}").alias("window_start"),
                array_max(f"recent.{TIME}").alias("window_end"),
                expm1("predicted_log").alias("predicted_rul"),
            )
        )
