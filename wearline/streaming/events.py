"""Streaming jobs that aggregate event logs or join them to readings, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, when
from pyspark.sql.streaming import StreamingQuery

from wearline.functions import times
from wearline.functions.numbers import flag
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.events import is_from_log, union_logs
from wearline.operators.frames import union_all
from wearline.operators.segments import Segments
from wearline.plans.alignment import FAULT_LOGS
from wearline.schema import KEY, KEY_COLUMNS, LOGS, MACHINE, READING_COLUMNS, TIME
from wearline.session import settings
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.sources.versioned import Days, keep_latest_versions
from wearline.storage import materialize
from wearline.streaming.job import StreamJob

_EVENT_TYPE_SCHEMA = {"log_name": "string", "category": "string"}
_FLAG_COLUMNS = [log.flag for log in LOGS]
_STORED_FLAG_COLUMNS = {name: f"held_{name}" for name in _FLAG_COLUMNS}


def _split_readings_and_events(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_event = col("log_name").isNotNull()
    return batch_df.where(~is_event), batch_df.where(is_event & col(TIME).isNotNull())


class DailyEventCounts(StreamJob[Fleet]):
    """Count errors, failures and replacements per day and category. Late rows count toward their event date.

    The state is one counter per day and category, small enough to retain indefinitely, so there is no watermark.
    Increase `state_partitions` before the first run if categories are free text.
    """

    def __init__(self, spark: SparkSession, folder: str, state_partitions: int = 4):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        columns = {**_EVENT_TYPE_SCHEMA, "date": "date", "events": "bigint"}
        self.counts = self._table(
            "counts", columns, [*_EVENT_TYPE_SCHEMA, "date"], time="date", upserts=True
        )

    def prepare(self, source: Fleet) -> DataFrame:
        events_df = union_logs(source.logs(*LOGS)).dropna()
        return events_df.groupBy(
            *_EVENT_TYPE_SCHEMA, times.truncate_to_day(TIME).alias("date")
        ).agg(count("*").alias("events"))

    def start(self, source: Fleet, **trigger: object) -> StreamingQuery:
        # The partition count is fixed when a query first starts, and each state partition writes a file per batch.
        with settings(
            self.spark, {"spark.sql.shuffle.partitions": self.state_partitions}
        ):
            return super().start(source, **trigger)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.counts.commit(batch_df, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class ReadingsAtEvents(StreamJob[Fleet]):
    """Join distinct failures and errors to readings on machine and time.

    Each pair is emitted exactly once, as soon as both sides have arrived.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._table("readings", READING_COLUMNS, KEY)
        self.events = self._table(
            "events", _EVENT_TYPE_SCHEMA | KEY_COLUMNS, [*_EVENT_TYPE_SCHEMA, *KEY]
        )
        self.pairs = self._table(
            "pairs", _EVENT_TYPE_SCHEMA | READING_COLUMNS, [*_EVENT_TYPE_SCHEMA, *KEY]
        )

    def prepare(self, source: Fleet) -> DataFrame:
        return union_all(
            [
                normalize_telemetry(source.telemetry),
                union_logs(source.logs(*FAULT_LOGS)),
            ]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        days = Days.of(batch_df)
        readings_df, events_df = _split_readings_and_events(batch_df)
        new_readings_df = self.readings.append_new(readings_df, version, days)
        new_events_df = self.events.append_new(events_df, version, days)
        new_event_pairs_df = new_events_df.join(
            self.readings.read(before=version + 1, days=days), KEY
        )
        new_reading_pairs_df = self.events.read(before=version, days=days).join(
            new_readings_df, KEY
        )
        self.pairs.commit(new_event_pairs_df.unionByName(new_reading_pairs_df), version)

    def result(self) -> DataFrame:
        return self.pairs.read()


class RecentEventFlags(StreamJob[Fleet]):
    """Maintain the recent-failure, recent-error and recent-maintenance flags for every reading.

    New readings are flagged using the events received so far, and late events update the stored readings they affect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self._table(
            "events", {"log_name": "string", **KEY_COLUMNS}, ["log_name", *KEY]
        )
        self.flags = self._table(
            "flags",
            KEY_COLUMNS | dict.fromkeys(_FLAG_COLUMNS, "int"),
            KEY,
            upserts=True,
        )

    def prepare(self, source: Fleet) -> DataFrame:
        return union_all(
            [
                source.telemetry.select(*KEY),
                union_logs(source.logs(*LOGS)).drop("category"),
            ]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        max_lookback = max(log.recent for log in LOGS)
        days = Days.of(batch_df)
        lookback_days = max_lookback.days + 1
        readings_df, events_df = _split_readings_and_events(batch_df)
        self.events.append_new(events_df, version, days)
        event_history_df = self.events.read(
            before=version + 1,
            days=days.widened(back=lookback_days, ahead=lookback_days),
        )
        affected_days = days.widened(ahead=lookback_days)
        stored_flags_df = self.flags.read(
            before=version, days=affected_days, merged=False
        )
        stored_flags_df = stored_flags_df.where(affected_days.exactly(TIME))

        # A reading affects the stored row with its machine and time; an event also affects rows up to max_lookback later.
        range_end = when(
            col("log_name").isNotNull(),
            col(TIME) + times.interval_literal(max_lookback),
        ).otherwise(col(TIME))
        time_ranges_df = batch_df.groupBy(MACHINE).agg(
            F.min(TIME).alias("since"), F.max(range_end).alias("until")
        )
        is_affected = col(TIME).between(col("since"), col("until"))
        segments = Segments.plan(readings_df, stored_flags_df, event_history_df)
        df = readings_df.select(*KEY)
        if not stored_flags_df.isEmpty():
            stored_flags_df = segments.attach(
                stored_flags_df, materialize(time_ranges_df), stored=True
            ).where(is_affected)
        df = keep_latest_versions(
            union_all([segments.assign(df), segments.assign(stored_flags_df)]), segments
        )
        df = df.withColumnsRenamed(_STORED_FLAG_COLUMNS).drop("since", "until")

        lookups = {
            log.flag: Lookup(
                event_history_df.where(is_from_log(log)), within=log.recent
            )
            for log in LOGS
        }
        flagged_df = asof_join(df, segments, lookups)
        flagged_df = flagged_df.withColumns(
            {name: flag(col(name).isNotNull()) for name in _FLAG_COLUMNS}
        )
        self.flags.commit(
            flagged_df.where(
                array(*_FLAG_COLUMNS) != array(*_STORED_FLAG_COLUMNS.values())
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.flags.read()
