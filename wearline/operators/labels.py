"""Time-to-event labels, primarily remaining useful life (RUL): the hours until a machine's next failure.

A label is observed if there is an upcoming event. Readings after a machine's last event are right-censored, so their
labels are imputed: they start at the machine's mean observed label, decrease by one per reading, and wrap around
instead of going negative. For a machine that never had the event, the mean can come from a cohort of similar machines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, lit, when

from wearline.functions import named, times
from wearline.functions.numbers import flag
from wearline.operators.running import (
    LastNonNull,
    FillValue,
    RunningSum,
    with_running_aggregates,
)
from wearline.operators.segments import Segments
from wearline.schema import ERRORS, FAILURES, MACHINE, MAINTENANCE, TIME, EventLog
from wearline.storage import materialize

SIMILAR_AGE_YEARS = 3
_REMAINING_READINGS = "_readings_left"


@dataclass(frozen=True)
class TimeToEventLabel:
    """Column names for a label that measures the time until the next reading flagged for an event log."""

    log: EventLog
    hours: str
    imputed: str

    @property
    def next_time(self) -> str:
        """Column holding the time of the machine's first flagged reading at or after the current one."""
        return f"next_{self.log.name}"

    @property
    def start(self) -> str:
        """Column holding the per-machine value that imputed labels count down from."""
        return f"{self.hours}_start"

    @property
    def unknown(self) -> str:
        """Column holding the per-machine count of censored readings (those after the last event)."""
        return f"{self.hours}_unknown"


RUL = TimeToEventLabel(FAILURES, "rul", "rul_imputed")
NEXT_ERROR = TimeToEventLabel(ERRORS, "hours_to_next_error", "error_imputed")
NEXT_MAINTENANCE = TimeToEventLabel(MAINTENANCE, "hours_to_next_maint", "maint_imputed")


def label(
    flagged: DataFrame,
    segments: Segments,
    countdowns: Sequence[TimeToEventLabel],
    machines_df: DataFrame,
    rules_df: DataFrame,
    backfilled: Sequence[str] = (),
) -> DataFrame:
    """Add each label's `next_time`, `hours` and `imputed` columns to deduplicated readings that have its log's flag.

    Only RUL is imputed from cohorts; other labels stay null for machines that never had the event. Cohort means depend
    on all machines, so the sorted readings are materialized once, aggregated, and then read again for imputation.
    """
    lookahead_df = look_ahead(flagged, segments, countdowns, backfilled, store=True)
    summary_df = summarise_labels(lookahead_df, countdowns)
    if RUL in countdowns:
        summary_df = impute_from_cohorts(materialize(summary_df), machines_df, rules_df)
    return impute_labels(lookahead_df, segments, materialize(summary_df), countdowns)


def look_ahead(
    flagged: DataFrame,
    segments: Segments,
    countdowns: Sequence[TimeToEventLabel],
    backfilled: Sequence[str] = (),
    *,
    store: bool = False,
) -> DataFrame:
    """Add each reading's next event times and its machine's remaining reading count in one backward pass.

    The same pass backfills nulls in the `backfilled` columns with the next non-null value.
    """
    aggregates = {
        spec.next_time: LastNonNull(when(col(spec.log.flag) == 1, col(TIME)))
        for spec in countdowns
    }
    fill_cols = {name: f"_substitute_{name}" for name in backfilled}
    aggregates |= {
        fill_col: FillValue(col(name)) for name, fill_col in fill_cols.items()
    }
    df = with_running_aggregates(
        flagged,
        segments,
        {**aggregates, _REMAINING_READINGS: RunningSum(lit(1))},
        descending=True,
        store=store,
    )
    filled_df = df.withColumns(
        {name: coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
    )
    return filled_df.drop(*fill_cols.values())


def summarise_labels(
    lookahead_df: DataFrame, countdowns: Sequence[TimeToEventLabel]
) -> DataFrame:
    """Return per-machine `readings` counts, with each label's observed mean (`start`) and censored count (`unknown`)."""
    aggregates = {"readings": count("*")}
    for spec in countdowns:
        # Integer microseconds sum without rounding error, so a mean of exactly one hour does not fall just below it.
        micros = times.whole_units_between(TIME, spec.next_time, times.MICROSECOND)
        aggregates[spec.start] = avg(micros) / times.MICROS_PER_HOUR
        aggregates[spec.unknown] = count_if(col(spec.next_time).isNull())
    return lookahead_df.groupBy(MACHINE).agg(*named(aggregates))


def impute_labels(
    lookahead_df: DataFrame,
    segments: Segments,
    summary_df: DataFrame,
    countdowns: Sequence[TimeToEventLabel],
) -> DataFrame:
    """Compute labels from the output of `look_ahead` and the materialized output of `summarise_labels`."""
    labels = {}
    for spec in countdowns:
        start = col(spec.start)
        next_time = col(spec.next_time)
        offset = col(spec.unknown) - col(_REMAINING_READINGS)
        labels[spec.hours] = coalesce(
            times.hours_between(TIME, next_time), start - offset % (floor(start) + 1)
        )
        labels[spec.imputed] = flag(next_time.isNull() & start.isNotNull())
    temp_cols = [name for name in summary_df.columns if name != MACHINE]
    return (
        segments.attach(lookahead_df, summary_df, stored=True)
        .withColumns(labels)
        .drop(_REMAINING_READINGS, *temp_cols)
    )


def impute_from_cohorts(
    summary_df: DataFrame, machines_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Impute the RUL start of machines that never failed as the mean label over readings of cohort machines that did.

    A cohort is the model and age range in the machine's rule, defaulting to its own model at a similar age. Machines
    are pre-aggregated by model and age to avoid a pairwise self-join.
    """
    start = col(RUL.start)
    age = col("age").cast("bigint")
    totals_df = (
        summary_df.where(start.isNotNull())
        .join(machines_df, MACHINE)
        .groupBy("model", "age")
        .agg(
            F.sum(_rul_label_sum()).alias("label_total"),
            F.sum("readings").alias("readings"),
        )
    )
    default_rules_df = machines_df.join(rules_df, MACHINE, "left_anti").select(
        MACHINE,
        "model",
        (age - SIMILAR_AGE_YEARS).alias("min_age"),
        (age + SIMILAR_AGE_YEARS).alias("max_age"),
    )
    cohort_keys = ["model", "min_age", "max_age"]
    all_rules_df = rules_df.unionByName(default_rules_df)
    cohort_means_df = (
        all_rules_df.select(*cohort_keys)
        .distinct()
        .join(totals_df, "model")
        .where(age.between(col("min_age"), col("max_age")))
        .groupBy(*cohort_keys)
        .agg((F.sum("label_total") / F.sum("readings")).alias("cohort_mean"))
    )
    fallback_df = all_rules_df.join(cohort_means_df, cohort_keys).select(
        MACHINE, "cohort_mean"
    )
    imputed_df = summary_df.join(fallback_df, MACHINE, "left").withColumn(
        RUL.start, coalesce(start, "cohort_mean")
    )
    return imputed_df.drop("cohort_mean")


def _rul_label_sum() -> Column:
    """Compute the sum of a machine's observed and imputed RUL labels in closed form from its summary row."""
    start = col(RUL.start)
    num_censored = col(RUL.unknown)
    period = floor(start) + 1
    remainder = num_censored % period
    offset_sum = (num_censored - remainder) * ((period - 1) / 2) + remainder * (
        (remainder - 1) / 2
    )
    return start * col("readings") - offset_sum
