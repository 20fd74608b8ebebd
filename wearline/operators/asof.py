"""As-of joins: match each row to the nearest earlier (or later) event in its series."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wearline.functions import times
from wearline.operators.frames import union_all
from wearline.operators.running import LastNonNull, with_running_aggregates
from wearline.operators.segments import Segments

# Tie-break order for equal timestamps in the merged timeline: a row only matches events sorted before it.
_INCLUSIVE_EVENT, _ROW, _STRICT_EVENT = range(3)


@dataclass(frozen=True, eq=False)
class Lookup:
    """The right side of an as-of join: events with the same key and time columns as the left side.

    `within` is the inclusive match tolerance, and `strict` excludes exact timestamp matches.
    `value` names an event column to include; on tied timestamps the maximum is used, with nulls ranked lowest.
    """

    events: DataFrame
    within: timedelta | None = None
    strict: bool = False
    value: str | None = None


def asof_join(
    df: DataFrame,
    segments: Segments,
    lookups: Mapping[str, Lookup],
    *,
    forward: bool = False
) -> DataFrame:
    """Add a column named after each lookup with the nearest event time at or before the row (at or after if `forward`).

    Rows and events are merged into one timeline, so any number of lookups costs one shuffle and one sort, and each row
    matches at most one event per lookup. Unmatched rows are kept, with nulls in the added columns.
    """
    events_df = union_all(
        _build_timeline_entries(name, lookup, segments)
        for name, lookup in lookups.items()
    )
    timeline_df = segments.spread(df.withColumn("_side", lit(_ROW)), events_df)
    matched_df = with_running_aggregates(
        timeline_df,
        segments,
        {name: LastNonNull(col(name)) for name in lookups},
        descending=forward,
        ties=["_side"],
        contributors=events_df,
    )
    columns = {}
    for name, lookup in lookups.items():
        columns.update(_build_match_columns(name, lookup, col(segments.order)))
    return segments.tidy(
        matched_df.where(col("_side") == _ROW).drop("_side").withColumns(columns), df
    )


def _build_timeline_entries(name: str, lookup: Lookup, segments: Segments) -> DataFrame:
    join_keys = [*segments.keys, segments.order]
    events_df = lookup.events.dropna(subset=join_keys)
    if lookup.value:
        entries_df = events_df.groupBy(*join_keys).agg(
            F.max(lookup.value).alias("value")
        )
        payload = struct(col(segments.order).alias("time"), "value")
    else:
        entries_df = events_df.select(*join_keys).distinct()
        payload = col(segments.order)
    side = _STRICT_EVENT if lookup.strict else _INCLUSIVE_EVENT
    return entries_df.select(*join_keys, payload.alias(name), lit(side).alias("_side"))


def _build_match_columns(
    name: str, lookup: Lookup, row_time: Column
) -> dict[str, Column]:
    match = col(name)
    columns = (
        {name: match.time, lookup.value: match.value} if lookup.value else {name: match}
    )
    if lookup.within is None:
        return columns
    within_tolerance = F.abs(row_time - columns[name]) <= times.interval_literal(
        lookup.within
    )
    return {column: when(within_tolerance, expr) for column, expr in columns.items()}
