"""A versioned Parquet table with exactly-once batch appends and upserts.

Each batch is written to a new folder, `version=<n>/attempt=<id>`, and is committed once Spark writes its `_SUCCESS`
marker. Commits are idempotent, incomplete attempts are never read, and nothing is renamed or deleted, so the table is
safe on object stores and can be read as of any version. Concurrent writers are not supported.

Rows are partitioned by month or by hash. A snapshot rewrites the partitions changed since the previous snapshot and
records the paths of the rest, so a read scans only the requested partitions and the few versions committed since.
"""

import re
import uuid
from calendar import monthrange
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lead, lit, max_by, pmod, xxhash64

from wearline.functions import named, times
from wearline.operators.frames import create_small_dataframe
from wearline.operators.segments import Segments
from wearline.schema import TIME, to_ddl
from wearline.storage import glob, read_json, write_json

_SUCCESS_MARKER_PATTERN = re.compile(
    r".*/(version=(\d+)/attempt=(changes|snapshot)-\w+)/_SUCCESS"
)
_PARTS_FILE = "_parts.json"
_VERSIONS_PER_LISTING = 16
_MAX_RANGES = 16


@dataclass(frozen=True)
class Days:
    """The calendar dates in a batch. Limiting reads to them keeps the batch's cost independent of table size."""

    dates: frozenset[date]

    @classmethod
    def of(cls, df: DataFrame, time_col: str = TIME) -> "Days":
        return cls(
            frozenset(
                day
                for (day,) in df.select(times.truncate_to_day(time_col))
                .dropna()
                .distinct()
                .collect()
            )
        )

    def widened(self, back: int = 0, ahead: int = 0) -> "Days":
        """Return the dates expanded to include `back` days before and `ahead` days after each one."""
        ordinals = {
            day.toordinal() + offset
            for day in self.dates
            for offset in range(-back, ahead + 1)
        }
        return Days(
            frozenset(
                date.fromordinal(ordinal)
                for ordinal in ordinals
                if 1 <= ordinal <= date.max.toordinal()
            )
        )

    def whole_months(self) -> "Days":
        """Return the dates expanded to full calendar months."""
        month_starts = {day.replace(day=1) for day in self.dates}
        month_lengths = {
            start: monthrange(start.year, start.month)[1] for start in month_starts
        }
        return Days(
            frozenset(
                start.replace(day=1 + i)
                for start in month_starts
                for i in range(month_lengths[start])
            )
        )

    def months(self) -> list[str]:
        return sorted({day.isoformat()[:7] for day in self.dates})

    def exactly(self, time_col: str) -> Column:
        """Return a predicate matching only timestamps on these dates."""
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(self.dates))
        return (
            expr(f"CAST({time_col} AS DATE) IN ({date_literals})")
            if date_literals
            else lit(False)
        )

    def cover(self, time_col: str) -> Column:
        """Return a filter covering these dates in a few ranges for Parquet predicate pushdown. It may match others."""
        days = sorted(self.dates)
        if not days:
            return lit(False)
        gap_indices = [
            i for i in range(1, len(days)) if (days[i] - days[i - 1]).days > 1
        ]
        split_indices = sorted(
            nlargest(_MAX_RANGES - 1, gap_indices, key=lambda i: days[i] - days[i - 1])
        )
        range_predicates = (
            f"{time_col} >= TIMESTAMP_NTZ '{days[start]}' AND {time_col} < TIMESTAMP_NTZ '{days[stop - 1]}' + INTERVAL 1 DAY"
            for start, stop in pairwise([0, *split_indices, len(days)])
        )
        return expr(" OR ".join(range_predicates))


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A versioned table with the schema `columns` (name to type), whose rows are identified by `keys`.

    With `upserts`, a later version of a key replaces the earlier one; otherwise the table is append-only. If `time`
    names a column, the table is partitioned by its month and files are sorted by it; otherwise it is hash-partitioned
    on the first key into `buckets`. Without `rebalance`, commits skip the shuffle and each task writes one file per
    table partition.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    time: str | None = TIME
    upserts: bool = False
    buckets: int = 1
    rebalance: bool = True

    def versions(self) -> list[int]:
        """Return all committed versions, oldest first."""
        return sorted(
            version for version, kind in self._attempts(["*"]) if kind == "changes"
        )

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as `version` unless it is already committed, and return that version's rows."""
        if (version, "changes") not in self._attempts([version]):
            self._write(df, _generate_attempt_path(version, "changes"), self.rebalance)
        return self.changes(version)

    def rewrite(self, df: DataFrame, partitions: Collection[str], version: int) -> None:
        """Commit a version as a snapshot that overwrites `partitions` with `df`. Each must have at least one row.

        This is cheaper for upserts that change much of a partition, since later reads have nothing to merge.
        """
        if (version, "snapshot") not in self._attempts([version]):
            self.compact(version - 1)
            snapshot, _ = self._history(version)
            self._snapshot(
                df.where(self._part().isin(partitions)),
                partitions,
                snapshot,
                version,
                self.rebalance,
            )
        self.commit(self._load([]), version)

    def append_new(
        self, df: DataFrame, version: int, days: Days | None = None
    ) -> DataFrame:
        """Deduplicate `df` and commit the rows whose key is in no earlier version. `days` are its dates, if known."""
        existing_df = self.read(
            before=version, days=days or Days.of(df, self.time)
        ).alias("seen")
        join_conditions = [
            col(f"offered.{key}").eqNullSafe(col(f"seen.{key}")) for key in self.keys
        ]
        incoming_df = df.dropDuplicates(list(self.keys)).alias("offered")
        return self.commit(
            incoming_df.join(existing_df, join_conditions, "left_anti"), version
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a version."""
        path = self._attempts([version]).get((version, "changes"))
        return self._load([path] if path else []).select(*self.columns)

    def read(
        self,
        before: int | None = None,
        days: Days | None = None,
        near: DataFrame | None = None,
        merged: bool = True,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `days` and `near` are pruning hints: rows on other dates, or whose first key is not in `near`, may be skipped.
        If `merged` is false, the result includes `version` and superseded rows, which `keep_latest_versions` can drop.
        """
        snapshot, change_paths = self._history(before)
        read_fn = self._merge if merged else self._stack
        if days is not None:
            return read_fn(snapshot, change_paths, days.months(), days.cover(self.time))
        return read_fn(
            snapshot,
            change_paths,
            (
                self._parts_of(near)
                if near is not None and (snapshot or change_paths)
                else None
            ),
        )

    def compact(self, version: int | None = None) -> None:
        """Snapshot the table as of a committed version, by default the latest. This operation is idempotent."""
        version = max(self.versions(), default=-1) if version is None else version
        snapshot, change_paths = self._history(version + 1)
        if change_paths:
            changed_partitions = self._parts_of(self._load(change_paths))
            self._snapshot(
                self._merge(snapshot, change_paths, changed_partitions),
                changed_partitions,
                snapshot,
                version,
                rebalance=True,
            )

    def _snapshot(
        self,
        df: DataFrame,
        partitions: Collection[str],
        base_snapshot: dict[str, str],
        version: int,
        rebalance: bool,
    ) -> None:
        attempt_path = _generate_attempt_path(version, "snapshot")
        manifest = base_snapshot | {
            partition: f"{attempt_path}/part={partition}" for partition in partitions
        }
        write_json(self.spark, f"{self.folder}/{attempt_path}/{_PARTS_FILE}", manifest)
        self._write(df, attempt_path, rebalance)

    def _part(self) -> Column:
        if self.time:
            return coalesce(times.month_label(self.time), lit("undated"))
        key = col(self.keys[0]).cast(self.columns[self.keys[0]])
        return pmod(xxhash64(key), lit(self.buckets)).cast("string")

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            partition for (partition,) in df.select(self._part()).distinct().collect()
        ]

    def _stack(
        self,
        snapshot: Mapping[str, str],
        change_paths: list[str],
        partitions: Collection[str] | None,
        predicate: Column | None = None,
    ) -> DataFrame:
        df = self._load(
            [
                path
                for partition, path in snapshot.items()
                if partitions is None or partition in partitions
            ]
            + change_paths
        )
        if partitions is not None:
            df = df.where(col("part").isin(partitions))
        if predicate is not None:
            df = df.where(predicate)
        return df.select(*self.columns, "version")

    def _merge(
        self,
        snapshot: Mapping[str, str],
        change_paths: list[str],
        partitions: Collection[str] | None,
        predicate: Column | None = None,
    ) -> DataFrame:
        df = self._stack(snapshot, change_paths, partitions, predicate)
        if self.upserts and bool(snapshot) + len(change_paths) > 1:
            latest_values = {
                name: max_by(name, "version")
                for name in self.columns
                if name not in self.keys
            }
            # Keys are unique within a version, so map-side aggregation would sort whole files without reducing them.
            df = (
                df.repartition(*self.keys)
                .groupBy(*self.keys)
                .agg(*named(latest_values))
            )
        return df.select(*self.columns)

    def _write(self, df: DataFrame, attempt_path: str, rebalance: bool) -> None:
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )
        output_df = df.withColumn("part", self._part())
        if rebalance:
            output_df = output_df.hint("rebalance", "part")
        writer = output_df.sortWithinPartitions(
            "part", self.time or self.keys[0]
        ).write.partitionBy("part")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.folder}/{attempt_path}", mode="append", compression="zstd"
        )

    def _history(self, before: int | None) -> tuple[dict[str, str], list[str]]:
        """Return the partition paths of the last snapshot prior to `before`, and the paths of the changes since.

        Given `before`, listing stops once that snapshot is found.
        """
        before = max(self.versions(), default=-1) + 1 if before is None else before
        change_paths = []
        for stop in range(before, 0, -_VERSIONS_PER_LISTING):
            attempts = self._attempts(range(max(stop - _VERSIONS_PER_LISTING, 0), stop))
            for (_, kind), path in sorted(attempts.items(), reverse=True):
                if kind == "snapshot":
                    return (
                        read_json(self.spark, f"{self.folder}/{path}/{_PARTS_FILE}"),
                        change_paths,
                    )
                change_paths.append(path)
        return {}, change_paths

    def _attempts(self, versions: Iterable[int | str]) -> dict[tuple[int, str], str]:
        """Return the paths of successful attempts for `versions`, keyed by version and kind."""
        attempt_globs = ",".join(f"version={version}/attempt=*" for version in versions)
        markers = glob(self.spark, f"{self.folder}/{{{attempt_globs}}}/_SUCCESS")
        return {
            (int(match[2]), match[3]): match[1]
            for match in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
        }

    def _load(self, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl(
            {**self.columns, "version": "bigint", "attempt": "string", "part": "string"}
        )
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(f"{self.folder}/{path}" for path in paths))


def keep_latest_versions(df: DataFrame, segments: Segments) -> DataFrame:
    """Repartition by segment and keep the row with the highest `version` per key and time. Null versions rank lowest.

    Deduplication reuses the shuffle that ordered processing already requires.
    """
    if segments.crowded:
        df = df.dropDuplicates([*segments.keys, segments.order, "version"])
    is_superseded = (
        lead(segments.order)
        .over(segments.window(ties=["version"]))
        .eqNullSafe(col(segments.order))
    )
    return (
        segments.spread(df)
        .withColumn("_replaced", is_superseded)
        .where("NOT _replaced")
        .drop("_replaced", "version")
    )


def _generate_attempt_path(version: int, kind: str) -> str:
    return f"version={version}/attempt={kind}-{uuid.uuid4().hex}"
