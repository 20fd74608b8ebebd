"""Incremental updates to stored RUL labels as readings and failures arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wearline.operators.events import attach_flags
from wearline.operators.frames import filter_by_machines, union_all
from wearline.operators.labels import (
    RUL,
    impute_from_cohorts,
    impute_labels,
    look_ahead,
    summarise_labels,
)
from wearline.operators.segments import Segments
from wearline.schema import FAILURES, KEY, KEY_COLUMNS, MACHINE, TIME
from wearline.sources.fleet import Fleet
from wearline.sources.versioned import keep_latest_versions
from wearline.storage import materialize
from wearline.streaming.job import StreamJob

_SUMMARY_SCHEMA = {
    MACHINE: "bigint",
    "readings": "bigint",
    RUL.start: "double",
    RUL.unknown: "bigint",
}
_STORED_LABEL_COLUMNS = ("held_rul", "held_imputed")
# Floating-point sums depend on summation order, so ignore rounding differences to avoid needless label rewrites.
_TOLERANCE_HOURS = 1e-10


def _differs(a: str, b: str) -> Column:
    return coalesce(
        F.abs(col(a) - col(b)) > _TOLERANCE_HOURS, col(a).isNull() != col(b).isNull()
    )


class LabelRefresh(StreamJob[Fleet]):
    """Incrementally maintain the labels that `rul_labels` would produce from all data received so far.

    A new failure replaces its machine's imputed labels with observed ones, and can change the cohort mean used for
    machines that have never failed. A per-machine summary identifies those machines, so a batch relabels only them and
    the machines in the batch, and upserts only changed labels. `history` supplies the machine metadata and cohort rules.
    """

    def __init__(self, spark: SparkSession, folder: str, history: Fleet):
        super().__init__(spark, folder)
        self.register = history
        self.failures = self._bucketed(
            "failures", {**KEY_COLUMNS, FAILURES.category: "string"}, KEY, upserts=False
        )
        summary_schema = {**_SUMMARY_SCHEMA, "own_start": "double"}
        label_schema = {**KEY_COLUMNS, RUL.hours: "double", RUL.imputed: "int"}
        self.summaries = self._table(
            "summaries", summary_schema, [MACHINE], time=None, upserts=True
        )
        self.labels = self._bucketed("labels", label_schema, KEY, upserts=True)

    def prepare(self, source: Fleet) -> DataFrame:
        failures_df = (
            source.log(FAILURES).dropna(subset=TIME).withColumn("failed", lit(True))
        )
        return union_all(
            [source.telemetry.select(*KEY, lit(False).alias("failed")), failures_df]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.failures.commit(batch_df.where("failed").distinct(), version)

        # Relabel all readings of the machines in this batch, keeping their stored labels for change detection.
        batch_machines_df = materialize(batch_df.select(MACHINE).distinct())
        event_logs = {
            FAILURES: self.failures.read(before=version + 1, near=batch_machines_df)
        }
        series_df, segments = self._series(
            batch_machines_df, version, batch_df.where("NOT failed").select(*KEY)
        )
        lookahead_df = look_ahead(
            attach_flags(series_df, event_logs, segments), segments, [RUL], store=True
        )
        new_summaries_df = summarise_labels(lookahead_df, [RUL])
        affected_df = self.summaries.commit(
            self._changed_summaries(new_summaries_df, batch_machines_df, version),
            version,
        ).select(*_SUMMARY_SCHEMA)
        labels_df = impute_labels(lookahead_df, segments, affected_df, [RUL])

        # Affected machines outside the batch are imputed from a cohort, so none of their readings is a failure.
        imputed_machines_df = materialize(
            affected_df.select(MACHINE).join(batch_machines_df, MACHINE, "left_anti")
        )
        if not imputed_machines_df.isEmpty():
            series_df, segments = self._series(imputed_machines_df, version)
            lookahead_df = look_ahead(
                series_df.withColumn(FAILURES.flag, lit(0)), segments, [RUL]
            )
            labels_df = union_all(
                [labels_df, impute_labels(lookahead_df, segments, affected_df, [RUL])]
            )
        has_changed = _differs(RUL.hours, "held_rul") | _differs(
            RUL.imputed, "held_imputed"
        )
        self.labels.commit(labels_df.where(has_changed), version)

    def _series(
        self, machines: DataFrame, version: int, *new_dfs: DataFrame
    ) -> tuple[DataFrame, Segments]:
        """Merge the machines' stored labels with `new_dfs` and partition by segment, reading only their buckets."""
        labels_df = self.labels.read(before=version, near=machines, merged=False).toDF(
            *KEY, *_STORED_LABEL_COLUMNS, "version"
        )
        segments = Segments.plan(labels_df, *new_dfs)
        stored_df = filter_by_machines(
            labels_df, machines, self.summaries.read(before=version), stored=True
        )
        return (
            keep_latest_versions(union_all([stored_df, *new_dfs]), segments),
            segments,
        )

    def _changed_summaries(
        self, new_summaries_df: DataFrame, named: DataFrame, version: int
    ) -> DataFrame:
        """Return the recomputed summaries, plus those of other machines whose cohort mean has changed."""
        other_summaries_df = self.summaries.read(before=version).join(
            named, MACHINE, "left_anti"
        )
        other_summaries_df = other_summaries_df.withColumns(
            {"held_start": col(RUL.start), RUL.start: col("own_start")}
        )
        new_summaries_df = new_summaries_df.withColumns(
            {"own_start": col(RUL.start), "is_fresh": lit(True)}
        )
        all_summaries_df = materialize(
            union_all([other_summaries_df, new_summaries_df])
        )
        imputed_df = impute_from_cohorts(
            all_summaries_df, self.register.machines, self.register.cohort_rules
        )
        return imputed_df.where(col("is_fresh") | _differs(RUL.start, "held_start"))

    def result(self) -> DataFrame:
        """Return the current labels, with each row's label from table version 0 as `first_rul`."""
        initial_labels_df = self.labels.changes(0).select(
            *KEY, col(RUL.hours).alias("first_rul")
        )
        return self.labels.read().join(initial_labels_df, KEY, "left")
