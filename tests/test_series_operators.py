"""Tests for labels, as-of joins, rolling statistics and windows, using hand-computed values and pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, flatten

from tests.support import (
    assert_same_rows,
    collect_column,
    at_hour,
    reading,
    collect_rows,
    write_fleet,
)
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.events import tiled_join
from wearline.operators.frames import create_small_dataframe
from wearline.operators.rolling import rolling_time_moments
from wearline.operators.segments import Segments
from wearline.operators.windows import map_windows, sliding_windows
from wearline.plans.labelling import label_audit, rul_labels
from wearline.session import settings


def _series(spark, rows):
    schema = "machineid bigint, datetime timestamp_ntz, x double"
    return create_small_dataframe(
        spark, [(machine, at_hour(hour), x) for machine, hour, x in rows], schema
    )


def test_labels_count_down_after_last_failure_and_are_imputed_from_cohort(
    spark, tmp_path
):
    series_lengths = {1: 8, 2: 4, 3: 6, 4: 2}
    fleet_dir = write_fleet(
        tmp_path,
        telemetry=[
            reading(machine, hour)
            for machine, length in series_lengths.items()
            for hour in range(length)
        ],
        failure_log=[
            (at_hour(3), 1, "comp1"),
            (at_hour(3), 1, "comp2"),
            (at_hour(2), 3, None),
            (at_hour(9), 2, "comp1"),
        ],
        machines=[
            (1, "model1", 5),
            (2, "model1", 8),
            (3, "model2", 5),
            (4, "model1", 9),
        ],
        cohort_rules=None,
    )
    labels = (
        rul_labels(spark, fleet_dir)
        .toPandas()
        .sort_values("datetime")
        .groupby("machineid")
        .agg(list)
    )
    assert labels.rul[1] == [3, 2, 1, 0, 1.5, 0.5, 1.5, 0.5]
    assert labels.rul[2] == [1.25, 0.25, 1.25, 0.25]
    assert labels.rul[3] == [2, 1, 0, 1, 0, 1]
    assert np.isnan(labels.rul[4]).all()
    assert labels.rul_imputed.tolist() == [
        [0] * 4 + [1] * 4,
        [1] * 4,
        [0] * 3 + [1] * 3,
        [0, 0],
    ]


def test_mean_of_exactly_one_hour_is_not_rounded_down(spark, tmp_path):
    telemetry = [reading(1, step / 10) for step in range(24)]
    fleet_dir = write_fleet(
        tmp_path, telemetry=telemetry, failure_log=[(at_hour(2), 1, "comp1")]
    )
    assert collect_column(rul_labels(spark, fleet_dir), "rul")[-3:] == [1, 0, 1]


def test_label_audit_detects_invalid_stored_labels(spark, tmp_path):
    labels = [(5.0, 0), (5.0, 0), (4.0, 0), (2.0, 1), (-1.0, 0), (None, 0)]
    create_small_dataframe(
        spark,
        [
            (1, at_hour(hour), rul, 0, failed, 0, 99_999.0)
            for hour, (rul, failed) in enumerate(labels)
        ],
        "machineid bigint, datetime timestamp_ntz, rul double, rul_imputed int, failure_flag int, maint_flag int, "
        "hours_since_maint double",
    ).write.parquet(str(tmp_path / "labels"))
    assert collect_rows(label_audit(spark, "unused", str(tmp_path / "labels"))) == [
        (1, 6, 1, 0, 1, 1, 6, 2, 1, 3.0)
    ]


def test_asof_join_tolerance_is_inclusive_and_ties_use_max_value(spark):
    df = _series(spark, [(1, hour, 0.0) for hour in (0, 12, 12.001)]).drop("x")
    events = _series(spark, [(1, 0, 4.0), (1, 0, None), (1, 0, 9.0), (2, 12, 1.0)])
    lookups = {
        "near": Lookup(events, within=timedelta(hours=12), value="x"),
        "earlier": Lookup(events, strict=True),
    }
    assert collect_rows(
        asof_join(df, Segments.plan(df), lookups), "datetime", "near", "x", "earlier"
    ) == [
        (at_hour(0), at_hour(0), 9, None),
        (at_hour(12), at_hour(0), 9, at_hour(0)),
        (at_hour(12.001), None, None, at_hour(0)),
    ]


_READINGS = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 60), st.just(0.0)),
    min_size=20,
    max_size=50,
)


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize("forward", [False, True])
@search_settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(moments=_READINGS, event_moments=_READINGS, hours=st.integers(1, 9))
def test_asof_join_matches_pandas(spark, forward, moments, event_moments, hours):
    df = _series(spark, moments)
    events = _series(spark, event_moments)
    tolerance = timedelta(hours=hours)
    lookups = {
        "loose": Lookup(events, within=tolerance),
        "strict": Lookup(events, within=tolerance, strict=True),
    }
    actual = (
        asof_join(df, Segments.plan(df, events), lookups, forward=forward)
        .toPandas()
        .sort_values("datetime")
    )
    events_pdf = (
        events.withColumn("match", col("datetime")).toPandas().sort_values("datetime")
    )
    for name, lookup in lookups.items():
        options = {
            "direction": "forward" if forward else "backward",
            "allow_exact_matches": not lookup.strict,
        }
        expected = pd.merge_asof(
            actual,
            events_pdf,
            on="datetime",
            by="machineid",
            tolerance=tolerance,
            **options,
        )
        assert expected[name].tolist() == expected["match"].tolist()


def test_rolling_window_excludes_lower_bound(spark):
    df = _series(spark, [(1, hour, 2.0**hour) for hour in range(4)])
    result = (
        rolling_time_moments(df, ["x"], timedelta(hours=2))
        .toPandas()
        .sort_values("datetime")
    )
    assert result.x_mean.tolist() == [1, 1.5, 3, 6]
    assert result.x_std.tolist() == pytest.approx([0, 0.7071, 1.4142, 2.8284], abs=1e-4)


@pytest.mark.usefixtures("tiny_segments")
def test_rolling_stddev_is_zero_for_constant_values_after_spike(spark):
    pre_epoch_hour = -400_000
    df = _series(
        spark,
        [(1, pre_epoch_hour + step / 20, 0.1 if step else 1e12) for step in range(120)],
    )
    result = (
        rolling_time_moments(df, ["x"], timedelta(hours=2))
        .toPandas()
        .sort_values("datetime")
    )
    assert (result.x_std[1:40] > 1e10).all()
    assert set(result.x_std[40:]) == {0} and set(result.x_mean[40:]) == {0.1}


def test_sliding_windows_contain_preceding_rows_from_same_machine_and_split(spark):
    df = _series(
        spark,
        [
            (machine, hour, 10.0 * machine + hour)
            for machine in (1, 2)
            for hour in range(6)
        ],
    )
    df = df.withColumn(
        "split", col("datetime") >= expr("TIMESTAMP_NTZ '2015-01-01 03:00:00'")
    )
    windows_df = sliding_windows(
        df, Segments.plan(df), ["x"], 2, within=["split"], usable=col("x") != 23
    )
    assert collect_rows(windows_df, "x", "features") == [
        (12, [[10], [11]]),
        (15, [[13], [14]]),
        (22, [[20], [21]]),
    ]


@pytest.mark.usefixtures("tiny_segments")
def test_map_windows_matches_sliding_windows_across_arrow_batches(spark):
    df = _series(
        spark,
        [
            (hour % 2, hour, None if hour % 23 == 0 else float(hour))
            for hour in range(120)
        ],
    )
    segments = Segments.plan(df)
    step_cols = ["a", "b", "c", "d", "e"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = map_windows(
            df,
            segments,
            ["x"],
            5,
            lambda windows: windows[:, :, 0],
            step_cols,
            keep=["datetime"],
        )
        expected = sliding_windows(df, segments, ["x"], 5).select(
            "datetime", flatten("features").alias("window")
        )
        assert_same_rows(
            actual.select("datetime", array(*step_cols).alias("window")), expected
        )


def test_tiled_join_emits_each_pair_once(spark):
    left = spark.range(60).selectExpr("id % 2 AS k", "id % 7 AS a")
    right = spark.range(45).selectExpr("id % 3 AS k", "id % 5 AS b")
    condition = col("a") < col("b")
    assert_same_rows(
        tiled_join(left, right, "k", "a", "b", tile_rows=4),
        left.join(right, "k").where(condition),
    )
