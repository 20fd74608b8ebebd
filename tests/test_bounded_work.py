"""Tests that jobs minimise shuffles and that per-task work stays bounded as the fleet grows."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import at_hour, reading, collect_rows, write_fleet
from wearline.operators.segments import TASK_ROWS_SETTING, Segments
from wearline.plans.correlations import machine_sensor_correlations
from wearline.plans.datasets import minmax_scale
from wearline.plans.profiling import sensor_box_stats
from wearline.plans.scoring import forecast_error_before_failure
from wearline.session import settings


@pytest.fixture
def resent(tmp_path):
    """Write a fleet in which every reading is duplicated."""
    return write_fleet(
        tmp_path / "fleet",
        telemetry=[reading(1, hour, hour) for hour in (0, 1, 2, 8_000)] * 2,
    )


def _get_normalised_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


def test_box_stats_avoid_sort_merge_join_and_are_exact_for_segmented_series(
    spark, tmp_path, tiny_segments, capsys
):
    values = {1: [hour % 23 for hour in range(60)] + [500], 2: [1, 2, 2, 3, 40]}
    telemetry = [
        reading(machine_id, hour, x, None)
        for machine_id, series in values.items()
        for hour, x in enumerate(series)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stats_df = sensor_box_stats(spark, write_fleet(tmp_path, telemetry=telemetry))
        assert "SortMergeJoin" not in _get_normalised_plan(stats_df, capsys)
    assert collect_rows(stats_df.drop("sensor")) == [
        pytest.approx(
            (
                machine_id,
                len(x),
                np.mean(x),
                *np.percentile(x, [25, 50, 75]),
                min(x),
                max(x[:-1]),
                1,
            )
        )
        for machine_id, x in values.items()
    ]


def test_task_count_scales_with_row_count_despite_few_shuffle_partitions(spark):
    df = spark.range(40_000).selectExpr("id % 499 AS machineid", "id AS datetime")
    with settings(spark, {TASK_ROWS_SETTING: 4_000, "spark.sql.shuffle.partitions": 2}):
        partition_sizes = (
            Segments.plan(df).spread(df).groupBy(spark_partition_id()).count().collect()
        )
    assert max(size for _, size in partition_sizes) < 6_000


def test_forecast_error_attaches_two_rows_per_failure_regardless_of_lookback(
    spark, awkward, monkeypatch
):
    calls, original_attach = [], Segments.attach

    def count_and_attach(segments, df, per_series):
        calls.append(
            (
                per_series.count(),
                per_series.select("machineid", "failure", "failure_time").distinct(),
            )
        )
        return original_attach(segments, df, per_series)

    monkeypatch.setattr(Segments, "attach", count_and_attach)
    forecast_error_before_failure(spark, awkward)
    ((row_count, failures_df),) = calls
    assert row_count == 2 * failures_df.count() > 0


def test_machine_correlations_deduplicate_and_aggregate_in_one_shuffle(
    spark, resent, capsys
):
    correlations_df = machine_sensor_correlations(spark, resent)
    assert _get_normalised_plan(correlations_df, capsys).count("Exchange") == 1
    assert (
        collect_rows(correlations_df, "n", "correlation") == [(4, pytest.approx(1))] * 6
    )


def test_large_table_deduplication_skips_map_side_aggregation(spark, resent, capsys):
    with settings(spark, {TASK_ROWS_SETTING: 4}):
        scaled_df = minmax_scale(spark, resent)
    assert (
        "Aggregate"
        not in _get_normalised_plan(scaled_df, capsys).rpartition("Exchange")[2]
    )
    assert collect_rows(scaled_df, "datetime", "volt") == [
        (at_hour(hour), hour / 2) for hour in (0, 1, 2, 8_000)
    ]
