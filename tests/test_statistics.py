"""Tests for statistics with no exact SQL equivalent (against NumPy and error bounds), scaling, splits and metrics."""

import json
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, reading, collect_rows, run_sql, write_fleet
from wearline.operators.correlation import variance_inflation_factors
from wearline.operators.distributions import exact_quantile
from wearline.operators.frames import create_small_dataframe
from wearline.operators.metrics import area_under_curve
from wearline.operators.scaling import Scaler
from wearline.operators.splits import split_by_hash, split_by_trailing_months
from wearline.plans.anomalies import zscore_anomalies
from wearline.plans.common_sql import INTERACTION_LIST, READINGS, SENSOR_LIST
from wearline.plans.correlations import variance_inflation
from wearline.plans.datasets import split_random
from wearline.plans.profiling import (
    reporting_machines_approx,
    sensor_quartiles_approx,
    sort_series,
)
from wearline.schema import KEY
from wearline.sources.fleet import Fleet


def test_vif_matches_per_feature_regressions(spark, awkward):
    features = (
        run_sql(f"SELECT {SENSOR_LIST}, {INTERACTION_LIST} FROM {READINGS}", awkward)
        .to_pandas()
        .dropna()
    )
    result = variance_inflation(spark, awkward).collect()
    assert [(row.feature, row.n) for row in result] == [
        (name, len(features)) for name in features
    ]
    for row in result:
        predictors = features.drop(columns=row.feature).assign(constant=1)
        target = features[row.feature]
        residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
        assert row.vif == pytest.approx(target.var() / residual.var(), rel=1e-7)


@pytest.mark.parametrize("third", ["0.1", "0.3 * a - 7 * b + 2"])
def test_vif_is_null_for_linearly_dependent_features(spark, third):
    df = spark.range(50).selectExpr("sin(id) AS a", "cos(3 * id) AS b", f"{third} AS c")
    assert (
        collect_rows(variance_inflation_factors(df, ["a", "b", "c"]), "n", "vif")
        == [(50, None)] * 3
    )


@pytest.mark.parametrize("fleet", ["awkward", "sample"])
def test_approximations_are_within_error_bounds(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    telemetry = run_sql(
        "SELECT *, strftime(datetime, '%Y-%m-%d') AS day FROM telemetry", fleet_dir
    ).to_pandas()
    readings_by_month = dict(list(telemetry.groupby(telemetry.day.str[:7])))

    quartiles = sensor_quartiles_approx(spark, fleet_dir).collect()
    assert len(quartiles) == 4 * len(readings_by_month)
    for row in quartiles:
        values = readings_by_month[row.period][row.sensor].dropna()
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in zip(
            (0.25, 0.5, 0.75), (row.q1, row.q2, row.q3), strict=True
        ):
            assert (values < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * row.n - 1

    readings_by_period = {
        "all": telemetry,
        **readings_by_month,
        **dict(list(telemetry.groupby("day"))),
    }
    coverage = reporting_machines_approx(spark, fleet_dir).collect()
    assert sorted(row.period for row in coverage) == sorted(readings_by_period)
    for row in coverage:
        assert row.row_count == len(readings_by_period[row.period])
        assert row.machine_count == pytest.approx(
            readings_by_period[row.period].machineid.nunique(), rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    ("n", "probability"), [(1, 0.5), (7, 0.95), (100_003, 0.95), (100_003, 0.0)]
)
def test_exact_quantile_matches_numpy(spark, n, probability):
    df = spark.range(n).selectExpr("if(id % 3 = 0, 0.5, sin(id)) AS x")
    expected = np.quantile(df.toArrow()["x"], probability)
    assert exact_quantile(df, "x", probability) == pytest.approx(expected, rel=1e-13)


def test_zscore_of_exactly_three_is_not_an_anomaly(spark, tmp_path):
    """A single outlier of any magnitude has a z-score of exactly 3 among ten values, and above 3 among eleven."""
    outliers = {machine: 0.1 + 0.37 * machine for machine in range(1, 31)}
    telemetry = [
        reading(machine, hour, 0.1 if hour else x)
        for machine, x in outliers.items()
        for hour in range(10)
    ]
    fleet_dir = write_fleet(tmp_path, telemetry=[*telemetry, reading(30, 10, 0.1)])
    assert collect_rows(zscore_anomalies(spark, fleet_dir), "machineid", "volt_z") == [
        (30, pytest.approx(10**0.5))
    ]


def test_empty_fleet_reports_zero_machines(spark, empty):
    assert collect_rows(reporting_machines_approx(spark, empty)) == [
        ("total", "all", 0, 0)
    ]


def test_random_split_is_uniform_and_independent_of_partitioning(spark, sample):
    result = split_random(spark, sample).toArrow()
    shuffled_with_duplicates = (
        Fleet.open(spark, sample).telemetry.select(*KEY).repartition(5)
    )
    assert_same_rows(split_by_hash(shuffled_with_duplicates).distinct(), result)
    pdf = result.to_pandas()
    for group_key in (
        pdf.machineid,
        pdf.datetime.dt.to_period("M"),
        np.zeros(len(pdf)),
    ):
        counts = (pdf.split == "test").groupby(group_key).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - 0.2 * counts["size"])
            <= 2.5 * np.sqrt(counts["size"]) + 3
        ).all()


def test_sorted_readings_are_stored_in_order_across_files(spark, sample, tmp_path):
    sort_series(spark, sample, str(tmp_path))
    files = sorted(tmp_path.glob("readings/*.parquet"))
    stored_pdf = pq.read_table(files).to_pandas()
    assert len(files) > 1
    assert stored_pdf.row_no.tolist() == list(range(1, len(stored_pdf) + 1))
    assert stored_pdf.set_index(KEY).index.is_monotonic_increasing
    duplicate_count = pq.read_metadata(f"{sample}/telemetry.parquet").num_rows - len(
        stored_pdf
    )
    assert (
        json.loads((tmp_path / "report.json").read_text())["repeated_rows_removed"]
        == duplicate_count
    )


def test_trailing_month_splits_preserve_time_of_day_and_clamp_to_month_end(spark):
    splits = {
        datetime(2015, 2, 28, 6): "train",
        datetime(2015, 2, 28, 6, 0, 1): "validation",
        datetime(2015, 6, 30, 6): "validation",
        datetime(2015, 6, 30, 7): "test",
        datetime(2015, 8, 31, 6): "test",
    }
    assert (
        dict(
            collect_rows(
                split_by_trailing_months(
                    create_small_dataframe(spark, zip(splits), "datetime timestamp_ntz")
                )
            )
        )
        == splits
    )


@pytest.mark.parametrize(
    ("fit", "expected"), [(Scaler.min_max, 1.5), (Scaler.standard, 2)]
)
def test_reloaded_scalers_handle_constants_and_nulls_and_do_not_clip(
    spark, tmp_path, fit, expected
):
    schema = "a double, constant double, missing double"
    train_df = create_small_dataframe(
        spark, [(10.0, 0.5, None), (20.0, 0.5, None), (None, 0.5, None)], schema
    )
    fit(train_df, train_df.columns).save(spark, str(tmp_path / "scaling.json"))
    scaler = Scaler.load(spark, str(tmp_path / "scaling.json"))
    assert collect_rows(
        scaler.transform(create_small_dataframe(spark, [(25.0, 2.5, 1.0)], schema))
    ) == [(expected, 2, None)]


@pytest.mark.usefixtures("tiny_segments")
def test_area_under_curve_matches_pairwise_comparison(spark):
    df = spark.range(200).selectExpr(
        "int(id < 190) AS g", "int(id % 7 = 0 AND id < 150) AS y", "id * 13 % 29 AS s"
    )
    pdf = df.where(col("g") == 1).toPandas()
    margins = pdf.s[pdf.y == 1].to_numpy()[:, None] - pdf.s[pdf.y == 0].to_numpy()
    expected = pytest.approx((np.sign(margins).mean() + 1) / 2)
    assert collect_rows(area_under_curve(df, ["g"], "y", "s")) == [
        (0, None),
        (1, expected),
    ]
