"""Tests that scoring with the stored networks matches a brute-force evaluation of each window."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    TINY_SEGMENTS_CONF,
    assert_same_rows,
    at_hour,
    collect_rows,
    run_ahead,
    run_sql,
)
from wearline.cli import get_batch_jobs
from wearline.models.stored import StoredNetwork
from wearline.plans import scoring
from wearline.plans.signals import fleet_rolling_mean
from wearline.schema import COMPONENTS, KEY, SENSORS
from wearline.session import settings
from wearline.sources.fleet import Fleet
from wearline.sources.scores import Selection, read_scores, write_scores


@pytest.fixture(scope="module")
def result(spark, awkward):
    """Yield a function that returns a scoring job's output on the edge-case fleet, with every series segmented."""
    jobs = [
        job for job in get_batch_jobs().values() if job.__module__ == scoring.__name__
    ]
    with settings(spark, TINY_SEGMENTS_CONF), run_ahead(
        lambda job: job(spark, awkward).toArrow(), jobs
    ) as get_result:
        yield get_result


def _assert_equal(actual, expected: pd.DataFrame) -> None:
    assert len(expected)
    assert_same_rows(actual, pa.Table.from_pandas(expected, preserve_index=False))


@pytest.fixture(scope="module")
def predictions(awkward):
    scored_pdf = brute_force.scored(awkward, "rul", ["predicted_log"])
    scored_pdf["predicted_rul"] = np.expm1(scored_pdf.predicted_log)
    return scored_pdf[[*KEY, "predicted_log", "predicted_rul", "actual_rul"]]


@pytest.fixture(scope="module")
def forecasts(awkward):
    return brute_force.scored(awkward, "forecast", scoring.PREDICTED_SENSORS).drop(
        columns=["failed", "actual_rul"]
    )


def test_rul_batch_score(result, predictions):
    _assert_equal(result(scoring.rul_batch_score), predictions)


def test_latest_rul_prediction(result, predictions):
    latest_pdf = predictions.groupby("machineid").tail(1)
    _assert_equal(
        result(scoring.latest_rul_prediction), latest_pdf[[*KEY, "predicted_rul"]]
    )


def test_prediction_comparison(result, predictions):
    labelled = predictions.dropna()
    labelled = labelled.assign(
        date=labelled.datetime.dt.date,
        mae=abs(labelled.predicted_rul - labelled.actual_rul),
    )
    mean_aggs = {
        name: (name, "mean") for name in ("actual_rul", "predicted_rul", "mae")
    }
    daily_pdf = labelled.groupby(["machineid", "date"], as_index=False).agg(
        n=("mae", "size"), **mean_aggs
    )
    _assert_equal(result(scoring.prediction_comparison), daily_pdf)


def test_machine_and_time_filters_do_not_change_values(spark, result, awkward):
    full_pdf = result(scoring.prediction_comparison).to_pandas()
    filtered_df = scoring.prediction_comparison(
        spark, awkward, [1, 3], "2015-01-03", "2015-11-01"
    )
    in_range = full_pdf.date.astype(str).between("2015-01-03", "2015-10-31")
    _assert_equal(filtered_df, full_pdf[full_pdf.machineid.isin([1, 3]) & in_range])
    assert collect_rows(
        fleet_rolling_mean(spark, awkward, machines=[7]), "hour_start"
    ) == [(at_hour(12),)]


def test_reading_scores_for_one_machine_and_month_scans_one_file(spark, tmp_path):
    time_expr = "TIMESTAMP_NTZ '2015-01-01' + make_dt_interval(id div 50) AS datetime"
    path = tmp_path / "scores"
    assert (
        write_scores(
            spark.range(6_000).selectExpr("id % 50 AS machineid", time_expr),
            str(path),
            16,
        ).count()
        == 6_000
    )
    filtered_df = read_scores(
        spark, str(path), Selection([7], "2015-02-01", "2015-03-01")
    )
    assert sorted(filtered_df.collect()) == [
        (7, at_hour(24 * day)) for day in range(31, 59)
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numFiles").value(),
        len(list(path.rglob("*.parquet"))),
    ) == (1, 16)


@pytest.mark.parametrize("horizon", [24, 100])
def test_failure_alert_backtest(spark, awkward, predictions, tmp_path, horizon):
    lookahead, rows = pd.Timedelta(hours=horizon), []
    failures = (
        run_sql("SELECT DISTINCT machineid, datetime FROM failure_log", awkward)
        .to_pandas()
        .dropna()
    )
    is_alert = predictions.predicted_rul <= horizon
    is_run_start = (is_alert != is_alert.shift()) | ~(
        predictions.groupby("machineid").datetime.diff() <= lookahead
    )
    missed = pd.Series(True, failures.index)
    for _, run in predictions[is_alert].groupby(is_run_start.cumsum()):
        machine, start, end = (
            run.machineid.iloc[0],
            run.datetime.min(),
            run.datetime.max(),
        )
        covered = (failures.machineid == machine) & failures.datetime.between(
            start, end + lookahead, "right"
        )
        missed, failed_at = missed & ~covered, failures.datetime[covered].min()
        outcome = "confirmed" if covered.any() else "false_alarm"
        lead_hours = (failed_at - start) / pd.Timedelta(hours=1)
        rows.append(
            (
                machine,
                start,
                outcome,
                end,
                len(run),
                run.predicted_rul.min(),
                failed_at,
                lead_hours,
            )
        )
    rows += [
        (machine, time, "missed", None, 0, None, time, None)
        for machine, time in failures[missed].values
    ]

    with settings(spark, TINY_SEGMENTS_CONF):
        outcomes = scoring.failure_alert_backtest(
            spark, awkward, str(tmp_path), horizon
        ).toArrow()
    expected = pd.DataFrame(rows, columns=outcomes.column_names)
    assert_same_rows(outcomes, pa.Table.from_pandas(expected, outcomes.schema))
    assert horizon == 24 or expected.outcome.nunique() == 3
    assert json.loads((tmp_path / "report.json").read_text())[
        "failures_covered"
    ] == pytest.approx(1 - missed.mean())


def test_regression_metrics(result, predictions):
    pdf = predictions.dropna()
    errors = {
        "log": pdf.predicted_log - np.log1p(pdf.actual_rul),
        "hours": pdf.predicted_rul - pdf.actual_rul,
    }
    rows = [
        (
            unit,
            len(e),
            abs(e).mean(),
            (e * e).mean(),
            np.where(abs(e) <= 1, e * e / 2, abs(e) - 0.5).mean(),
        )
        for unit, e in errors.items()
    ]
    expected = pd.DataFrame(rows, columns=["unit", "n", "mae", "mse", "huber_loss"])
    _assert_equal(result(scoring.regression_metrics), expected)


def test_classification_metrics(result, awkward):
    scored_pdf = brute_force.scored(awkward, "failure", ["logit"])
    probability = 1 / (1 + np.exp(-scored_pdf.logit))
    y_true = scored_pdf.failed == 1
    y_pred = probability > 0.5
    counts = np.array(
        [
            [t.sum(), p.sum(), (t & p).sum()]
            for t, p in ((~y_true, ~y_pred), (y_true, y_pred))
        ]
    )
    support, predicted, correct = counts.T
    precision = correct / np.maximum(predicted, 1)
    recall = correct / support
    class_metrics = np.array(
        [
            precision,
            recall,
            2 * precision * recall / np.maximum(precision + recall, 1e-300),
        ]
    ).T
    overall_metrics = [
        (y_true == y_pred).mean(),
        -np.log(np.where(y_true, probability, 1 - probability)).mean(),
    ]
    expected = {
        "0": [*counts[0], *class_metrics[0]],
        "1": [*counts[1], *class_metrics[1]],
        "macro": [*counts.sum(axis=0), *class_metrics.mean(axis=0)],
        "weighted": [
            *counts.sum(axis=0),
            *np.average(class_metrics, axis=0, weights=support),
        ],
    }
    rows = result(scoring.classification_metrics).to_pandas().itertuples(index=False)
    actual = {label: metrics for label, *metrics in rows}
    assert actual == {
        label: pytest.approx([*metrics, *overall_metrics])
        for label, metrics in expected.items()
    }


def test_classification_metrics_on_empty_input(spark, empty):
    assert {
        row[1:] for row in collect_rows(scoring.classification_metrics(spark, empty))
    } == {(0,) * 6 + (None, None)}


def test_sensor_forecast_score(result, forecasts):
    _assert_equal(result(scoring.sensor_forecast_score), forecasts)


def test_forecast_error_before_failure(result, awkward, forecasts):
    query = f"""SELECT DISTINCT machineid, failure, datetime AS failed_at
                    FROM failure_log WHERE failure IN {COMPONENTS}"""
    joined = forecasts.merge(run_sql(query, awkward).to_pandas().dropna())
    joined["hours_before"] = (
        (joined.failed_at - joined.datetime) // pd.Timedelta(hours=1)
    ).astype("int32")
    pre_failure = joined[joined.hours_before.between(0, 23)]
    unpivoted = pd.concat(
        pre_failure.assign(
            sensor=s, x=pre_failure[s], forecast=pre_failure[f"predicted_{s}"]
        )
        for s in SENSORS
    )
    expected = (
        unpivoted.dropna(subset="x")
        .assign(error=lambda pdf: abs(pdf.x - pdf.forecast))
        .groupby(["failure", "hours_before", "sensor"], as_index=False)
        .agg(
            n=("x", "size"),
            mean_actual=("x", "mean"),
            mean_predicted=("forecast", "mean"),
            mae=("error", "mean"),
        )
    )
    _assert_equal(result(scoring.forecast_error_before_failure), expected)


def test_load_rejects_malformed_or_missing_network(spark, awkward):
    networks_df = Fleet.open(spark, awkward).table("networks")
    with pytest.raises(ValueError, match="lstm_kernel"):
        StoredNetwork.load(
            networks_df.withColumn("lstm_kernel", F.slice("lstm_kernel", 1, 9)),
            "rul",
            outputs=1,
        )
    with pytest.raises(ValueError, match="exactly one network"):
        StoredNetwork.load(networks_df, "unknown", outputs=1)
