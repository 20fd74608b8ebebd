"""Batch scoring and evaluation of the models stored in the `networks` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expm1,
    inline,
    lit,
    log1p,
    pmod,
    struct,
    try_divide,
    when,
)

from wearline.functions import named, times
from wearline.functions.numbers import all_not_null, cross_entropy_with_logits, flag
from wearline.models.stored import StoredNetwork
from wearline.operators.asof import Lookup, asof_join
from wearline.operators.frames import union_all
from wearline.operators.metrics import classification_report, error_measures
from wearline.operators.running import LastNonNull, with_running_aggregates
from wearline.operators.segments import Segments
from wearline.operators.windows import latest_windows, map_stored_windows, map_windows
from wearline.plans.labelling import get_failure_flagged_readings, with_actual_rul
from wearline.schema import COMPONENTS, FAILURES, KEY, MACHINE, SENSORS, TIME
from wearline.sources.fleet import Fleet
from wearline.sources.scores import Selection, write_scores
from wearline.storage import (
    materialize,
    resolve_output_folder,
    report,
    materialize_parquet,
)

PREDICTED_SENSORS = [f"predicted_{sensor}" for sensor in SENSORS]


def _score(
    fleet: Fleet,
    df: DataFrame,
    network_name: str,
    output_cols: list[str],
    keep_cols: list[str],
) -> DataFrame:
    network = StoredNetwork.load(
        fleet.table("networks"), network_name, len(output_cols)
    )
    return map_windows(
        df,
        fleet.segments(),
        SENSORS,
        network.steps,
        network.predict,
        output_cols,
        keep=keep_cols,
    )


def _predict_rul(fleet: Fleet) -> DataFrame:
    scored = _score(
        fleet, with_actual_rul(fleet), "rul", ["predicted_log"], [*KEY, "actual_rul"]
    )
    return scored.select(
        *KEY,
        "predicted_log",
        expm1("predicted_log").alias("predicted_rul"),
        "actual_rul",
    )


def _forecast_sensors(fleet: Fleet) -> DataFrame:
    return _score(
        fleet,
        fleet.series(fleet.segments()),
        "forecast",
        PREDICTED_SENSORS,
        [*KEY, *SENSORS],
    )


def rul_batch_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return predicted and actual hours to failure for every reading preceded by 24 complete readings.

    `actual_rul` is null when there is no subsequent failure. Writes `predictions`, which `read_scores` can query by
    machine and time range.
    """
    fleet = Fleet.open(spark, data_dir)
    return write_scores(
        _predict_rul(fleet),
        f"{resolve_output_folder(spark, output)}/predictions",
        fleet.segments(),
    )


def latest_rul_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each machine's remaining useful life (RUL) in hours, scoring only its latest window."""
    fleet = Fleet.open(spark, data_dir)
    network = StoredNetwork.load(fleet.table("networks"), "rul", outputs=1)
    segments = fleet.segments()
    windows = latest_windows(fleet.series(segments), segments, SENSORS, network.steps)
    scored = map_stored_windows(windows, network.predict, ["predicted_log"], keep=KEY)
    return scored.select(*KEY, expm1("predicted_log").alias("predicted_rul"))


def prediction_comparison(
    spark: SparkSession,
    data_dir: str,
    machines: Sequence[int] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute daily mean actual and predicted RUL per machine for plotting, excluding rows with no actual RUL.

    `machines`, `start` and `end` filter the output without affecting the predicted values.
    """
    score_filter = Selection(machines, start, end)
    predictions = _predict_rul(
        Fleet.open(spark, data_dir).where(score_filter.of_machines())
    )
    labelled = predictions.where(score_filter.cover()).dropna(subset="actual_rul")
    return labelled.groupBy(MACHINE, times.truncate_to_day(TIME).alias("date")).agg(
        count("*").alias("n"),
        avg("actual_rul").alias("actual_rul"),
        avg("predicted_rul").alias("predicted_rul"),
        avg(F.abs(col("predicted_rul") - col("actual_rul"))).alias("mae"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, MSE and Huber loss of the stored RUL network, on the log scale and in hours."""
    errors = {
        "log": col("predicted_log") - log1p("actual_rul"),
        "hours": col("predicted_rul") - col("actual_rul"),
    }
    metrics = [
        struct(lit(unit).alias("unit"), *error_measures(error))
        for unit, error in errors.items()
    ]
    return (
        _predict_rul(Fleet.open(spark, data_dir))
        .agg(array(*metrics).alias("units"))
        .select(inline("units"))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored failure classifier, which predicts from 24 readings whether the next one is a failure."""
    fleet = Fleet.open(spark, data_dir)
    scored = _score(
        fleet,
        get_failure_flagged_readings(fleet),
        "failure",
        ["logit"],
        [FAILURES.flag],
    )
    scored = scored.withColumn("alarm", flag(col("logit") > 0))
    return classification_report(
        scored,
        FAILURES.flag,
        "alarm",
        cross_entropy_with_logits("logit", FAILURES.flag),
    )


def sensor_forecast_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return forecast and actual sensor values for every reading preceded by four complete readings.

    Writes `forecasts`, which `read_scores` can query by machine and time range.
    """
    fleet = Fleet.open(spark, data_dir)
    return write_scores(
        _forecast_sensors(fleet),
        f"{resolve_output_folder(spark, output)}/forecasts",
        fleet.segments(),
    )


def forecast_error_before_failure(
    spark: SparkSession, data_dir: str, horizon_hours: int = 24
) -> DataFrame:
    """Compare actual and forecast sensor values by failed component and hour, over the `horizon_hours` before failure.

    A sensor whose forecast error grows as the failure approaches is a leading indicator for that component.
    """
    fleet = Fleet.open(spark, data_dir)
    failures = (
        fleet.log(FAILURES).where(col("failure").isin(*COMPONENTS)).dropna().distinct()
    )
    # Binned range join: bins are one horizon wide, so a failure can only match readings in its own or the previous bin.
    bin_width = max(horizon_hours, 1) * times.MICROS_PER_HOUR
    micros = times.epoch_micros(TIME)
    time_bin = micros - pmod(micros, lit(bin_width))
    binned_failures = failures.select(
        MACHINE,
        explode(array(time_bin, time_bin - bin_width)).alias("block"),
        "failure",
        col(TIME).alias("failure_time"),
    )
    hours_before = times.whole_units_between(TIME, "failure_time", times.HOUR)
    sensor_metrics = [
        struct(
            lit(sensor).alias("sensor"),
            *named(
                {
                    "n": count(sensor),
                    "mean_actual": avg(sensor),
                    "mean_predicted": avg(when(all_not_null([sensor]), col(predicted))),
                    "mae": avg(F.abs(col(sensor) - col(predicted))),
                }
            ),
        )
        for sensor, predicted in zip(SENSORS, PREDICTED_SENSORS, strict=True)
    ]
    bin_segments = Segments.plan(
        fleet.telemetry.withColumn("block", time_bin), keys=[MACHINE, "block"]
    )
    return (
        bin_segments.attach(
            _forecast_sensors(fleet).withColumn("block", time_bin), binned_failures
        )
        .where((col(TIME) <= col("failure_time")) & (hours_before < horizon_hours))
        .groupBy("failure", hours_before.cast("int").alias("hours_before"))
        .agg(array(*sensor_metrics).alias("sensors"))
        .select("failure", "hours_before", inline("sensors"))
        .where(col("n") > 0)
    )


def failure_alert_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon_hours: float = 24,
) -> DataFrame:
    """Backtest RUL-based alerts against actual failures, returning every alert and every missed failure.

    An alert is a run of consecutive predictions with RUL at most `horizon_hours`, spaced at most `horizon_hours` apart.
    It is `confirmed` if a failure occurs after its first reading and at most `horizon_hours` after its last, and is a
    `false_alarm` otherwise. A failure that confirms no alert is `missed`. Writes `outcomes` and reports failure recall,
    alert precision and mean lead time.
    """
    output = resolve_output_folder(spark, output)
    fleet = Fleet.open(spark, data_dir)
    segments = fleet.segments(FAILURES)
    alerts = materialize(
        _build_alerts(materialize(_predict_rul(fleet)), segments, horizon_hours)
    )
    failures = fleet.log(FAILURES).select(*KEY).dropna().distinct()
    in_horizon = col("failure_time") <= col("alert_end") + times.interval_literal(
        horizon_hours * times.HOUR
    )

    classified = asof_join(
        alerts, segments, {"failure_time": Lookup(failures, strict=True)}, forward=True
    ).withColumns(
        {
            "outcome": when(in_horizon, "confirmed").otherwise("false_alarm"),
            "failure_time": when(in_horizon, col("failure_time")),
            "lead_hours": when(in_horizon, times.hours_between(TIME, "failure_time")),
        }
    )
    # Alerts do not overlap, so the last one to start before a failure also has the latest end time.
    with_prior_alert = asof_join(
        failures, segments, {"alert": Lookup(alerts, strict=True, value="alert_end")}
    )
    missed = with_prior_alert.withColumn("failure_time", col(TIME)).where(
        ~in_horizon.eqNullSafe(True)
    )
    missed = missed.select(
        *KEY, "failure_time", lit("missed").alias("outcome"), lit(0).alias("readings")
    )
    columns = [
        *KEY,
        "outcome",
        "alert_end",
        "readings",
        "lowest_rul",
        "failure_time",
        "lead_hours",
    ]
    outcomes = materialize_parquet(
        union_all([classified, missed]).select(*columns), f"{output}/outcomes"
    )

    metrics = {
        "failures_covered": 1
        - try_divide(count_if(col("outcome") == "missed"), lit(failures.count())),
        "alerts_confirmed": try_divide(count("lead_hours"), count("alert_end")),
        "mean_lead_hours": avg("lead_hours"),
    }
    report(spark, output, **outcomes.agg(*named(metrics)).first().asDict())
    return outcomes


def _build_alerts(
    predictions: DataFrame, segments: Segments, horizon_hours: float
) -> DataFrame:
    is_low_rul = col("predicted_rul") <= horizon_hours
    lag_aggs = {"before": LastNonNull(struct(TIME, is_low_rul.alias("low")))}
    df = with_running_aggregates(
        segments.spread(predictions),
        segments,
        lag_aggs,
        inclusive=False,
        contributors=predictions,
    )
    continues_alert = col("before.low") & (
        times.hours_between(f"before.{TIME}", TIME) <= horizon_hours
    )
    df = with_running_aggregates(
        df.where(is_low_rul),
        segments,
        {"first": LastNonNull(when(~continues_alert.eqNullSafe(True), col(TIME)))},
    )
    alert_aggs = {
        "alert_end": F.max(TIME),
        "readings": count("*"),
        "lowest_rul": F.min("predicted_rul"),
    }
    return (
        df.groupBy(MACHINE, "first")
        .agg(*named(alert_aggs))
        .withColumnRenamed("first", TIME)
    )
