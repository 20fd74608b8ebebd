"""One-step-ahead models that forecast the next reading's sensor values or predict whether it is a failure."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count_if, lit, when

from wearline.functions import named
from wearline.functions.numbers import SEED, cross_entropy, flag, huber
from wearline.models.additive import summarise, summary_names
from wearline.models.autoregression import (
    CANDIDATES,
    Autoregression,
    compute_cross_products,
    fit_autoregression,
)
from wearline.models.store import load_model, save_model
from wearline.operators.frames import create_small_dataframe, union_all
from wearline.operators.metrics import area_under_curve
from wearline.operators.splits import SPLIT, TEST, TRAIN, VALIDATION, Periods, in_split
from wearline.operators.windows import map_stored_windows, map_windows
from wearline.plans.datasets import (
    FORECAST_STEPS,
    TARGET,
    WHOLE_HISTORY,
    build_failure_dataset,
    build_forecast_dataset,
    write_windows,
)
from wearline.plans.forests import (
    fit_classifier,
    positive_class_probability,
    vectorised,
)
from wearline.plans.scoring import PREDICTED_SENSORS
from wearline.schema import KEY, READING_COLUMNS, SENSORS, to_ddl
from wearline.sources.fleet import Fleet
from wearline.sources.scores import Selection, write_scores
from wearline.storage import materialize, resolve_output_folder, report

_FORECAST_SCHEMA = to_ddl(READING_COLUMNS | dict.fromkeys(PREDICTED_SENSORS, "double"))
_COMPARISON_SCHEMA = (
    "candidate int, family string, test_windows bigint, test_failures bigint, "
    "validation_loss double, test_loss double, test_accuracy double, test_auc double"
)


def telemetry_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model to forecast a machine's four sensor values from its last four readings, and score the test split.

    Three autoregressive models are fitted on the training split and compared by validation Huber loss; the best is
    refitted on both splits. Writes `windows` and the refitted model, and reports every candidate's losses.
    """
    windows_df, model_path = _train_forecast(
        Fleet.open(spark, data_dir), resolve_output_folder(spark, output)
    )
    if model_path is None:
        return create_small_dataframe(spark, [], _FORECAST_SCHEMA)
    model = load_model(spark, model_path, Autoregression)
    return map_stored_windows(
        windows_df.where(in_split(TEST)),
        model.predict,
        PREDICTED_SENSORS,
        keep=[*KEY, *SENSORS],
    )


def saved_forecast_score(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
    machines: Sequence[int] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return a saved model's forecasts and the actual sensor values for each reading preceded by four complete ones.

    If `model` is omitted, one is first trained and saved as in `telemetry_forecast`. `machines`, `start` and `end`
    filter the readings without affecting their forecasts. Writes `forecasts`, which `read_scores` can query by machine
    and time range.
    """
    output = resolve_output_folder(spark, output)
    fleet = Fleet.open(spark, data_dir)
    score_filter = Selection(machines, start, end)
    if (model := model or _train_forecast(fleet, output)[1]) is None:
        return create_small_dataframe(spark, [], _FORECAST_SCHEMA)
    fleet = fleet.where(score_filter.of_machines())
    predict = load_model(spark, model, Autoregression).predict
    segments = fleet.segments()
    columns = [*KEY, *SENSORS]
    forecasts_df = map_windows(
        fleet.series(segments),
        segments,
        SENSORS,
        FORECAST_STEPS,
        predict,
        PREDICTED_SENSORS,
        keep=columns,
    )
    return write_scores(
        forecasts_df.where(score_filter.cover()), f"{output}/forecasts", segments
    )


def _train_forecast(fleet: Fleet, output: str) -> tuple[DataFrame, str | None]:
    """Write the windows, then train and save the best forecast model.

    Returns the windows and the model path, which is None if the training split is empty.
    """
    dataset = build_forecast_dataset(fleet)
    windows_df = write_windows(dataset.windows(), f"{output}/windows")
    windows_df = windows_df.withColumns(
        {sensor: col(TARGET)[i] for i, sensor in enumerate(SENSORS)}
    )
    if windows_df.where(in_split(TRAIN)).isEmpty():
        return windows_df, None

    cross_products = compute_cross_products(windows_df, TARGET, [TRAIN, VALIDATION])
    candidates = [
        fit_autoregression(name, cross_products[TRAIN], len(SENSORS))
        for name in CANDIDATES
    ]
    losses = _compute_forecast_losses(
        windows_df.where(in_split(TRAIN, VALIDATION)), candidates
    )
    best_candidate = candidates[
        np.argmin(losses.get(VALIDATION, losses[TRAIN]))
    ].candidate
    history = [
        {
            "candidate": name,
            **{
                f"{split}_loss": split_losses[i]
                for split, split_losses in losses.items()
            },
        }
        for i, name in enumerate(CANDIDATES)
    ]
    model = fit_autoregression(
        best_candidate, cross_products[TRAIN] + cross_products[VALIDATION], len(SENSORS)
    )
    path = save_model(fleet.spark, output, model, dataset.scaler, history)
    if load_model(fleet.spark, path, Autoregression) != model:
        raise RuntimeError(
            f"The model read back from {path} differs from the one that was saved"
        )
    report(fleet.spark, output, model=path, chosen=best_candidate, candidates=history)
    return windows_df, path


def _compute_forecast_losses(df: DataFrame, models: list) -> dict[str, list[float]]:
    """Compute each model's Huber loss per split in a single pass, averaged over windows and sensors."""
    pred_cols = [[f"{sensor}_{i}" for sensor in SENSORS] for i in range(len(models))]
    forecasts_df = map_stored_windows(
        df,
        lambda x: np.hstack([model.predict(x) for model in models]),
        sum(pred_cols, []),
        keep=[SPLIT, *SENSORS],
    )
    totals = [
        sum(
            huber(col(pred) - col(actual))
            for pred, actual in zip(cols, SENSORS, strict=True)
        )
        for cols in pred_cols
    ]
    losses = [avg(total) / len(SENSORS) for total in totals]
    return dict(forecasts_df.groupBy(SPLIT).agg(array(*losses)).collect())


def _build_failure_classifiers() -> dict[str, Estimator]:
    return {
        "logistic regression": LogisticRegression(
            labelCol=TARGET, maxIter=25, tol=1e-5, regParam=1e-6
        ),
        "random forest": RandomForestClassifier(
            labelCol=TARGET, numTrees=20, maxBins=128, seed=SEED
        ),
        "Gaussian naive Bayes": NaiveBayes(labelCol=TARGET, modelType="gaussian"),
    }


def failure_window_models(
    spark: SparkSession, data_dir: str, periods: Periods = WHOLE_HISTORY
) -> DataFrame:
    """Compare three classifiers that predict from 24 standardised readings whether the next reading is a failure.

    The features are each sensor's mean and latest value, plus their squares, since a sensor can drift either way.
    Class imbalance makes accuracy uninformative; compare `test_auc` and the cross-entropy losses instead.
    """

    def extract_features(windows: np.ndarray) -> np.ndarray:
        summaries = summarise(windows)
        return np.hstack([summaries, summaries**2])

    features = [
        f"{name}{suffix}"
        for suffix in ("", "_squared")
        for name in summary_names(SENSORS)
    ]
    df = materialize(
        build_failure_dataset(Fleet.open(spark, data_dir), periods)
        .map(extract_features, features)
        .drop(*KEY)
    )
    train_df, holdout_df = (
        vectorised(df.where(in_split(*splits)), features)
        for splits in ([TRAIN], [VALIDATION, TEST])
    )
    if train_df.select(TARGET).distinct().count() < 2:
        return create_small_dataframe(spark, [], _COMPARISON_SCHEMA)

    classifiers = _build_failure_classifiers()
    scored_df = materialize(
        union_all(
            fit_classifier(classifier, train_df)
            .transform(holdout_df)
            .select(
                lit(i).alias("candidate"),
                SPLIT,
                TARGET,
                positive_class_probability().alias("probability"),
            )
            for i, classifier in enumerate(classifiers.values(), 1)
        )
    )
    label = col(TARGET)
    loss = cross_entropy("probability", TARGET)
    metrics = {
        "test_windows": count_if(in_split(TEST)),
        "test_failures": count_if(in_split(TEST) & (label == 1)),
        "validation_loss": avg(when(in_split(VALIDATION), loss)),
        "test_loss": avg(when(in_split(TEST), loss)),
        "test_accuracy": avg(
            when(in_split(TEST), flag(flag(col("probability") > 0.5) == label))
        ),
    }
    auc_df = area_under_curve(
        scored_df.where(in_split(TEST)), ["candidate"], TARGET, "probability"
    )
    return (
        create_small_dataframe(
            spark, enumerate(classifiers, 1), "candidate int, family string"
        )
        .join(scored_df.groupBy("candidate").agg(*named(metrics)), "candidate", "left")
        .join(auc_df.withColumnRenamed("auc", "test_auc"), "candidate", "left")
        .fillna(0, ["test_windows", "test_failures"])
    )
