"""Random forests on individual readings: RUL regression, feature selection and failure classification."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, when, zeroifnull

from wearline.functions.numbers import SEED, cross_entropy, flag
from wearline.models.forest import DEPTHS, fit_forest
from wearline.models.isolation import IsolationForest
from wearline.operators.events import attach_flags
from wearline.operators.frames import create_small_dataframe
from wearline.operators.labels import RUL
from wearline.operators.metrics import classification_report
from wearline.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    Periods,
    in_split,
    split_by_hash,
    split_by_dates,
)
from wearline.plans.anomalies import (
    ANOMALY_FLAG,
    ISOLATION_FEATURES,
    with_feature_anomalies,
)
from wearline.plans.correlations import with_interaction_features
from wearline.plans.datasets import CALENDAR_YEAR
from wearline.plans.features import asof_features
from wearline.plans.labelling import build_rul_labels
from wearline.schema import ERRORS, FAILURES, KEY, MAINTENANCE, MODELS, SENSORS
from wearline.sources.fleet import Fleet
from wearline.storage import (
    materialize,
    resolve_output_folder,
    report,
    create_scratch_folder,
    scratch_scope,
)

CANDIDATE_FEATURES = (*ISOLATION_FEATURES, *MODELS, ANOMALY_FLAG)
ALWAYS_SELECTED = (MAINTENANCE.flag, ERRORS.flag)
CUMULATIVE_IMPORTANCE_THRESHOLD = 0.99
# These depths gave the lowest held-out error on a fleet of 700,000 readings. Deeper trees overfitted.
REGRESSION_DEPTH = 10
RANKING_DEPTH = 4
FOREST_ROWS_SETTING = "spark.wearline.forestRows"
# At this row count, MLlib caches about 500 MB for 100 trees.
_MAX_CACHED_ROWS = 1_000_000


def vectorised(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into the `features` vector column that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def positive_class_probability() -> Column:
    """Return an MLlib classifier's probability of class 1, or 0 if that class was absent from the training data."""
    return zeroifnull(get(vector_to_array("probability"), 1))


def fit_classifier(classifier: Estimator, train_df: DataFrame) -> Model:
    """Fit an MLlib classifier, dropping any training summary by saving and reloading the model.

    The summary references the SparkSession, which cannot be serialized to tasks once it has observed a query.
    """
    spark = train_df.sparkSession
    model = classifier.fit(train_df)
    if not getattr(model, "hasSummary", False):
        return model
    with scratch_scope(spark):
        path = f"{create_scratch_folder(spark)}/model"
        model.write().session(spark).save(path)
        return type(model).read().session(spark).load(path)


def _exceeds_cache_limit(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count is too large for MLlib to cache, so `fit_forest` should stream the rows instead."""
    return rows > int(spark.conf.get(FOREST_ROWS_SETTING, None) or _MAX_CACHED_ROWS)


def _fit_rul_forest(
    df: DataFrame, features: Sequence[str], trees: int, depth: int
) -> RandomForestRegressionModel:
    regressor = RandomForestRegressor(
        labelCol=RUL.hours,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    return regressor.fit(vectorised(df, features))


def _sort_by_importance(
    features: Sequence[str], importances: Sequence[float]
) -> dict[str, float]:
    return dict(
        sorted(
            zip(features, map(float, importances), strict=True),
            key=lambda item: (-item[1], item[0]),
        )
    )


def select_by_importance(ranked: Mapping[str, float]) -> list[str]:
    """Select the top features whose cumulative importance is at most 99%, plus those in `ALWAYS_SELECTED`.

    `ranked` must be sorted by descending importance.
    """
    totals = zip(ranked, accumulate(ranked.values()), strict=True)
    return [
        feature
        for feature, total in totals
        if total <= CUMULATIVE_IMPORTANCE_THRESHOLD or feature in ALWAYS_SELECTED
    ]


def build_candidate_features(
    fleet: Fleet, periods: Periods
) -> tuple[DataFrame, IsolationForest]:
    """Return the as-of feature table, with its anomaly flag and date-based split, and the fitted isolation forest.

    The result can be scanned repeatedly. Labelling has already materialized most of its columns, and for a large fleet
    recomputing the rest on demand is cheaper than materializing the whole table two more times.
    """
    features_df = asof_features(fleet)
    maybe_materialize = (
        (lambda rows: rows)
        if _exceeds_cache_limit(fleet.spark, fleet.segments().total)
        else materialize
    )
    features_df = maybe_materialize(features_df)
    forest = IsolationForest.fit(features_df, ISOLATION_FEATURES)
    return (
        maybe_materialize(
            split_by_dates(with_feature_anomalies(features_df, forest), periods)
        ),
        forest,
    )


def rank_features(
    rows: DataFrame, trees: int = 40, depth: int = RANKING_DEPTH
) -> tuple[dict[str, float], int]:
    """Return the candidate features' RUL importances, in descending order, and the number of complete training rows."""
    # Skip the null check on the anomaly flag: it is never null, and checking it would make the count score every row.
    train_df = rows.where(in_split(TRAIN)).dropna(
        subset=[*ISOLATION_FEATURES, *MODELS, RUL.hours]
    )
    n_train = train_df.count()
    if not n_train:
        return (
            _sort_by_importance(CANDIDATE_FEATURES, [0] * len(CANDIDATE_FEATURES)),
            n_train,
        )
    if _exceeds_cache_limit(rows.sparkSession, n_train) and depth in DEPTHS:
        importances = fit_forest(
            train_df, n_train, CANDIDATE_FEATURES, RUL.hours, trees, depth
        ).importances
    else:
        importances = _fit_rul_forest(
            train_df, CANDIDATE_FEATURES, trees, depth
        ).featureImportances.toArray()
    return _sort_by_importance(CANDIDATE_FEATURES, importances), n_train


def forest_feature_selection(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = CALENDAR_YEAR,
    depth: int = RANKING_DEPTH,
) -> DataFrame:
    """Rank the as-of features by random-forest importance for RUL, and select up to 99% cumulative importance."""
    candidates_df, _ = build_candidate_features(Fleet.open(spark, data_dir), periods)
    ranked, n_train = rank_features(candidates_df, depth=depth)
    selected = select_by_importance(ranked)
    rows = [
        (feature, n_train, ranked[feature], rank, cumulative, int(feature in selected))
        for rank, (feature, cumulative) in enumerate(
            zip(ranked, accumulate(ranked.values()), strict=True), 1
        )
    ]
    schema = "feature string, train_rows bigint, importance double, place int, cumulative double, selected int"
    return create_small_dataframe(spark, rows, schema)


def forest_rul_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = 20,
    depth: int = REGRESSION_DEPTH,
) -> DataFrame:
    """Predict RUL in hours from each reading's sensor values and interaction features, training on a random 80% split.

    Reports the feature importances and the test MAE. Predictions are null if the training set is empty.
    """
    complete_df = build_rul_labels(Fleet.open(spark, data_dir), *SENSORS).dropna()
    df, features = with_interaction_features(materialize(split_by_hash(complete_df)))
    train_df = df.where(in_split(TRAIN))
    columns = [*KEY, SPLIT, RUL.hours]
    n_train = train_df.count()
    if not n_train:
        return df.select(*columns, lit(None).cast("double").alias("predicted_rul"))

    if _exceeds_cache_limit(spark, n_train) and depth in DEPTHS:
        forest = fit_forest(train_df, n_train, features, RUL.hours, trees, depth)
        scored_df = df.withColumn("predicted_rul", forest.prediction())
        importances = forest.importances
    else:
        forest = _fit_rul_forest(train_df, features, trees, depth).setPredictionCol(
            "predicted_rul"
        )
        scored_df = forest.transform(vectorised(df, features))
        importances = forest.featureImportances.toArray()
    predictions_df = scored_df.select(*columns, "predicted_rul")
    (mae,) = (
        predictions_df.where(in_split(TEST))
        .agg(avg(F.abs(col("predicted_rul") - col(RUL.hours))))
        .first()
    )
    report(
        spark,
        resolve_output_folder(spark, output),
        importances=_sort_by_importance(features, importances),
        test_mae_hours=mae,
    )
    return predictions_df


def forest_failure_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = 100,
    depth: int = 6,
) -> DataFrame:
    """Classify readings as failure or normal from their four sensor values, using balanced class weights.

    Trees are kept shallow because deep ones would overfit, isolating each rare failure in its own leaf. Reports the
    test confusion matrix (rows are true labels), precision, recall and F1. Probabilities are null if the training set
    is empty.
    """
    fleet = Fleet.open(spark, data_dir)
    label = col(FAILURES.flag)
    df = materialize(
        split_by_hash(attach_flags(fleet.readings.dropna(), fleet.logs(FAILURES)))
    )
    train_df = df.where(in_split(TRAIN))
    columns = [*KEY, SPLIT, FAILURES.flag]
    n_train, n_pos = train_df.agg(count("*"), F.sum(label)).first()
    if not n_train:
        return df.select(
            *columns,
            lit(None).cast("double").alias("probability"),
            lit(0).alias("predicted"),
        )

    if _exceeds_cache_limit(spark, n_train) and depth in DEPTHS:
        weights = tuple(
            n_train / (2 * max(class_count, 1))
            for class_count in (n_train - n_pos, n_pos)
        )
        features_per_node = math.ceil(math.sqrt(len(SENSORS))) if trees > 1 else None
        options = {"features_per_node": features_per_node, "class_weights": weights}
        scored_df = df
        probability = fit_forest(
            train_df, n_train, SENSORS, FAILURES.flag, trees, depth, **options
        ).prediction()
    else:
        weighted_df = train_df.withColumn(
            "weight", n_train / (2 * when(label == 1, n_pos).otherwise(n_train - n_pos))
        )
        forest = RandomForestClassifier(
            labelCol=FAILURES.flag,
            weightCol="weight",
            numTrees=trees,
            maxDepth=depth,
            seed=SEED,
        )
        scored_df = fit_classifier(forest, vectorised(weighted_df, SENSORS)).transform(
            vectorised(df, SENSORS)
        )
        probability = positive_class_probability()
    predictions_df = scored_df.select(*columns, probability.alias("probability"))
    predictions_df = predictions_df.withColumn(
        "predicted", flag(col("probability") > 0.5)
    )

    loss = cross_entropy("probability", label)
    metrics = classification_report(
        predictions_df.where(in_split(TEST)), FAILURES.flag, "predicted", loss
    ).collect()
    by_label = {row.label: row.asDict() for row in metrics}
    (negatives, tn), (positives, tp) = (
        (by_label[k]["support"], by_label[k]["correct"]) for k in "01"
    )
    confusion_matrix = [[tn, negatives - tn], [positives - tp, tp]]
    report(
        spark,
        resolve_output_folder(spark, output),
        test_confusion_matrix=confusion_matrix,
        test_classes=by_label,
    )
    return predictions_df
