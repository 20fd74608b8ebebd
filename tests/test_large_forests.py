"""Tests that out-of-core random forests build the same trees as MLlib and support the jobs on large fleets."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import RandomForestRegressor

from tests.support import at_hour, reading, write_fleet
from wearline.models import forest as binned
from wearline.models.descent import TreeTraversal
from wearline.models.forest import fit_forest
from wearline.plans import forests
from wearline.session import settings

ROWS = 4_000
FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture
def rows(spark):
    """Build training data with low-cardinality features, so every learner assigns each value its own bin."""
    feature_exprs = (
        "pmod(hash(id, 1), 30) AS a",
        "pmod(hash(id, 2), 11) AS b",
        "pmod(hash(id, 3), 2) AS c",
        "1 AS constant",
    )
    features_df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS machineid", "0 AS datetime", *feature_exprs
    )
    return features_df.selectExpr("*", "sin(a / 4) * b + c + sin(machineid) AS y")


@pytest.fixture
def wearing(spark, tmp_path, monkeypatch):
    """Yield a synthetic fleet above the large-fleet threshold, with voltage rising to a failure every 50 hours."""
    rng = np.random.default_rng(0)
    telemetry = [
        reading(1, hour, hour % 50 + rng.normal(100, 0.1), *rng.normal(100, 5, 3))
        for hour in range(2_000)
    ]
    failures = [(at_hour(hour), 1, "comp1") for hour in range(49, 2_000, 50)]
    monkeypatch.delattr(forests, "vectorised")
    with settings(spark, {"spark.wearline.forestRows": 1_000}):
        yield write_fleet(
            tmp_path / "fleet",
            telemetry=telemetry,
            failure_log=failures,
            machines=[(1, "model1", 5)],
        )


@pytest.mark.parametrize("bins", [None, 8])
@pytest.mark.parametrize("levels", [0, 1, 4, 6, 9])
def test_tree_traversal_matches_naive_implementation(levels, bins):
    rng = np.random.default_rng(0)
    split_feature = rng.integers(3, size=(60, 512))
    threshold = rng.integers(8, size=(60, 512))
    values = (
        rng.integers(8, size=(900, 3))
        if bins
        else rng.choice([*range(8), 2.5, np.nan, np.inf, -np.inf], (900, 3))
    )
    node = np.ones((900, 60), int)
    row = np.arange(900)[:, None]
    tree = np.arange(60)
    for _ in range(levels):
        node = 2 * node + (
            values[row, split_feature[tree, node]] > threshold[tree, node]
        )
    assert (
        np.concatenate(
            list(TreeTraversal(split_feature, threshold, levels, bins).nodes(values))
        )
        == node - 2**levels
    ).all()


def test_regression_tree_matches_mllib(rows):
    forest = fit_forest(rows, ROWS, FEATURES, "y", trees=1, depth=7)
    scored_df = forests.vectorised(
        rows.withColumn("streamed", forest.prediction()), FEATURES
    )
    mllib_model = RandomForestRegressor(
        labelCol="y", numTrees=1, maxDepth=7, bootstrap=False
    ).fit(scored_df)
    predictions = (
        mllib_model.transform(scored_df).select("streamed", "prediction").toPandas()
    )
    assert predictions.streamed.to_numpy() == pytest.approx(
        predictions.prediction.to_numpy(), abs=1e-9
    )
    assert forest.importances == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-9
    )


def test_bootstrap_samples_differ_per_tree_and_are_independent_of_partitioning_and_batching(
    rows, monkeypatch
):
    forest = fit_forest(rows, ROWS, FEATURES, "y", trees=3, depth=2)
    assert len(np.unique(forest.leaf_mean)) == 12
    monkeypatch.setattr(binned, "_HISTOGRAM_BYTES", 1)
    refitted = fit_forest(rows.repartition(3), ROWS, FEATURES, "y", trees=3, depth=2)
    assert (
        refitted.leaf_mean == pytest.approx(forest.leaf_mean)
        and (refitted.threshold == forest.threshold).all()
    )


def test_large_fleet_rul_regression_trains_without_caching(spark, wearing, tmp_path):
    predictions = forests.forest_rul_regression(
        spark, wearing, str(tmp_path / "out")
    ).toPandas()
    report = json.loads((tmp_path / "out/report.json").read_text())
    test_pdf = predictions[predictions.split == "test"]
    assert len(predictions) == 2_000 and predictions.predicted_rul.between(0, 49).all()
    assert report["test_mae_hours"] == pytest.approx(
        abs(test_pdf.predicted_rul - test_pdf.rul).mean()
    )
    assert report["test_mae_hours"] < 1
    assert next(iter(report["importances"])) == "volt" and sum(
        report["importances"].values()
    ) == pytest.approx(1)


def test_class_weighted_tree_matches_mllib(rows):
    rows = rows.selectExpr(
        "*", "int(y > 8) AS label", "if(y > 8, 6.7d, 0.53d) AS weight"
    )
    forest = fit_forest(
        rows, ROWS, FEATURES, "label", trees=1, depth=4, class_weights=(0.53, 6.7)
    )
    scored_df = forests.vectorised(
        rows.withColumn("streamed", forest.prediction()), FEATURES
    )
    expected_df = (
        DecisionTreeClassifier(weightCol="weight", maxDepth=4)
        .fit(scored_df)
        .transform(scored_df)
    )
    predictions = expected_df.select(
        "streamed", forests.positive_class_probability().alias("expected")
    ).toPandas()
    assert predictions.expected.nunique() > 3
    assert predictions.streamed.to_numpy() == pytest.approx(
        predictions.expected.to_numpy(), abs=1e-9
    )


def test_binning_accounts_for_upweighted_minority_class(rows):
    imbalanced_df = rows.selectExpr("*", "int(machineid < 10) AS label")
    forest = fit_forest(
        imbalanced_df,
        ROWS,
        ["machineid"],
        "label",
        trees=1,
        depth=1,
        class_weights=(1, 399),
    )
    assert forest.threshold[0, 1] == 9.5 and forest.leaf_mean.tolist() == [[1, 0]]


def test_large_fleet_failure_classifier_trains_without_caching(
    spark, wearing, tmp_path
):
    predictions = forests.forest_failure_classifier(
        spark, wearing, str(tmp_path / "out")
    ).toPandas()
    test_pdf = predictions[predictions.split == "test"]
    assert len(predictions) == 2_000 and predictions.probability.between(0, 1).all()
    assert (
        (test_pdf.predicted == test_pdf.failure_flag)
        .groupby(test_pdf.failure_flag)
        .mean()
        > 0.9
    ).tolist() == [True, True]
    assert np.sum(
        json.loads((tmp_path / "out/report.json").read_text())["test_confusion_matrix"]
    ) == len(test_pdf)


def test_large_fleet_feature_selection_does_not_rematerialise_rows(
    spark, wearing, monkeypatch
):
    monkeypatch.delattr(forests, "materialize")
    ranking = (
        forests.forest_feature_selection(spark, wearing).toPandas().set_index("feature")
    )
    assert set(ranking.train_rows) == {2_000} and ranking.index[0] == "volt"
    assert (
        ranking.cumulative.iloc[-1] == pytest.approx(1)
        and ranking.importance.min() == 0
    )
    assert not ranking.importance[["machineid", "age", "model1", "maint_flag"]].any()
