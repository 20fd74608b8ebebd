"""Tests for the learning algorithms on small inputs with known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, at_hour, reading, collect_rows, write_fleet
from wearline.models.autoregression import fit_autoregression
from wearline.models.isolation import IsolationForest
from wearline.plans.anomalies import isolation_anomalies
from wearline.plans.forests import select_by_importance
from wearline.schema import KEY
from wearline.session import settings


def test_excludes_feature_that_crosses_cumulative_importance_threshold():
    importances = {"a": 0.6, "b": 0.3, "c": 0.095, "maint_flag": 0.005}
    assert select_by_importance(importances) == ["a", "b", "maint_flag"]


def test_autoregression_recovers_linear_relationship_despite_constant_sensor():
    windows = np.random.default_rng(0).normal(1_000, 5, (300, 2, 3))
    windows[:, :, 2] = 6.1
    targets = np.stack(
        [
            0.5 * windows[:, 1, 0] + 7,
            windows[:, 0, 0] - windows[:, 1, 1],
            windows[:, 1, 2],
        ],
        axis=1,
    )
    augmented_matrix = np.hstack([np.ones((300, 1)), windows.reshape(300, -1), targets])
    gram_matrix = augmented_matrix.T @ augmented_matrix
    full_model, ar1_model = (
        fit_autoregression(name, gram_matrix, 3)
        for name in ("history of all sensors", "own last value")
    )
    assert full_model.predict(windows) == pytest.approx(targets, abs=1e-6)
    assert np.flatnonzero(np.array(ar1_model.weights)[:, 1]).tolist() == [0, 5]


def test_flags_exactly_five_percent_when_top_anomaly_scores_tie(spark, tmp_path):
    rng = np.random.default_rng(0)
    telemetry = [reading(1, hour, *rng.normal(100, 5, 4)) for hour in range(1_880)]
    telemetry += [reading(2, hour, 0) for hour in range(120)]
    for name, rows, num_partitions in (
        ("forward", telemetry, 8),
        ("backward", telemetry[::-1], 3),
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            result = isolation_anomalies(
                spark, write_fleet(tmp_path / name, telemetry=rows)
            )
            assert collect_rows(result.where("anomaly_flag = 1"), *KEY) == [
                (2, at_hour(hour)) for hour in range(100)
            ]


def _make_feature_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id AS machineid",
        "0 AS datetime",
        "if(id < 3, 9, sin(id)) AS a",
        "if(id = 5, NULL, cos(id * 1.7)) AS b",
        "1 AS constant",
    )


def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(spark):
    df = _make_feature_df(spark, 3_000)
    features = ["a", "b", "constant"]
    scored_table = IsolationForest.fit(df, features).transform(df).toArrow()
    assert_same_rows(
        IsolationForest.fit(df.repartition(3), features).transform(df), scored_table
    )
    scores = scored_table.to_pandas().set_index("machineid").score
    assert set(scores.nlargest(3).index) == {0, 1, 2}
    assert scores.index[scores.isna()].tolist() == [5]


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (1, [(0.5,)]), (2, [(0.5,), (0.5,)])]
)
def test_isolation_forest_handles_empty_and_tiny_inputs(spark, rows, expected):
    df = _make_feature_df(spark, rows)
    assert (
        collect_rows(
            IsolationForest.fit(df, ["a", "b"])
            .transform(df)
            .select(F.round("score", 9))
        )
        == expected
    )
