"""Tests that classifiers can score rows regardless of earlier queries in the Spark session."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import at_hour, reading, collect_rows, write_fleet
from wearline.plans.forests import (
    fit_classifier,
    positive_class_probability,
    vectorised,
)
from wearline.plans.next_reading_models import failure_window_models


@pytest.fixture
def observed(spark):
    """Return the Spark session after running a query with an `Observation`."""
    spark.range(1).observe(Observation(), count("*")).collect()
    return spark


def test_random_forest_scores_after_observed_query(observed):
    df = vectorised(
        observed.range(40, numPartitions=1).selectExpr(
            "id % 2 AS label", "id % 2 AS x"
        ),
        ["x"],
    )
    scored_df = fit_classifier(
        RandomForestClassifier(numTrees=2, seed=0), df
    ).transform(df)
    assert set(scored_df.select("label", positive_class_probability()).collect()) == {
        (0, 0),
        (1, 1),
    }


def test_all_failure_models_score_after_observed_query(observed, tmp_path):
    hours = [*range(100), *range(8_000, 8_044)]
    telemetry = [reading(1, hour, hour % 10 + hour % 7 / 100) for hour in hours]
    failures = [(at_hour(hour), 1, "comp1") for hour in hours if hour % 10 == 0]
    result = failure_window_models(
        observed, write_fleet(tmp_path, telemetry=telemetry, failure_log=failures)
    )
    assert collect_rows(result, "candidate", "test_windows", "test_failures") == [
        (1, 20, 2),
        (2, 20, 2),
        (3, 20, 2),
    ]
