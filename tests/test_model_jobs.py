"""Tests that training jobs on the sample fleet beat simple baselines on held-out data and save their models."""

import inspect
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from wearline.operators.windows import batch_to_windows
from wearline.plans import anomalies, forests, next_reading_models
from wearline.plans.common_sql import event_exists
from wearline.plans.datasets_sql import (
    FORECAST_SEQUENCES,
    PAST_ONLY_TRAINING_SET,
    RUL_TRAINING_SET,
    STANDARD_SCALE,
    windows,
)
from wearline.plans.features_sql import ASOF_FEATURE_TABLE
from wearline.plans.labelling_sql import RUL_LABELS
from wearline.schema import KEY, SENSORS, TABLES, TIME

RUL_INPUTS = [*SENSORS, "age", "hours_to_next_maint", "hours_to_next_error"]


def _read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def _read_evaluation(output_dir: Path, split: str) -> dict:
    return next(
        metrics
        for metrics in _read_report(output_dir)["evaluation"]
        if metrics["split"] == split
    )


def _mean_huber_loss(error) -> float:
    return np.where(abs(error) <= 1, error**2 / 2, abs(error) - 0.5).mean()


def _reference_huber_loss(model, query: str, split: str, data_dir: str) -> float:
    """Compute the model's mean Huber loss on windows built by a reference SQL query."""
    (batch,) = (
        run_sql(f"FROM ({query}) WHERE split = '{split}'", data_dir)
        .combine_chunks()
        .to_batches()
    )
    return _mean_huber_loss(
        model.predict(batch_to_windows(batch))[:, 0] - batch["target"].to_numpy()
    )


def _write_filtered_fleet(source: str, target: Path, condition: str) -> str:
    """Copy a fleet dataset, keeping only the readings and events that match a SQL condition."""
    target.mkdir()
    for table_name, columns in TABLES.items():
        table = run_sql(
            f"FROM {table_name} WHERE {condition if TIME in columns else 'true'}",
            source,
        )
        pq.write_table(table, target / f"{table_name}.parquet")
    return str(target)


def _assert_matches_sql(actual: pd.DataFrame, query: str, data_dir: str) -> None:
    """Assert that `actual` matches the non-empty query result, comparing only the columns the query returns."""
    expected = run_sql(query, data_dir)
    assert expected.num_rows
    assert_same_rows(
        pa.Table.from_pandas(actual, expected.schema, preserve_index=False), expected
    )


def _standardised_distance(features):
    return np.sqrt((((features - features.mean()) / features.std()) ** 2).sum(axis=1))


def test_all_failure_models_rank_failure_windows_higher(spark, sample):
    metrics = next_reading_models.failure_window_models(spark, sample).toPandas()
    assert sorted(metrics.candidate) == [1, 2, 3] and metrics.family.nunique() == 3
    assert (metrics.test_auc > 0.75).all() and np.isfinite(metrics.test_loss).all()
    labelled_query = f"SELECT *, {event_exists('failure_log')}::INT AS target FROM ({STANDARD_SCALE}) r"
    test_query = f"SELECT target FROM {windows(labelled_query, SENSORS, 24)} WHERE split = 'test'"
    y_true = run_sql(test_query, sample).to_pandas().target
    assert set(zip(metrics.test_windows, metrics.test_failures, strict=True)) == {
        (len(y_true), y_true.sum())
    }
    # Each misclassification has a log loss of at least ln 2. The best model must beat always predicting the base rate.
    assert (metrics.test_accuracy > 0.9).all() and (
        metrics.test_loss >= (1 - metrics.test_accuracy) * np.log(2)
    ).all()
    assert (
        metrics.test_loss.min()
        < -np.log(np.where(y_true, y_true.mean(), 1 - y_true.mean())).mean()
    )


def test_feature_selection_importances_sum_to_one(spark, awkward):
    ranking = forests.forest_feature_selection(spark, awkward).toPandas()
    features = run_sql(
        f"FROM ({ASOF_FEATURE_TABLE}) WHERE datetime < '2015-09-01'", awkward
    ).to_pandas()
    assert set(ranking.train_rows) == {
        len(features.dropna(subset=[*SENSORS, "age", "rul"]))
    }
    assert (
        ranking.place.tolist() == list(range(1, 19))
        and ranking.importance.is_monotonic_decreasing
    )
    assert ranking.cumulative.iloc[-1] == pytest.approx(1)
    assert ranking.importance[ranking.feature == "model1"].item() == 0


def test_isolation_forest_on_all_features_flags_minority_of_rows(spark, sample):
    scored_pdf = anomalies.isolation_feature_anomalies(spark, sample).toPandas()
    scored_pdf = scored_pdf.merge(
        run_sql(ASOF_FEATURE_TABLE, sample).to_pandas(), how="outer", on=KEY
    )
    features = scored_pdf[list(anomalies.ISOLATION_FEATURES)]
    assert (scored_pdf.scored == features.notna().all(axis=1)).all()
    assert 0 < scored_pdf.anomaly_flag.sum() < scored_pdf.scored.sum() / 2
    assert scored_pdf.score.corr(_standardised_distance(features.dropna())) > 0.6
