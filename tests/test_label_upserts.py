"""Tests that each batch sorts its machines' readings once to compute both summaries and labels."""

from tests.support import collect_column, at_hour, reading, write_fleet
from wearline.sources.fleet import Fleet
from wearline.streaming import labels


def test_look_ahead_is_called_once_per_batch(spark, tmp_path, monkeypatch):
    calls, original_look_ahead = [], labels.look_ahead
    monkeypatch.setattr(
        labels,
        "look_ahead",
        lambda *args, **kwargs: calls.append(1) or original_look_ahead(*args, **kwargs),
    )
    job = labels.LabelRefresh(
        spark,
        str(tmp_path / "job"),
        Fleet.open(spark, write_fleet(tmp_path / "register")),
    )
    for version, (hours, failure_hour) in enumerate(
        [((0, 1, 2, 3), 2), ((3, 4, 6), 6)]
    ):
        tables = {
            "telemetry": [reading(1, hour) for hour in hours],
            "failure_log": [(at_hour(failure_hour), 1, "comp1")],
        }
        job.apply(
            job.prepare(
                Fleet.open(spark, write_fleet(tmp_path / str(version), **tables))
            ),
            version,
        )
    assert len(calls) == 2
    assert collect_column(job.result(), "rul") == [2, 1, 0, 3, 2, 0]
    assert job.labels.changes(1).count() == 3
