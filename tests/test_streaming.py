"""Each streaming job ends with what a batch over the whole input gives, despite disorder, restarts and a crash."""

import os
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import awkward_fleet, brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    at_hour,
    reading,
    collect_rows,
    run_ahead,
    run_sql,
    write_fleet,
    write_table,
)
from wearline.cli import STREAM_JOBS
from wearline.plans.alignment_sql import READINGS_AT_EVENTS
from wearline.plans.common_sql import READINGS, event_exists
from wearline.plans.features_sql import RECENT_EVENT_FLAGS
from wearline.plans.labelling_sql import RUL_LABELS
from wearline.plans.trends_sql import RESAMPLE_COUNTS
from wearline.schema import KEY, LOGS, SENSORS
from wearline.session import settings
from wearline.sources.fleet import Fleet
from wearline.sources.versioned import VersionedTable
from wearline.streaming.events import (
    DailyEventCounts,
    ReadingsAtEvents,
    RecentEventFlags,
)
from wearline.streaming.files import FileIngest
from wearline.streaming.job import COMPACT_EVERY_CONFIG_KEY, StreamJob
from wearline.streaming.labels import LabelRefresh
from wearline.streaming.readings import (
    CleanReadings,
    LatestRul,
    RollingStats,
    ZscoreAlerts,
)

STREAMED_TABLES = ["telemetry", *(log.table for log in LOGS)]


def _write_micro_batch(folder: Path, number: int, **tables: list[tuple]) -> None:
    for name in STREAMED_TABLES:
        write_table(
            folder / f"{name}.parquet/{number}.parquet", name, tables.get(name, [])
        )


@pytest.fixture(scope="module")
def replayed(spark, awkward, tmp_path_factory):
    """A job's result on the awkward fleet in two halves. The second crashes after its first commit and runs again."""
    root = tmp_path_factory.mktemp("streams")
    doomed = set()
    commit = VersionedTable.commit

    def commit_or_crash(
        table: VersionedTable, rows: DataFrame, version: int
    ) -> DataFrame:
        committed = commit(table, rows, version)
        job_folder = Path(table.folder).parent
        if job_folder in doomed:
            doomed.remove(job_folder)
            raise RuntimeError("made-up crash")
        return committed

    def replay(kind: type[StreamJob]) -> pa.Table:
        folder = root / kind.__name__
        tables = awkward_fleet.generate_tables()
        history = (
            [Fleet.open(spark, awkward)]
            if kind in (LabelRefresh, LatestRul, ZscoreAlerts)
            else []
        )

        def catch_up() -> DataFrame:
            return kind(spark, str(folder / "job"), *history).catch_up(
                Fleet.stream(spark, str(folder))
            )

        _write_micro_batch(
            folder, 0, **{name: rows[::2] for name, rows in tables.items()}
        )
        catch_up()
        _write_micro_batch(
            folder, 1, **{name: rows[1::2] for name, rows in tables.items()}
        )
        doomed.add(folder / "job")
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            catch_up()
        return catch_up().toArrow()

    kinds = [kind for kind in STREAM_JOBS.values() if kind is not FileIngest]
    with patch.object(VersionedTable, "commit", commit_or_crash), run_ahead(
        replay, kinds
    ) as wait:
        yield wait


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (CleanReadings, f"FROM {READINGS}"),
        (ReadingsAtEvents, f"SELECT DISTINCT * FROM ({READINGS_AT_EVENTS})"),
        (
            RecentEventFlags,
            f"SELECT * EXCLUDE (datetime_maint) FROM ({RECENT_EVENT_FLAGS})",
        ),
        (
            DailyEventCounts,
            f"""SELECT log_name, category, try_cast(period AS DATE) AS date, events
                FROM ({RESAMPLE_COUNTS}) WHERE grain = 'day' AND events > 0""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_the_final_table_equals_the_batch_result(replayed, awkward, kind, statement):
    assert_same_rows(replayed(kind), run_sql(statement, awkward))


def test_refreshed_labels_equal_labels_built_at_once(replayed, awkward):
    assert_same_rows(
        replayed(LabelRefresh).drop("first_rul"), run_sql(RUL_LABELS, awkward)
    )


def test_rolling_stats_count_every_reading_in_two_windows(replayed, awkward):
    rows = brute_force.readings(awkward)
    twice = pd.concat(
        rows.assign(window_end=rows.datetime.dt.ceil("h") + pd.Timedelta(hours=n))
        for n in (0, 1)
    )
    figures = {
        f"{sensor}_{figure}": (sensor, figure)
        for sensor in SENSORS
        for figure in ("mean", "std")
    }
    expected = twice.groupby(["machineid", "window_end"], as_index=False).agg(
        readings=("datetime", "size"), **figures
    )
    expected = expected.fillna({f"{sensor}_std": 0 for sensor in SENSORS}).astype(
        {"window_end": "datetime64[us]"}
    )
    assert_same_rows(replayed(RollingStats), pa.Table.from_pandas(expected))


def test_a_small_batch_upserts_its_windows_and_a_large_one_leaves_nothing_to_merge(
    spark, tmp_path
):
    job = RollingStats(spark, str(tmp_path / "job"))
    month_end = 31 * 24
    batches = [
        [reading(1, month_end + at, 2) for at in range(-10, 10)],
        [reading(1, month_end - 1.5, 8)] * 2,
        [],
        [reading(2, month_end + at) for at in range(10)] + [reading(1, month_end, 2)],
    ]
    corrected = [(1, at_hour(month_end + at), 3, 4) for at in (-1, 0)]
    for number, telemetry in enumerate(batches):
        _write_micro_batch(tmp_path, number, telemetry=telemetry)
        windows = job.catch_up(Fleet.stream(spark, str(tmp_path)))
        found = collect_rows(
            windows.where("readings > 2"),
            "machineid",
            "window_end",
            "readings",
            "volt_mean",
        )
        assert found == (corrected if number else [])
    assert job.windows.changes(1).count() == 2 and windows.count() == 21 + 11
    assert all("attempt=snapshot" in path for path in windows.inputFiles())


def test_alerts_are_raised_once_and_not_during_maintenance(replayed, awkward):
    rows = run_sql(
        f"SELECT *, {event_exists('maint_log')} AS serviced FROM {READINGS} r", awkward
    ).to_pandas()
    normal = rows[rows.datetime < "2015-09-01"][list(SENSORS)]
    scores = ((rows[list(SENSORS)] - normal.mean()) / normal.std(ddof=0)).add_suffix(
        "_z"
    )
    expected = rows[KEY].join(scores)[(scores.abs() > 3).any(axis=1) & ~rows.serviced]
    assert len(expected)
    assert_same_rows(
        replayed(ZscoreAlerts), pa.Table.from_pandas(expected, preserve_index=False)
    )


def test_the_alert_baseline_is_saved_before_the_stream_starts_and_then_kept(
    spark, awkward, empty, tmp_path
):
    learnt = ZscoreAlerts(spark, str(tmp_path), Fleet.open(spark, awkward)).baseline
    assert (tmp_path / "baseline.json").exists()
    assert (
        ZscoreAlerts(spark, str(tmp_path), Fleet.open(spark, empty)).baseline == learnt
    )


def test_live_rul_uses_the_latest_complete_readings(replayed, awkward):
    network = brute_force.network(awkward, "rul")
    expected = []
    for machine, series in (
        brute_force.readings(awkward).dropna(subset=list(SENSORS)).groupby("machineid")
    ):
        if len(window := series.tail(24)) == 24:
            (predicted,) = np.expm1(
                brute_force.output(network, window[list(SENSORS)].to_numpy())
            )
            expected.append(
                (
                    machine,
                    window.datetime.min(),
                    window.datetime.max(),
                    pytest.approx(predicted),
                )
            )
    assert (
        sorted(tuple(row.values()) for row in replayed(LatestRul).to_pylist())
        == expected
    )


def test_a_new_failure_rewrites_only_its_machine_and_those_that_borrow_from_it(
    spark, tmp_path
):
    register = write_fleet(
        tmp_path / "fleet",
        machines=[(1, "model1", 5), (2, "model1", 5), (3, "model2", 5)],
    )
    job = LabelRefresh(spark, str(tmp_path / "job"), Fleet.open(spark, register))
    telemetry = [reading(machine, at) for machine in (1, 2, 3) for at in range(4)]
    _write_micro_batch(
        tmp_path,
        0,
        telemetry=telemetry,
        failure_log=[(at_hour(0), 1, "comp1"), (at_hour(3), 3, "comp1")],
    )
    job.catch_up(Fleet.stream(spark, str(tmp_path)))
    _write_micro_batch(tmp_path, 1, failure_log=[(at_hour(3), 1, "comp1")])
    labels = job.catch_up(Fleet.stream(spark, str(tmp_path)))
    assert collect_column(labels, "first_rul") == [0] * 8 + [3, 2, 1, 0]
    assert collect_column(labels, "rul") == [0, 2, 1, 0] + [0.75] * 4 + [3, 2, 1, 0]
    assert collect_column(job.labels.changes(1), "machineid") == [1] * 3 + [2] * 4


def test_files_that_look_ever_older_all_land_once_and_the_job_compacts_itself(
    spark, tmp_path
):
    with settings(spark, {COMPACT_EVERY_CONFIG_KEY: 2}):
        for number in range(5):
            _write_micro_batch(
                tmp_path, number, telemetry=[reading(1, number), reading(1, 0)]
            )
            file = tmp_path / f"telemetry.parquet/{number}.parquet"
            os.utime(file, (0, file.stat().st_mtime - number * 365 * 86_400))
            landed = CleanReadings(spark, str(tmp_path / "job")).catch_up(
                Fleet.stream(spark, str(tmp_path))
            )
            assert collect_column(landed, "datetime") == [
                at_hour(at) for at in range(number + 1)
            ]
            assert len(landed.inputFiles()) <= 2
