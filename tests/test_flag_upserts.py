"""Tests that new readings are merged with stored flags in the same shuffle that computes their flags."""

from tests.support import collect_column, at_hour
from wearline.sources.versioned import VersionedTable
from wearline.streaming.events import RecentEventFlags


def test_upserts_late_events_and_duplicate_readings_without_separate_merge(
    spark, tmp_path, monkeypatch
):
    job = RecentEventFlags(spark, str(tmp_path))
    merged_tables = []
    original_merge = VersionedTable._merge
    monkeypatch.setattr(
        VersionedTable,
        "_merge",
        lambda table, *args: merged_tables.append(table)
        or original_merge(table, *args),
    )
    batches = [
        [(hour, None) for hour in (0, 5, 5, 17, 18)],
        [(5, "error")],
        [(5, None), (6, None), (18, None)],
    ]
    for version, batch in enumerate(batches):
        rows = [(1, at_hour(hour), log_name) for hour, log_name in batch]
        job.apply(
            spark.createDataFrame(
                rows, "machineid bigint, datetime timestamp_ntz, log_name string"
            ),
            version,
        )
    assert job.flags not in merged_tables
    assert [job.flags.changes(version).count() for version in range(3)] == [4, 2, 1]
    assert collect_column(job.result(), "error_flag") == [0, 1, 1, 1, 0]
