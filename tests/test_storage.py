"""Tests for database tables, versioned tables and scratch space."""

import logging
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tests.support import at_hour, collect_rows
from wearline.operators.frames import create_small_dataframe
from wearline.schema import KEY, KEY_COLUMNS, to_ddl
from wearline.session import settings
from wearline.sources.database import URL_SETTING, Database
from wearline.sources.versioned import Days, VersionedTable
from wearline.storage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    materialize_parquet,
)

COLUMNS = {**KEY_COLUMNS, "x": "double"}


def _create_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(machine, at_hour(hour), x) for machine, hour, x in rows],
        to_ddl(COLUMNS),
    )


def test_database_write_creates_appends_and_overwrites(spark):
    database = Database.of(spark)
    first_row = (2**60, at_hour(1), None)
    second_row = (1, at_hour(2), 0.1)
    assert not database.exists("readings")
    database.write(
        create_small_dataframe(spark, [first_row], to_ddl(COLUMNS)), "readings"
    )
    database.write(
        create_small_dataframe(spark, [second_row] * 2, to_ddl(COLUMNS)), "readings"
    )
    assert collect_rows(database.read("readings", "machineid")) == [
        second_row,
        second_row,
        first_row,
    ]
    database.write(
        create_small_dataframe(spark, [second_row], to_ddl(COLUMNS)),
        "readings",
        overwrite=True,
    )
    assert collect_rows(database.read("readings", "machineid")) == [second_row]


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, monkeypatch):
    database = Database.of(spark)
    df = _create_df(spark, (1, 0, 1.0))
    original_save = DataFrameWriter.save
    database.write(df, "readings")

    def save_with_simulated_retry(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_simulated_retry)
    database.write(df, "readings")
    assert database.read("readings", "machineid").count() == 2


@pytest.mark.parametrize("name", ["", "1st", "a b", "x; DROP TABLE y", "x\n"])
def test_invalid_table_names_are_rejected(spark, name):
    database = Database(spark, "jdbc:derby:never_opened")
    with pytest.raises(ValueError, match="table name"):
        database.write(_create_df(spark), name)
    with pytest.raises(ValueError, match="table name"):
        database.read(name, "machineid")


def test_credentials_do_not_leak_into_logs_or_query_plans(
    spark, tmp_path, monkeypatch, caplog, capfd
):
    password = "made-up-for-this-test"
    monkeypatch.setenv("WEARLINE_DATABASE_PASSWORD", password)
    Database.of(spark)
    url = f"jdbc:derby:{tmp_path}/database;create=true"
    with caplog.at_level(logging.DEBUG, "wearline"), settings(
        spark, {URL_SETTING: url}
    ):
        database = Database.of(spark)
        database.write(_create_df(spark, (1, 0, 1.0)), "readings")
        database.read("readings", "machineid").explain("extended")
    assert "readings" in caplog.text
    assert password not in caplog.text + repr(database) + "".join(capfd.readouterr())


def test_versioned_upserts_are_idempotent_and_ignore_uncommitted_attempts(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), COLUMNS, KEY, upserts=True)
    assert table.read().isEmpty()
    table.commit(_create_df(spark, (1, 0, 1.0), (2, 0, 2.0)), 0)
    uncommitted_writer = _create_df(spark, (3, 0, 9.0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(
        f"{tmp_path}/version=1/attempt=changes-lost/part=2015-01"
    )
    assert table.versions() == [0]
    table.commit(_create_df(spark, (1, 0, None)), 1)
    table.commit(_create_df(spark, (1, 0, 7.0)), 1)
    assert collect_rows(table.read(), "machineid", "x") == [(1, None), (2, 2)]

    table.compact()
    table.commit(_create_df(spark, (2, 0, 5.0)), 2)
    assert collect_rows(table.read(), "machineid", "x") == [(1, None), (2, 5)]
    assert not [path for path in table.read().inputFiles() if "version=0" in path]
    assert collect_rows(table.read(before=1), "machineid", "x") == [(1, 1), (2, 2)]


def test_batch_reads_only_its_bucket_and_recent_versions_regardless_of_history_length(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), COLUMNS, KEY, time=None, upserts=True, buckets=8
    )
    table.commit(_create_df(spark, *((machine, 0, 0.0) for machine in range(40))), 0)
    table.compact(0)
    for version in range(1, 21):
        batch_df = _create_df(spark, (version, 0, 1.0))
        existing_df = table.read(before=version, near=batch_df)
        assert len(existing_df.inputFiles()) <= 4
        assert (version, 0) in collect_rows(existing_df, "machineid", "x")
        table.commit(batch_df, version)
        if version % 4 == 0:
            table.compact(version)
            table.compact(version)
            assert (
                1
                <= len(
                    list(tmp_path.glob(f"version={version}/attempt=snapshot-*/part=*"))
                )
                <= 4
            )
    assert collect_rows(table.read(), "machineid", "x") == [
        (machine, 1 <= machine <= 20) for machine in range(40)
    ]


def test_date_pruning_skips_data_without_dropping_requested_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS, KEY)
    table.commit(
        _create_df(spark, *((day, 24 * day + 23.9, 0.0) for day in range(365))), 0
    )
    requested_days = {*range(0, 60, 2), 200, 201}
    day_filter = Days(
        frozenset(date(2015, 1, 1) + timedelta(days=day) for day in requested_days)
    )
    returned_days = {
        day for (day,) in collect_rows(table.read(days=day_filter), "machineid")
    }
    assert requested_days <= returned_days <= {*range(60), 200, 201}
    assert table.read(days=Days(frozenset())).isEmpty()


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_path = Path(urlparse(create_scratch_folder(spark)).path)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert outer_path.exists() and not inner_path.exists()


def test_existing_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        materialize_parquet(spark.range(1), str(tmp_path))
