"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import reading, write_fleet, write_table
from wearline.cli import STREAM_JOBS, get_batch_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*get_batch_jobs(), *STREAM_JOBS} <= set(capsys.readouterr().out.split())


@pytest.mark.usefixtures("spark")
def test_batch_job_accepts_parameters_as_cli_options(tmp_path):
    fleet_dir = write_fleet(
        tmp_path / "fleet",
        telemetry=[reading(1, 0, 1.0), reading(1, 1, 3.0), reading(1, 30, 5.0)],
    )
    periods = "2015-01-01,2015-01-02,2015-01-03,2015-01-04"
    path_args = [
        "--data-dir",
        fleet_dir,
        "--output",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/scaled",
    ]
    main(["standard_scale", *path_args, "--periods", periods])
    assert sorted(pq.read_table(tmp_path / "scaled")["volt"].to_pylist()) == [-1, 1, 3]
    assert (tmp_path / "out/scaling.json").exists()


@pytest.mark.usefixtures("spark")
def test_streaming_job_processes_available_input(tmp_path):
    write_table(
        tmp_path / "in/telemetry.parquet/0.parquet", "telemetry", [reading(1, 0)] * 2
    )
    path_args = [
        "--source",
        f"{tmp_path}/in",
        "--folder",
        f"{tmp_path}/job",
        "--result",
        f"{tmp_path}/clean",
    ]
    main(["stream_clean_readings", *path_args, "--compact"])
    assert pq.read_table(tmp_path / "clean").num_rows == 1
