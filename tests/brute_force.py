"""Brute-force, row-by-row reference implementations of sliding windows and inference with the stored networks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tests.support import run_sql
from wearline.plans.common_sql import FORWARD_WINDOW, hours
from wearline.plans.labelling_sql import FAILURE_READINGS
from wearline.schema import SENSORS


def readings(data_dir: str) -> pd.DataFrame:
    """Load the readings ordered by machine and time, with the `failed` and `actual_rul` labels."""
    actual_rul_sql = hours(
        "datetime", f"min(datetime) FILTER (failed = 1) OVER {FORWARD_WINDOW}"
    )
    query = f"SELECT *, {actual_rul_sql} AS actual_rul FROM {FAILURE_READINGS} ORDER BY machineid, datetime"
    return run_sql(query, data_dir).to_pandas()


def windows(readings_df: pd.DataFrame, steps: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each reading's index with the sensor values of the previous `steps` readings, skipping incomplete windows."""
    for _, machine_df in readings_df.groupby("machineid"):
        values = machine_df[list(SENSORS)].to_numpy()
        for end in range(steps, len(machine_df)):
            if not np.isnan(values[end - steps : end]).any():
                yield machine_df.index[end], values[end - steps : end]


def network(data_dir: str, network_name: str) -> dict:
    return run_sql(
        f"FROM networks WHERE network = '{network_name}'", data_dir
    ).to_pylist()[0]


def output(params: dict, window: np.ndarray) -> np.ndarray:
    def apply_kernel(vector: np.ndarray, kernel_name: str) -> np.ndarray:
        return vector @ np.reshape(params[kernel_name], (len(vector), -1))

    h = c = np.zeros(len(params["lstm_bias"]) // 4)
    for reading in window:
        x = (reading - params["input_mean"]) / params["input_scale"]
        i, f, g, o = np.split(
            apply_kernel(x, "lstm_kernel")
            + apply_kernel(h, "lstm_recurrent")
            + params["lstm_bias"],
            4,
        )
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
    return (
        apply_kernel(
            np.maximum(0, apply_kernel(h, "dense_kernel") + params["dense_bias"]),
            "output_kernel",
        )
        + params["output_bias"]
    )


def scored(data_dir: str, network_name: str, output_columns: list[str]) -> pd.DataFrame:
    """Return the readings that have a complete input window, joined with the network's predictions."""
    readings_df = readings(data_dir)
    params = network(data_dir, network_name)
    predictions = {
        index: output(params, window)
        for index, window in windows(readings_df, params["steps"])
    }
    return readings_df.join(
        pd.DataFrame.from_dict(predictions, orient="index", columns=output_columns),
        how="inner",
    )
