"""Tests that labelling materialises each value once and does not shuffle the readings afterwards."""

import pyarrow.parquet as pq
import pytest

from tests.support import TINY_SEGMENTS_CONF, collect_column, reading, write_fleet
from wearline.operators.labels import look_ahead
from wearline.session import settings
from wearline.sources.fleet import Fleet


@pytest.mark.parametrize("cuts", [{}, TINY_SEGMENTS_CONF], ids=["whole", "cut"])
def test_backfilled_values_are_stored_once(spark, tmp_path, cuts):
    telemetry = [
        reading(1, hour, None if 10 <= hour < 50 else hour) for hour in range(60)
    ]
    fleet = Fleet.open(spark, write_fleet(tmp_path, telemetry=telemetry))
    with settings(spark, cuts):
        backfilled_df = look_ahead(
            fleet.series(fleet.segments()), fleet.segments(), [], ["volt"], store=True
        )
    assert collect_column(backfilled_df, "volt") == [
        *range(10),
        *[50] * 40,
        *range(50, 60),
    ]
    stored_pdf = pq.read_table(
        [path.removeprefix("file://") for path in backfilled_df.inputFiles()]
    ).to_pandas()
    assert stored_pdf.filter(like="volt").count(axis=1).max() == 1
