"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from wearline.functions import numbers, times
from wearline.operators.frames import create_small_dataframe


def _apply_to_cases(spark, function, cases: dict, dtype: str = "string") -> dict:
    df = create_small_dataframe(spark, zip(cases), f"x {dtype}")
    return dict(
        zip(cases, df.select(function(col("x"))).toArrow()[0].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    ("function", "in_spring", "before_1970"),
    [
        (times.hour_floor, datetime(2015, 3, 8, 2), datetime(1969, 12, 31, 23)),
        (times.hour_ceiling, datetime(2015, 3, 8, 3), datetime(1970, 1, 1)),
        (times.clock_label, "02:30", "23:59"),
        (times.month_label, "2015-03", "1969-12"),
        (lambda x: times.hours_between(times.hour_floor(x), x), 0.5, 3_599.5 / 3_600),
    ],
)
def test_time_functions_ignore_session_time_zone_dst_gap(
    spark, function, in_spring, before_1970
):
    cases = {
        datetime(2015, 3, 8, 2, 30): in_spring,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): before_1970,
    }
    assert _apply_to_cases(spark, function, cases, "timestamp_ntz") == cases


def test_huber_and_cross_entropy_losses(spark):
    huber_cases = {0.5: 0.125, -2.0: 1.5}
    assert _apply_to_cases(spark, numbers.huber, huber_cases, "double") == huber_cases
    cross_entropy_cases = {0.0: pytest.approx(0.693147), 1_000.0: 0, -1_000.0: 1_000}
    assert (
        _apply_to_cases(
            spark,
            lambda x: numbers.cross_entropy_with_logits(x, lit(1)),
            cross_entropy_cases,
            "double",
        )
        == cross_entropy_cases
    )
