"""Tests for feature-table job guarantees beyond row contents: reports, ordering, output reuse and bounded work."""

import json

import pytest

from tests.support import assert_same_rows
from wearline.plans.signals import hourly_telemetry
from wearline.sources.fleet import Fleet


def test_hourly_output_is_readable_as_telemetry(spark, awkward, tmp_path):
    hourly_df = hourly_telemetry(spark, awkward, str(tmp_path))
    assert_same_rows(
        Fleet.open(spark, str(tmp_path)).readings, hourly_df.drop("readings")
    )
