"""Tests that scores are written by the tasks that computed them, with no extra shuffle."""

import pytest

from tests.support import assert_same_rows, get_physical_plan
from wearline.operators.segments import Segments
from wearline.sources.scores import Selection, read_scores, write_scores


@pytest.mark.parametrize("machine", ["id % 500", "IF(id % 2 = 0, 7, id % 500)"])
def test_repartitioned_scores_are_written_to_few_files_without_extra_shuffle(
    spark, tmp_path, monkeypatch, machine
):
    time_expr = "TIMESTAMP_NTZ '2015-01-01' + make_dt_interval(0, 0, 0, id) AS datetime"
    df = spark.range(40_000).selectExpr(f"{machine} AS machineid", time_expr)
    segments = Segments.plan(df)
    plans = []
    original_sort = type(df).sortWithinPartitions

    def capture_plan_and_sort(input_df, *columns):
        plans.append(get_physical_plan(input_df))
        return original_sort(input_df, *columns)

    monkeypatch.setattr(type(df), "sortWithinPartitions", capture_plan_and_sort)
    stored_df = write_scores(
        segments.spread(df).select(*df.columns), str(tmp_path / "scores"), segments
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert len(stored_df.inputFiles()) <= segments.tasks + segments.most_cuts
    assert_same_rows(stored_df, df)
    assert_same_rows(
        read_scores(spark, str(tmp_path / "scores"), Selection([7, 9])),
        df.where("machineid IN (7, 9)"),
    )
