"""Tests that long series are distributed across tasks and that segmenting them does not change results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
    stddev_samp,
    zeroifnull,
)

from tests.support import assert_same_rows
from wearline.functions import moments
from wearline.operators.frames import (
    deduplicate_with_counts,
    expand_duplicates,
    filter_by_machines,
)
from wearline.operators.running import (
    RunningMoments,
    LastNonNull,
    RunningSum,
    with_row_numbers,
    select_by_row_number,
    with_running_aggregates,
)
from wearline.operators.segments import IS_OVERLAP, SEGMENT_ROWS_SETTING, Segments
from wearline.session import settings

ROWS = 240_000


def _make_skewed_fleet(spark, hot_key_time_expr: str):
    """Build a skewed DataFrame in which machine 0 holds a third of the rows."""
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 499) AS machineid",
        f"if(id % 3 = 0, {hot_key_time_expr}, id) AS datetime",
    )


def _max_group_size(df, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "rig_time", ["id", "if(id < 3000, id * 1000000, id)"], ids=["steady", "burst"]
)
def test_skewed_key_is_split_across_tasks(spark, rig_time):
    df = _make_skewed_fleet(spark, rig_time)
    segments = Segments.plan(df)
    assert segments.long_keys == {"machineid": [0]}
    assert not segments.crowded
    assert _max_group_size(segments.assign(df), *segments.partition) < ROWS / 16
    assert _max_group_size(segments.spread(df), spark_partition_id()) < ROWS / 4


def test_lightly_duplicated_rows_are_deduplicated_within_segments(spark):
    df = _make_skewed_fleet(spark, "id div 9")
    segments = Segments.plan(df)
    assert segments.is_cut and not segments.crowded
    assert_same_rows(segments.distinct(df).select(*df.columns), df.distinct())


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark):
    df = _make_skewed_fleet(spark, "7")
    segments = Segments.plan(df)
    assert segments.crowded
    assert segments.distinct(df).count() == ROWS * 2 // 3 + 1


def test_heavily_duplicated_rows_are_expanded_across_tasks(spark):
    expanded_df = expand_duplicates(
        deduplicate_with_counts(spark.range(ROWS).select(lit(1).alias("machineid")))
    )
    assert (
        expanded_df.select("copy_no").distinct().count() == expanded_df.count() == ROWS
    )
    assert _max_group_size(expanded_df, spark_partition_id()) < ROWS / 3


def test_filter_by_machines_distributes_skewed_key_without_aqe(spark):
    df = _make_skewed_fleet(spark, "id")
    machines_df = spark.range(0, 600, 2).toDF("machineid")
    counts_df = df.groupBy("machineid").agg(count("*").alias("readings"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        filtered_df = filter_by_machines(df, machines_df, counts_df)
        assert _max_group_size(filtered_df, spark_partition_id()) < ROWS / 4
        assert_same_rows(filtered_df, df.where("machineid % 2 = 0"))


def test_balanced_fleet_is_not_segmented(spark):
    assert not Segments.plan(
        spark.range(ROWS).selectExpr("id % 50 AS machineid", "id AS datetime")
    ).is_cut


def test_running_sum_across_thousands_of_segments(spark):
    df = spark.range(60_000).selectExpr("0 AS machineid", "id AS datetime")
    with settings(spark, {SEGMENT_ROWS_SETTING: 6}):
        segments = Segments.plan(df)
    counts_df = with_running_aggregates(
        df, segments, {"before": RunningSum(lit(1))}, inclusive=False
    )
    assert segments.most_cuts == 9_999
    assert counts_df.where("before = datetime").count() == 60_000


@pytest.fixture
def gappy(spark):
    """Return two long series and a short one, with runs of nulls longer than a segment."""
    value_expr = "if(id % 31 < 19, NULL, 1e6 + id * 37 % 11)"
    return spark.range(130).selectExpr(
        "if(id < 5, 9, id % 2) AS machineid", "id AS datetime", f"{value_expr} AS x"
    )


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize(("descending", "inclusive"), [(False, True), (True, False)])
def test_running_aggregates_match_unsegmented_window(gappy, descending, inclusive):
    x = col("x")
    aggs = {
        "total": RunningSum(x),
        "nearest": LastNonNull(x),
        "spread": RunningMoments(x),
    }
    actual = with_running_aggregates(
        gappy, Segments.plan(gappy), aggs, descending=descending, inclusive=inclusive
    )
    window = Window.partitionBy("machineid").orderBy(
        desc("datetime") if descending else "datetime"
    )
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    expected = {
        "total": zeroifnull(F.sum(x).over(window)),
        "nearest": last(x, ignorenulls=True).over(window),
        "spread": zeroifnull(stddev_samp(x).over(window)),
    }
    assert_same_rows(
        actual.withColumn("spread", moments.sample_stddev(actual.spread)),
        gappy.withColumns(expected),
    )


@pytest.mark.usefixtures("tiny_segments")
def test_lookback_spans_short_and_empty_segments(gappy):
    segments = Segments.plan(gappy)
    non_null_df = gappy.dropna()

    def with_lookback(df, window):
        return df.withColumn(
            "earlier", collect_list("datetime").over(window.rowsBetween(-7, -1))
        )

    actual = with_lookback(
        segments.with_history(non_null_df, 7), segments.window()
    ).where(~col(IS_OVERLAP))
    expected = with_lookback(
        non_null_df, Window.partitionBy("machineid").orderBy("datetime")
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_global_row_numbers_are_assigned_in_order_across_tasks(spark):
    numbered_df = with_row_numbers(
        spark.range(50_000).selectExpr("id * 7919 % 50000 AS x"),
        ["x"],
        "row_no",
        start=0,
    )
    assert numbered_df.toArrow()["row_no"].to_pylist() == list(range(50_000))
    assert numbered_df.where("x <> row_no").isEmpty()
    assert _max_group_size(numbered_df, spark_partition_id()) < 50_000 / 8


@pytest.mark.parametrize("size", [0, 10, 50_000])
def test_select_by_row_number(spark, size):
    df = spark.range(size).selectExpr(f"id * 7919 % {size or 1} AS x")
    row_numbers = [-1, 0, 9, 9, 31_234, 49_999, 50_000]
    actual = select_by_row_number(df, ["x"], row_numbers, "row_no").collect()
    assert sorted(map(tuple, actual)) == [
        (number, number) for number in sorted(set(row_numbers)) if 0 <= number < size
    ]
