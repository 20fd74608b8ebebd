"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wearline.functions import named
from wearline.functions.numbers import huber, divide_or_zero
from wearline.operators.running import RunningSum, with_running_aggregates
from wearline.operators.segments import Segments


def error_measures(error: Column) -> list[Column]:
    """Build the `n`, `mae`, `mse` and `huber_loss` aggregates for a prediction error column."""
    losses = {"mae": F.abs(error), "mse": error * error, "huber_loss": huber(error)}
    return named(
        {"n": count(error), **{name: avg(loss) for name, loss in losses.items()}}
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, loss: Column
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each binary `label` (0 and 1), plus macro and weighted averages.

    Every row also includes the overall accuracy and the mean of `loss` as `cross_entropy`.
    """
    actual = col(label_col)
    predicted = col(prediction_col)
    class_counts = [
        struct(
            count_if(actual == label).alias("support"),
            count_if(predicted == label).alias("predicted"),
            count_if((actual == label) & (predicted == label)).alias("correct"),
        )
        for label in (0, 1)
    ]
    overall_metrics = {
        "accuracy": avg((actual == predicted).cast("int")),
        "cross_entropy": avg(loss),
    }
    per_class_df = df.agg(
        array(*class_counts).alias("tallies"), *named(overall_metrics)
    ).select(posexplode("tallies").alias("class", "tally"), *overall_metrics)
    metrics = {
        "precision": divide_or_zero("tally.correct", "tally.predicted"),
        "recall": divide_or_zero("tally.correct", "tally.support"),
        "f1": divide_or_zero(
            2 * col("tally.correct"), col("tally.predicted") + col("tally.support")
        ),
    }
    report_labels = array(col("class").cast("string"), lit("macro"), lit("weighted"))
    weight = when(col("label") == "weighted", col("tally.support")).otherwise(1)
    return (
        per_class_df.withColumn("label", explode(report_labels))
        .groupBy("label")
        .agg(
            *named(
                {
                    name: F.sum(f"tally.{name}")
                    for name in ("support", "predicted", "correct")
                }
            ),
            *named(
                {
                    name: divide_or_zero(F.sum(metric * weight), F.sum(weight))
                    for name, metric in metrics.items()
                }
            ),
            *named({name: F.max(name) for name in overall_metrics}),
        )
    )


def area_under_curve(
    df: DataFrame, keys: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute the exact ROC `auc` per group: the probability that a positive outscores a negative, ties counting half.

    The result is null unless both classes are present. `df` is scanned more than once.
    """
    counts_df = df.groupBy(*keys, score_col).agg(
        F.sum(label_col).alias("positive"), F.sum(1 - col(label_col)).alias("negative")
    )
    segments = Segments.plan(df, keys=keys, order=score_col)
    ranked_df = with_running_aggregates(
        counts_df,
        segments,
        {"negative_below": RunningSum(col("negative"))},
        inclusive=False,
    )
    u_statistic = F.sum(col("positive") * (col("negative_below") + col("negative") / 2))
    num_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return ranked_df.groupBy(*keys).agg(try_divide(u_statistic, num_pairs).alias("auc"))
