"""Pearson correlations and variance inflation factors."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from wearline.functions.numbers import all_not_null
from wearline.operators.frames import create_small_dataframe

# Floating-point error gives a singular correlation matrix a smallest eigenvalue of about 1e-15 rather than 0.
_MIN_EIGENVALUE = 1e-12


def pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column pair, with the column names `a` and `b`, `n` and `correlation`.

    Each pair uses the `n` rows where both columns are non-null; the correlation is null if either is constant on them.
    Without grouping keys, every pair gets a row even if the input is empty.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    # Exploding a constant array of indices keeps the generated code small enough for the JVM to compile.
    index_structs = (
        f"struct({pair_id}, {columns.index(a)}, {columns.index(b)})"
        for pair_id, (a, b) in enumerate(pairs)
    )
    points_df = (
        df.select(*keys, array(*columns).cast("array<double>").alias("v"))
        .selectExpr("*", f"inline(array({', '.join(index_structs)})) AS (pair, i, j)")
        .selectExpr(
            *keys,
            "pair",
            "if(v[j] IS NULL, NULL, v[i]) AS x",
            "if(v[i] IS NULL, NULL, v[j]) AS y",
        )
    )
    if not keys:
        all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).select(
            col("id").cast("int").alias("pair")
        )
        points_df = points_df.unionByName(all_pairs_df, allowMissingColumns=True)

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    a_names, b_names = (lit(list(names)) for names in zip(*pairs, strict=True))
    return (
        points_df.groupBy(*keys, "pair")
        .agg(count("x").alias("n"), when(has_variance, clamped).alias("correlation"))
        .withColumns({"a": a_names[col("pair")], "b": b_names[col("pair")]})
        .select(*keys, "a", "b", "n", "correlation")
    )


def complete_case_correlations(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, np.ndarray | None]:
    """Return the number of rows with no null features and the correlation matrix over those rows.

    The matrix is None if the features and an intercept are linearly dependent.
    """
    covariances = [
        covar_pop(a, b) for a, b in combinations_with_replacement(features, 2)
    ]
    variance_checks = [F.min(name) < F.max(name) for name in features]
    complete_df = df.where(all_not_null(features))
    n, has_variance, triangle = complete_df.agg(
        count("*"), array(*variance_checks), array(*covariances)
    ).first()
    if n <= len(features) or not all(has_variance):
        return n, None
    matrix = np.empty((len(features), len(features)))
    upper_indices = np.triu_indices_from(matrix)
    matrix[upper_indices] = matrix.T[upper_indices] = triangle
    stddevs = np.sqrt(np.diag(matrix))
    matrix /= np.outer(stddevs, stddevs)
    return n, matrix if np.linalg.eigvalsh(matrix)[0] > _MIN_EIGENVALUE else None


def variance_inflation_factors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute `vif` = 1 / (1 - R^2) for each `feature` regressed on the others, over the `n` complete rows.

    The factors are the diagonal of the inverse correlation matrix, so a single pass computes them all. They are null
    if the features are linearly dependent.
    """
    n, matrix = complete_case_correlations(df, features)
    factors = (
        [None] * len(features)
        if matrix is None
        else np.maximum(np.diag(np.linalg.inv(matrix)), 1).tolist()
    )
    result = [
        (feature, n, factor) for feature, factor in zip(features, factors, strict=True)
    ]
    return create_small_dataframe(
        df.sparkSession, result, "feature string, n bigint, vif double"
    )
