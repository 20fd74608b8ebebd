"""Shared DataFrame helpers for materialisation, salted joins and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from wearline.session import settings, shuffle_partitions
from wearline.storage import materialize, materialize_parquet

_BINS_PER_DOUBLING = 8
# Shuffle files are never read again after materialisation, so clean them up without waiting for garbage collection.
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage to truncate its lineage, and clean up its shuffle files."""
    with settings(df.sparkSession, _MATERIALISE_CONF):
        return materialize_parquet(df, path) if path else materialize(df)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join `lookup`, which has one row per key, using a salt to spread hot keys across all tasks.

    The salt is a hash of the `salt_by` column. Each lookup row is replicated only for salts that occur with its key.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def sample_per_label(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample whole, non-empty texts from (label, text) rows, giving each label an equal quota of `sample_bytes`.

    Texts are selected in hash order, so the sample is independent of ids and partitioning and has no duplicates.
    A label exceeds its quota only if its first text alone does.
    """
    df = labelled.select(
        "label",
        "text",
        octet_length("text").alias("bytes"),
        xxhash64("text").alias("draw"),
    )
    df = df.where(col("label").isNotNull() & (col("bytes") > 0))
    # Log-scale bins find each label's hash cutoff from a few hundred partial sums, regardless of the label's size.
    hash_bin = floor(_BINS_PER_DOUBLING * log2(col("draw") + 2.0**63 + 1)).alias("bin")
    bins = df.drop("text").distinct().groupBy("label", hash_bin)
    bins = bins.agg(
        F.sum("bytes").alias("bytes"),
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
    )
    bins = materialise(
        bins.withColumn(
            "so_far", F.sum("bytes").over(Window.partitionBy("label").orderBy("bin"))
        )
    )
    in_quota = col("so_far") <= sample_bytes / max(
        bins.select("label").distinct().count(), 1
    )
    cutoffs = bins.groupBy("label").agg(
        coalesce(F.max(when(in_quota, col("last"))), F.min("first")).alias("limit")
    )
    sampled = df.join(materialise(cutoffs), "label").where(col("draw") <= col("limit"))
    return sampled.dropDuplicates(["label", "draw"]).select("label", "text")
