"""From raw documents to packed training data: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from wearline.llm.decontamination import Decontaminator
from wearline.llm.frames import read_table, materialise
from wearline.llm.jaccard import JaccardJoin
from wearline.llm.packing import MixturePacker
from wearline.llm.quality import fit_quality
from wearline.llm.secret_scan import without_secrets


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the compression classifier on `labels` and drop the documents it rejects, including null and blank texts."""
    return fit_quality(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates, collapsing identical rows."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with type placeholders and update `n_chars` where the text changes. No rows are dropped."""
    redacted_text = without_secrets("text")
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted_text}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token windows and return each document piece with its token ids and their CRC-32."""
    return MixturePacker().pieces(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
