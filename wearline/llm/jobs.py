"""Jobs that run each document operator over the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wearline.llm import pii, secret_scan
from wearline.llm.decontamination import Decontaminator
from wearline.llm.frames import read_table
from wearline.llm.jaccard import JaccardJoin
from wearline.llm.language import fit_languages
from wearline.llm.packing import MixturePacker
from wearline.llm.pii_examples import generate_synthetic_examples
from wearline.llm.quality import fit_quality
from wearline.llm.spans import summarise_spans


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return summarise_spans(
        read_table(spark, data_dir, "documents"),
        secret_scan.find_secret_spans("text"),
        kinds,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_languages(docs.where(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document."""
    docs = read_table(spark, data_dir, "documents")
    return summarise_spans(
        docs,
        pii.fit_pii(generate_synthetic_examples(docs)).spans("text"),
        pii.BASE_KINDS,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences that match the corpus source mixture, and return the pieces."""
    pieces = MixturePacker().pieces(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
