"""Language identification using prediction by partial matching (PPM): predict the language that compresses best.

Each language has a static byte-context tree built from n-gram counts computed in Spark. A byte is encoded in the
longest context in which it was observed, after an escape from each longer context. This is escape method C with full
exclusion (Moffat, 1990).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wearline.llm.batches import CHUNK_BYTES, TextFunction, apply_text_udf, whole_text
from wearline.llm.context_tree import ContextTree, iter_ngram_blocks
from wearline.llm.frames import sample_per_label

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree of depth `order` per language."""

    order: int
    trees: Mapping[str, ContextTree]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang`, its posterior probability `score` and the code length `bits` for each full text.

        Prediction is case-insensitive, and ties are broken by language name. Texts that are null or have no letters get
        `und` with score 0 and null bits, as do all texts if the model has no languages. The result does not depend on
        other rows or columns.
        """
        return apply_text_udf(
            text,
            partial(_make_predictor, self),
            "struct<lang string, score double, bits double>",
        )

    def code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) under each language's model (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_ids in iter_ngram_blocks(_encode_lowercase(texts), self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse_idx = encoded.indices.to_numpy()
            sort_idx = np.argsort(unique_ngrams)
            ngram_bits = np.empty(len(unique_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits[sort_idx] = tree.bits(unique_ngrams[sort_idx])
                bits[:, lang_idx] += np.bincount(
                    text_ids, ngram_bits[inverse_idx], len(texts)
                )
        return bits


def fit_languages(
    docs: DataFrame, order: int = 4, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on (lang, text) rows, using contexts of up to `order` bytes (0 to 7).

    The `sample_bytes` budget is split equally across languages and also bounds the model size. Rows with a null
    language or no text are ignored, and duplicate texts are counted once.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7")
    labelled = docs.select(
        col("lang").cast("string").alias("label"), whole_text("text").alias("text")
    )
    shard = pmod(F.hash("text"), lit(sample_bytes // CHUNK_BYTES + 1))
    partial_counts = (
        sample_per_label(labelled, sample_bytes)
        .groupBy("label", shard)
        .applyInArrow(
            lambda group: _count_ngrams(group, order), "label string, gram long, n long"
        )
    )
    counts = (
        partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts["n"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def _encode_lowercase(texts: Sequence[str]) -> list[bytes]:
    return [text.lower().encode() for text in texts]


def _count_ngrams(group: pa.Table, order: int) -> pa.Table:
    blocks = [
        np.unique_counts(ngrams)
        for ngrams, _ in iter_ngram_blocks(
            _encode_lowercase(group["text"].to_pylist()), order
        )
    ]
    ngrams, counts = map(np.concatenate, zip(*blocks, strict=True))
    return pa.table(
        {
            "label": pa.repeat(group["label"][0], len(ngrams)),
            "gram": ngrams.view(np.int64),
            "n": counts,
        }
    )


def _make_predictor(model: LanguageModel) -> TextFunction:
    languages = list(model.trees)

    def predict_language(text: str, bits: np.ndarray) -> tuple:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        return (
            languages[bits.argmin()],
            1 / np.exp2(bits.min() - bits).sum(),
            bits.min(),
        )

    return lambda texts: list(map(predict_language, texts, model.code_lengths(texts)))
