"""Compression-based quality classifier: text compresses best with the zstandard dictionary of the class it resembles.

The main feature is the compressed size with the bad dictionary minus the size with the good one, per byte of text.
Logistic regression, fitted on texts held out from both dictionaries, converts it to a probability. Highly repetitive
text gains little from either dictionary, so the compression ratio is also used as a feature.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wearline.llm.batches import TextFunction, apply_text_udf, whole_text
from wearline.llm.frames import sample_per_label

_COMPRESSION_LEVEL = 3
_PIECE_BYTES = 1024
_SEGMENT_BYTES, _MATCH_BYTES = 256, 6
# Added to every size so that a difference of a few bytes has little effect on the score of a very short text.
_SMOOTHING_BYTES = 256
_CALIBRATION_STRIDE = 3
_RIDGE, _NEWTON_STEPS = 0.1, 50


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: (bad, good) dictionaries and weights for the size difference, log ratio and intercept."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is good. Null or blank text scores 0."""
        return apply_text_udf(
            text, partial(_make_scorer, self.dictionaries, self.weights), "double"
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose `text` scores at least `threshold`. Rows are scored independently and retain all columns."""
        return docs.where(self.score("text") >= threshold)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 64 << 10,
) -> QualityModel:
    """Train a quality model on documents (doc_id, text) and labels (doc_id, quality), where 1 is good and 0 is bad.

    Samples at most `sample_rows` labels per class, then about `sample_bytes` of their text in total. Null ids, null or
    invalid labels and empty texts are ignored, duplicates count once, and an id with both labels counts for both
    classes. If a class has no text, the model predicts the smoothed fraction of good labels (0.5 without any labels).
    """
    labels = labels.select("doc_id", col("quality").alias("label")).dropna().distinct()
    counts = dict(
        labels.where(col("label").isin(0, 1)).groupBy("label").count().collect()
    )
    good_prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    bad_ids, good_ids = (
        labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (0, 1)
    )
    doc_texts = docs.select("doc_id", whole_text("text").alias("text"))
    sample = sample_per_label(
        doc_texts.join(broadcast(bad_ids.union(good_ids)), "doc_id"), sample_bytes
    ).collect()
    bad_texts, good_texts = (
        sorted(text.encode() for label, text in sample if label == target)
        for target in (0, 1)
    )
    if not bad_texts or not good_texts:
        return QualityModel(
            (b"", b""), (0.0, 0.0, float(np.log(good_prior / (1 - good_prior))))
        )

    (bad_texts, bad_holdout), (good_texts, good_holdout) = _split_train_calibration(
        bad_texts
    ), _split_train_calibration(good_texts)
    # Use the same dictionary size for both classes, or the one with more text would compress everything better.
    size = min(
        dictionary_bytes,
        *(sum(map(len, texts)) // 2 for texts in (bad_texts, good_texts)),
    )
    dictionaries = (
        _train_dictionary(bad_texts, size),
        _train_dictionary(good_texts, size),
    )
    compressors = _make_compressors(dictionaries)
    features = (
        _compute_features(compressors, texts) for texts in (bad_holdout, good_holdout)
    )
    return QualityModel(dictionaries, tuple(_calibrate(*features, good_prior).tolist()))


def _split_train_calibration(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Split texts into dictionary training and calibration sets. If there is only one text, both sets use it."""
    train_texts = [text for i, text in enumerate(texts) if i % _CALIBRATION_STRIDE]
    return train_texts or texts, texts[::_CALIBRATION_STRIDE]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size,
            texts,
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            split_point=1,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Not enough data to train on, so fall back to the raw text as the dictionary.
        return b"\n".join(texts)[:size]
    return dictionary.as_bytes()


def _make_compressors(
    dictionaries: tuple[bytes, bytes],
) -> list[zstandard.ZstdCompressor]:
    frame_options = {"write_dict_id": False, "write_content_size": False}
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), **frame_options
        )
        for data in dictionaries
    ]


def _compute_features(
    compressors: list[zstandard.ZstdCompressor], texts: list[bytes]
) -> np.ndarray:
    """Return one row per text: normalised size difference, log of the worse compression ratio, and 1 (intercept)."""
    sizes = [
        [len(text), *(_compressed_size(compressor, text) for compressor in compressors)]
        for text in texts
    ]
    raw_size, bad_size, good_size = np.array(sizes).T + _SMOOTHING_BYTES
    ratio = np.maximum(bad_size, good_size) / raw_size
    return np.column_stack(
        [(bad_size - good_size) / raw_size, np.log(ratio), np.ones(len(texts))]
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Sum the compressed sizes of equal-sized chunks, so the dictionary has the same effect throughout the text."""
    n_chunks = len(text) // _PIECE_BYTES + 1
    offsets = (i * len(text) // n_chunks for i in range(n_chunks + 1))
    return sum(
        len(compressor.compress(text[start:stop])) for start, stop in pairwise(offsets)
    )


def _calibrate(
    bad_features: np.ndarray, good_features: np.ndarray, good_prior: float
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, reweighting the classes to match the label distribution."""
    features = np.vstack([bad_features, good_features])
    class_sizes = [len(bad_features), len(good_features)]
    targets = np.repeat([0, 1], class_sizes)
    sample_weights = np.repeat(
        np.array([1 - good_prior, good_prior]) * len(features) / class_sizes,
        class_sizes,
    )
    penalty = _RIDGE * np.diag(features.var(axis=0) + 1e-6)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (scores - targets)) + penalty @ weights
        )
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.sqrt(abs(gradient @ step) / len(features)))
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _make_scorer(
    dictionaries: tuple[bytes, bytes], weights: tuple[float, ...]
) -> TextFunction:
    compressors = _make_compressors(dictionaries)

    def score(texts: list[str]) -> np.ndarray:
        scores = _sigmoid(
            (
                _compute_features(compressors, [text.encode() for text in texts])
                * weights
            ).sum(axis=1)
        )
        return np.where([bool(text.strip()) for text in texts], scores, 0.0)

    return score
