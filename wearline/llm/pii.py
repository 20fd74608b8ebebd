"""Detect and redact PII: regex rules for four fixed formats, and a semi-Markov model for entities the rules miss."""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, xxhash64

from wearline.llm.batches import TextFunction, apply_text_udf, whole_text
from wearline.llm.pii_features import Lattice, extract_digits, luhn_sum
from wearline.llm.semi_markov import Segments, find_best_segmentation, train
from wearline.llm.spans import SPANS_TYPE, Rule, Span, sort_spans, redact_column


def _is_ipv4_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    return (
        14 <= len(digits := extract_digits(match[0])) <= 19
        and luhn_sum(digits) % 10 == 0
    )


BASE_RULES = (
    # Match words without a domain and reject them afterwards, to avoid quadratic rescanning of very long words.
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    Rule("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4_address),
    Rule("card", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card_number),
    Rule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 10 <= len(extract_digits(match[0])) <= 15,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)


@dataclass(frozen=True)
class PiiModel:
    """A trained PII detector, with one column of feature weights per entity kind."""

    kinds: tuple[str, ...]
    weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans (kind, start, end) in the full text, sorted by start offset.

        All rule matches are kept, and model predictions that overlap them are dropped. When only the model detects a
        kind that the rules cover, such as a spelled-out email, the kind is prefixed with `likely_`.
        Null or empty text has no spans. The result depends only on the input value, not on other rows or columns.
        """
        return apply_text_udf(text, self._finder, SPANS_TYPE)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a `[KIND]` placeholder. Nulls are preserved."""
        return redact_column(text, self._finder)

    def find(self, text: str) -> list[Span]:
        """Return the PII spans in a single string."""
        lattice = Lattice(text)
        # Every rule match also contains an anchor, so text without anchors can be skipped.
        if not lattice.extents:
            return []
        spans = [span for rule in BASE_RULES for span in rule.spans(text)]
        rule_mask = np.zeros(len(text), bool)
        for span in spans:
            rule_mask[span.start : span.end] = True
        for start_token, stop_token, label in find_best_segmentation(
            lattice.blocks() if self.kinds else (), self.weights
        ):
            kind = self.kinds[label]
            start = lattice.extents[start_token][0]
            end = lattice.extents[stop_token - 1][1]
            if not rule_mask[start:end].any():
                spans.append(
                    Span(f"likely_{kind}" if kind in BASE_KINDS else kind, start, end)
                )
        return sort_spans(spans)

    def _finder(self) -> TextFunction:
        return lambda texts: [self.find(text) for text in texts]


def fit_pii(examples: DataFrame, sample_rows: int = 5000, epochs: int = 3) -> PiiModel:
    """Train a PII model on at most `sample_rows` distinct sentences or passages (text, spans).

    Examples can be annotated data or the output of `generate_synthetic_examples`. Null spans are treated as empty.
    Spans that are not candidate segments, because they split a token, are too long or contain no anchor, are ignored.
    If there are no spans at all, the model has no entity kinds and only the rules apply.
    """
    distinct_examples = examples.select(
        whole_text("text").alias("text"), coalesce("spans", array()).alias("spans")
    ).distinct()
    sample = (
        distinct_examples.orderBy(xxhash64("text", "spans"))
        .limit(sample_rows)
        .collect()
    )
    kinds = tuple(sorted({span.kind for row in sample for span in row.spans}))
    labelled = [
        example
        for text, spans in sample
        if (example := _label_segments(text, spans, kinds))
    ]
    return PiiModel(kinds, train(labelled if kinds else [], len(kinds), epochs))


def _label_segments(
    text: str, spans: list[Span], kinds: tuple[str, ...]
) -> tuple[Segments, np.ndarray] | None:
    lattice = Lattice(text)
    if not (blocks := list(lattice.blocks())):
        return None
    segments = Segments(*map(np.concatenate, zip(*blocks, strict=True)))
    extents = np.array(lattice.extents)
    targets = np.zeros((len(segments.starts), len(kinds)), bool)
    for span in spans:
        matches_span = (extents[segments.starts, 0] == span.start) & (
            extents[segments.stops - 1, 1] == span.end
        )
        targets[matches_span, kinds.index(span.kind)] = True
    return segments, targets
