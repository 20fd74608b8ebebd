"""Text span utilities shared by the secret and PII scanners: regex rules, summaries and redaction."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    isnotnull,
    sha2,
    size,
    transform,
    when,
)

from wearline.llm.batches import TextFunction, apply_text_udf

SPANS_TYPE = "array<struct<kind string, start int, end int>>"


class Span(NamedTuple):
    """A labelled range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches. Matches failing `accept` are dropped, not retried."""

    kind: str
    pattern: re.Pattern
    accept: Callable[[re.Match], bool] = bool

    def spans(self, text: str) -> list[Span]:
        """Return a span for each accepted match in the text."""
        return [
            Span(self.kind, *match.span())
            for match in self.pattern.finditer(text)
            if self.accept(match)
        ]


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving input order for ties."""
    return sorted(spans, key=lambda span: span.start)


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace spans, already sorted by start, with `[KIND]`. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_column(
    text: Column | str, scanner_factory: Callable[[], TextFunction]
) -> Column:
    """Redact every span found by the scanner that `scanner_factory` creates. Nulls are preserved."""

    def make_redactor() -> TextFunction:
        find_spans = scanner_factory()
        return lambda texts: list(map(redact, texts, find_spans(texts)))

    return when(isnotnull(text), apply_text_udf(text, make_redactor, "string"))


def summarise_spans(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each row's doc_id, count per base kind, SHA-256 of the serialised base spans, and all spans serialised.

    Spans are serialised as comma-separated `kind:start:end` entries.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans_col: Column | str) -> Column:
        return array_join(
            transform(
                spans_col,
                lambda span: concat_ws(":", *map(span.getField, Span._fields)),
            ),
            ",",
        )

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialise_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans("found").alias("spans"),
    )
