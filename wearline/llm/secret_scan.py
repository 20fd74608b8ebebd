"""Detect and redact credentials, using a trigram index to prefilter the texts that each rule scans.

The index is partitioned by document: each task indexes and searches its own batches, which avoids a shuffle and keeps
posting lists short even for very common trigrams. Rules with no required trigram, such as `hex`, scan every text.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column

from wearline.llm.batches import TextFunction, apply_text_udf
from wearline.llm.spans import SPANS_TYPE, Rule, Span, sort_spans, redact_column
from wearline.llm.trigrams import Query, TrigramIndex, build_trigram_query

BASE_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]{14,}")),
    Rule("hex", re.compile(r"[0-9a-f]{16,}")),
)
# Patterns for the published formats of common credentials.
_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_WHOLE_KEY = f"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL_PATTERN}"
_CUT_OFF_KEY = r"(?:\s++[A-Za-z0-9+/=]{20,}+)++"
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        re.compile(f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_WHOLE_KEY}|{_CUT_OFF_KEY})"),
    ),
    Rule(
        "github",
        re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"),
    ),
    Rule("slack", re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}")),
    Rule("stripe", re.compile(r"\b[rs]k_live_[A-Za-z0-9]{16,}")),
    Rule("google", re.compile(r"\bAIza[A-Za-z0-9_-]{35}")),
    Rule(
        "jwt",
        re.compile(
            r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
        ),
    ),
    Rule(
        "bearer",
        re.compile(r"\bBearer (?=[A-Za-z._~+/-]*[0-9])[A-Za-z0-9._~+/-]{20,}=*"),
    ),
    Rule("url_login", re.compile(r"\b[a-z]{2,16}://[^\s/:@]+:[^\s/@]+@")),
)


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return the spans (kind, start, end) of all rule matches in the full text, sorted by start, then by rule order.

    Null or empty text has no spans. The result depends only on the input value, not on other rows or columns.
    """
    return apply_text_udf(text, _make_scanner_factory(rules), SPANS_TYPE)


def without_secrets(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Replace each secret with a `[KIND]` placeholder. Nulls are preserved."""
    return redact_column(text, _make_scanner_factory(rules))


def _make_scanner_factory(rules: Sequence[Rule]) -> partial[TextFunction]:
    return partial(
        _make_indexed_scanner,
        rules,
        [build_trigram_query(rule.pattern) for rule in rules],
    )


def _make_indexed_scanner(
    rules: Sequence[Rule], queries: Sequence[Query]
) -> TextFunction:
    vocabulary = TrigramIndex.vocabulary(queries)

    def scan(texts: list[str]) -> list[list[Span]]:
        index = TrigramIndex(texts, vocabulary)
        spans_per_text = [[] for _ in texts]
        for rule, query in zip(rules, queries, strict=True):
            for candidate in index.candidates(query):
                spans_per_text[candidate] += rule.spans(texts[candidate])
        return [sort_spans(spans) for spans in spans_per_text]

    return scan
