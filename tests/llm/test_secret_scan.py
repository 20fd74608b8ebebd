"""Tests for secret scanning, checking the trigram index against a full scan. All credentials are fake."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, create_df, with_conflicting_columns
from tests.support import collect_rows
from wearline.llm.secret_scan import (
    BASE_RULES,
    RULES,
    find_secret_spans,
    without_secrets,
)
from wearline.llm.spans import summarise_spans
from wearline.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "S",
        "abs",
        "bab",
        "é",
        ".",
        "[ab]",
        "[^a]",
        "[a-c]",
        r"\w",
        r"\b",
        "(?=a)",
        "$",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(
        lambda options: f"({'|'.join(options)})"
    )
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "+?"]),
    ),
    max_leaves=6,
)
TEXTS = st.lists(
    st.sampled_from(["a", "B", "s", "ſ", "abs", "abſ", "bab", "é", " "]), max_size=5
).map("".join)
EXAMPLES = {
    "assign": 'Api_Key" : "madeUpValue/123',
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "00ff" * 4,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: made up\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "made-up-" * 2,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJ" + "x" * 8 + ".eyJ" + "y" * 8 + "." + "z" * 8,
    "bearer": "Bearer " + "x1" * 10,
    "url_login": "postgres://someone:madeup@",
}


def candidates(pattern: re.Pattern, texts: list[str]) -> list[int]:
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(texts, TrigramIndex.vocabulary([query])).candidates(query).tolist()
    )


@settings(max_examples=400, deadline=None)
@given(
    PATTERNS,
    st.sampled_from([re.NOFLAG, re.IGNORECASE]),
    st.lists(TEXTS, min_size=1, max_size=20),
)
def test_index_has_no_false_negatives(regex, flags, texts):
    pattern = re.compile(regex, flags)
    assert {i for i, text in enumerate(texts) if pattern.search(text)} <= set(
        candidates(pattern, texts)
    )


def test_index_prunes_texts_and_only_hex_rule_needs_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert candidates(
        BASE_RULES[0].pattern,
        ["plain", "my PASSWD", "tok", "en", "apikey", "pass word"],
    ) == [1, 4]


def test_every_rule_matches_its_example_with_code_point_offsets(spark):
    docs = documents(spark, [f"😀é {example} z" for example in EXAMPLES.values()])
    spans_df = docs.select("doc_id", find_secret_spans("text"))
    expected = [[(kind, 3, 3 + len(example))] for kind, example in EXAMPLES.items()]
    assert [
        [tuple(span) for span in spans] for _, spans in sorted(spans_df.collect())
    ] == expected


def test_span_summaries_handle_edge_case_rows(spark):
    key, large_offset = "0123456789abcdef", 3_000_000
    cases = [
        (None, f"token={key}", (1, 0, 1), "assign:0:22,hex:6:22", ""),
        (1, None, (0, 0, 0), "", ""),
        (2, "", (0, 0, 0), "", ""),
        (
            3,
            "token=secret = xxxxxxxxxxxxxx AKIA0123456789ABC 0123456789abcde",
            (0, 0, 0),
            "",
            "",
        ),
        (
            4,
            "z" * large_offset + key,
            (0, 0, 1),
            f"hex:{large_offset}:{large_offset + 16}",
            "",
        ),
        *[(5, f"{key} {EXAMPLES['stripe']}", (0, 0, 1), "hex:0:16", ",stripe:17:41")]
        * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, [case[:2] for case in cases]), "found", "spans"
    )
    kinds = list(EXAMPLES)[:3]
    assert collect_rows(summarise_spans(docs, find_secret_spans("text"), kinds)) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, _, counts, base_spans, extra_spans in cases
    ]
    assert (
        summarise_spans(
            documents(spark, []), find_secret_spans("text"), kinds
        ).collect()
        == []
    )


def test_redacts_private_key_without_footer_but_not_bare_header(spark):
    header = "-----BEGIN PRIVATE KEY-----"
    body = ("\n" + "MadeUp+/" * 8) * 2
    armoured_key = f"-----BEGIN PGP PRIVATE KEY BLOCK-----{body}\n-----END PGP PRIVATE KEY BLOCK-----"
    docs = documents(
        spark, [f"{header}{body} and so on", armoured_key, f"{header} opens a key"]
    )
    redacted_df = docs.withColumn("text", without_secrets("text"))
    assert collect_rows(redacted_df) == [
        (0, "[PRIVATE_KEY] and so on"),
        (1, "[PRIVATE_KEY]"),
        (2, f"{header} opens a key"),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark, [f"a secret={EXAMPLES['hex']} b {EXAMPLES['access']}", "clean", None]
    )
    redacted_df = docs.withColumn("text", without_secrets("text"))
    assert collect_rows(redacted_df) == [
        (0, "a [ASSIGN] b [ACCESS]"),
        (1, "clean"),
        (2, None),
    ]
