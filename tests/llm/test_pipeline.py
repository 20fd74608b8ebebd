"""Tests for the corpus pipeline on a small corpus with one case per stage. The credential and junk text are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_df, prose, with_conflicting_columns
from wearline.llm.frames import read_table
from wearline.llm.tokens import default_tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SECRET = " password=madeUpForTheTest1 "


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(0)
    texts = {doc_id: prose(rng, 200) for doc_id in range(40)}
    texts |= {
        doc_id: "!! ".join(prose(rng, 150).upper().split()) for doc_id in range(40, 60)
    }
    injected_cases = {
        60: texts[0],
        61: texts[1] + " more",
        62: SECRET.join([prose(rng, 100), prose(rng, 100)]),
    }
    return (
        texts
        | injected_cases
        | {63: None, 64: "", 65: prose(rng, 50_000), None: prose(rng, 200)}
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, texts) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, doc_id and f"s{doc_id % 3}", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA),
            "score",
            "head",
            "row",
            "matches",
            "ids",
        ),
        "labels": create_df(
            spark,
            [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
            "doc_id long, quality int",
        ),
        "benchmark": create_df(
            spark, [(0, texts[2][300:500])], "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{table_name}.parquet")
    return str(corpus_dir)


def test_packed_tokens_decode_to_filtered_and_redacted_documents(spark, corpus, texts):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected_doc_ids = {*range(40), 62, 65, None} - {2}
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert set(decoded) == expected_doc_ids
    assert decoded == {
        doc_id: texts[doc_id].replace(SECRET, " [ASSIGN] ")
        for doc_id in expected_doc_ids
    }


@pytest.mark.parametrize("place, dropped", [(0, 22), (1, 3), (2, 1), (3, 0)])
def test_stage_in_isolation_preserves_schema_and_clean_rows(
    spark, corpus, place, dropped
):
    docs = read_table(spark, corpus, "documents")
    result_df = corpus_pipeline.STAGES[place][1](spark, docs, corpus)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and len(rows) == docs.count() - dropped
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_empty_input_returns_no_rows(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), corpus).collect() == []
        )
