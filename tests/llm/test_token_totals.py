from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, split_on_whitespace
from tidegate.llm.queries import read_table, token_totals
from tidegate.llm.token_totals import WORD_COUNTER, TokenCounter, TokenLedger
from tidegate.llm.tokenizing import DEFAULT_MODEL

INITIAL_DOCUMENTS = [
    (doc_id, text, ("web", None, "books")[n % 3], ("en", None)[n % 2])
    for n, (doc_id, text) in enumerate(EDGE_CASE_DOCUMENTS)
]
WORD_COUNTERS = {WORD_COUNTER.version: lambda text: len(split_on_whitespace(text))}


def create_documents_df(spark, documents):
    df = spark.createDataFrame(
        documents, "doc_id bigint, text string, source string, lang string"
    )
    return df.withColumns({"n_tokens": lit(-1), "tokenizer": lit("clash")})


def compute_expected_totals(documents, counters=WORD_COUNTERS):
    texts_by_group = defaultdict(list)
    for _, text, *group_key in documents:
        texts_by_group[tuple(group_key)].append(text or "")
    return sort_rows(
        (
            *group_key,
            version,
            len(texts),
            len("".join(texts).encode()),
            sum(map(count_tokens, texts)),
        )
        for group_key, texts in texts_by_group.items()
        for version, count_tokens in counters.items()
    )


def test_totals_reflect_upserts_and_deletes_and_ignore_replays(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), [WORD_COUNTER])
    assert ledger.commit(1, create_documents_df(spark, INITIAL_DOCUMENTS))
    assert rows(ledger.totals()) == compute_expected_totals(INITIAL_DOCUMENTS)

    upserts = [
        (1, "much shorter now", "web", "en"),
        (12, "moved", "news", "de"),
        (500, "brand new", "web", None),
    ]
    deletes_df = spark.createDataFrame(
        [(11,), (11,), (12,), (15,), (999,), (None,)], "doc_id int"
    )
    assert ledger.commit(2, create_documents_df(spark, upserts), deletes_df)
    current_documents = [
        *upserts,
        *(row for row in INITIAL_DOCUMENTS if row[0] not in (1, 11, 12, 15)),
    ]
    assert rows(ledger.totals()) == compute_expected_totals(current_documents)

    reopened_ledger = TokenLedger(spark, str(tmp_path), [WORD_COUNTER])
    assert not reopened_ledger.commit(1, create_documents_df(spark, INITIAL_DOCUMENTS))
    assert reopened_ledger.commit(0, create_documents_df(spark, []), deletes_df)
    assert rows(reopened_ledger.totals()) == compute_expected_totals(
        row for row in current_documents if row[0] != 12
    )


def test_next_run_completes_commit_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path), [WORD_COUNTER])
    monkeypatch.setattr(ledger.deltas, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ledger.commit("load", create_documents_df(spark, INITIAL_DOCUMENTS[:9]))
    reopened_ledger = TokenLedger(spark, str(tmp_path), [WORD_COUNTER])
    assert not reopened_ledger.commit(
        "load", create_documents_df(spark, INITIAL_DOCUMENTS[:9])
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/deltas").drop("version")
    ) == compute_expected_totals(INITIAL_DOCUMENTS[:9])


def test_recounted_documents_migrate_to_new_tokenizer_version(spark, tmp_path):
    TokenLedger(spark, str(tmp_path), [WORD_COUNTER]).commit(
        1, create_documents_df(spark, INITIAL_DOCUMENTS[:9])
    )
    ledger = TokenLedger(spark, str(tmp_path), [TokenCounter("characters", length)])
    ledger.commit(2, create_documents_df(spark, INITIAL_DOCUMENTS[:4]))
    assert rows(ledger.totals()) == sort_rows(
        compute_expected_totals(INITIAL_DOCUMENTS[:4], {"characters": len})
        + compute_expected_totals(INITIAL_DOCUMENTS[4:9])
    )


def test_commit_handles_empty_table(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), [WORD_COUNTER])
    assert (
        ledger.commit(1, create_documents_df(spark, []))
        and ledger.totals().collect() == []
    )


def test_sample_document_totals_match_reference(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    totals = rows(token_totals(spark, sample_dir))
    columns = "doc_id", "text", "source", "lang"
    counters = {totals[0][2]: lambda text: len(processor.encode(text)), **WORD_COUNTERS}
    assert totals == compute_expected_totals(
        rows(read_table(spark, sample_dir, "documents").select(*columns)), counters
    )
