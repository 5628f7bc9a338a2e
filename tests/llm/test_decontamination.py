from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, lowercase_ascii, generate_text, table
from tidegate.llm.decontamination import (
    BYTES_PER_PASS,
    WuManber,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK = [
    (2, generate_text(1, 25).upper().replace("SS", "ß").replace("Í", "í")),
    (10, generate_text(1, 40).replace(" ", ", ")),
    (10, generate_text(5, 12)),
    (3, "Two... WORDS!"),
    (4, "single two"),
    (None, "la la la"),
    (5, None),
    (6, "?!"),
    (7, generate_text(99, 30)),
]


def find_contamination_brute_force(documents, benchmark, ngram_size=10):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in documents:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(hit_positions)), lambda x: x[1] - x[0]
            )
        ]
        sorted_item_ids = sorted(str(item_id) for item_id in item_ids - {None})
        yield doc_id, len(words), len(hit_positions), [run[0] for run in runs], [
            run[-1] + 1 for run in runs
        ], sorted_item_ids


def collect_contamination(docs_df, benchmark, **options):
    result_df = find_contamination(
        docs_df,
        docs_df.sparkSession.createDataFrame(benchmark, BENCHMARK_SCHEMA),
        **options,
    )
    return rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "items"
        )
    )


@pytest.mark.parametrize("bytes_per_pass", [BYTES_PER_PASS, 1500])
def test_contamination_matches_brute_force_for_any_number_of_passes(
    awkward, bytes_per_pass
):
    expected = sort_rows(find_contamination_brute_force(EDGE_CASE_DOCUMENTS, BENCHMARK))
    assert (
        collect_contamination(awkward, BENCHMARK, bytes_per_pass=bytes_per_pass)
        == expected
    )
    assert (1, 120, 40, [0], [40], ["10", "2"]) in expected


def test_match_requires_full_ngram_within_one_document(spark):
    words = generate_text(1, 10).split()
    docs_df = table(
        spark, [(1, " ".join(words[:9])), (2, words[9]), (3, " ".join(words))]
    ).coalesce(1)
    assert [
        row[2] for row in collect_contamination(docs_df, [(1, generate_text(1, 10))])
    ] == [0, 0, 10]


@pytest.mark.parametrize("length", [1, 2, 3, 6])
def test_wu_manber_finds_all_occurrences_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(3, size=(20, length), dtype=np.uint32), axis=0)
    text = rng.integers(4, size=3000, dtype=np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert sorted(map(list, zip(*WuManber(patterns).occurrences(text)))) == expected


def test_wu_manber_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(5000, size=(2000, 10), dtype=np.uint32))
    assert (
        len(matcher.candidates(rng.integers(5000, size=100_000, dtype=np.uint32))) < 500
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, awkward):
    clean_df = drop_contaminated(
        awkward, spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected = (
        document
        for document, result in zip(
            EDGE_CASE_DOCUMENTS,
            find_contamination_brute_force(EDGE_CASE_DOCUMENTS, BENCHMARK),
        )
        if not result[2]
    )
    assert clean_df.columns == awkward.columns
    assert rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_documents_or_benchmark(awkward, no_documents):
    assert collect_contamination(no_documents, BENCHMARK) == []
    assert collect_contamination(awkward, []) == sort_rows(
        find_contamination_brute_force(EDGE_CASE_DOCUMENTS, [])
    )


def test_drop_contaminated_scans_once_without_join_and_matches_multi_pass(
    spark, awkward, capsys
):
    benchmark_df = spark.createDataFrame(
        [("a", generate_text(1, 12)), ("b", generate_text(6, 11))], ["item_id", "text"]
    )
    clean_df = drop_contaminated(awkward, benchmark_df)
    clean_df.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange", "Join")
    ] == [1, 1, 0, 0]
    assert 0 < len(rows(clean_df)) < awkward.count()
    assert rows(drop_contaminated(awkward, benchmark_df, bytes_per_pass=200)) == rows(
        clean_df
    )
