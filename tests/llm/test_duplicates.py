from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tests.comparing import sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    table,
)
from tidegate.llm.components import connected_components
from tidegate.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tidegate.llm.hamming import Trie, find_spanning_edges
from tidegate.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tidegate.llm.repeated_passages import remove_repeated_passages
from tidegate.plans.scratch import Stored
from tidegate.session import ROWS_PER_TASK_KEY


def find_components(edges):
    """Return the connected components with at least two nodes."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed, num_clusters, samples_per_cluster, max_flips):
    """Generate distinct signed 64-bit fingerprints within ``max_flips`` bits of random cluster centres."""
    rng, fingerprints = random.Random(seed), set()
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
            for _ in range(samples_per_cluster)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in masks}
    return sorted(fingerprints)


def compute_reference_simhash(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = (
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


@pytest.mark.parametrize("options", [{}, {"prefix": 2, "bitmap_words": 1}])
def test_groups_exact_duplicates_and_keeps_one_row_per_group(cramped, options):
    same_prefix_docs = [
        (100 + i, "x" * 300 + suffix) for i, suffix in enumerate("aAbc")
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *same_prefix_docs,
        *((200 + i, "a flood") for i in range(40)),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in documents:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    actual = rows(
        find_exact_duplicates(table(cramped, documents), **options).drop("text_key")
    )
    expected = (
        (
            doc_id,
            canonical_ids[lowercase_ascii(text)],
            len(ids_by_text[lowercase_ascii(text)]),
        )
        for doc_id, text in documents
    )
    assert [row[:3] for row in actual] == sort_rows(expected)
    assert [row[:1] for row in actual if row[3]] == sort_rows(
        (doc_id,) for doc_id in canonical_ids.values()
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    docs_df = table(
        spark,
        enumerate(["short", "same start, one", "SAME start, two", "same length ..."]),
    )
    assert rows(
        find_exact_duplicates(docs_df, prefix=10)
        .dropna(subset="text_key")
        .select("doc_id")
    ) == [(1,), (2,)]


def test_exact_dedup_keeps_one_row_per_text_and_preserves_columns(any_scale, awkward):
    deduped_df = drop_exact_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    assert sorted(lowercase_ascii(row[1]) for row in rows(deduped_df)) == sorted(
        {lowercase_ascii(text) for _, text in EDGE_CASE_DOCUMENTS}
    )


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_pair_within_hamming_distance_once(budget):
    leaves = np.sort(
        np.array(generate_clustered_fingerprints(budget, 12, 40, 5)).view(np.uint64)
    )
    root = np.array([[0], [len(leaves)], [0], [len(leaves)], [0]])
    pair_batches = Trie(leaves).close_leaves(root, 0, budget)
    actual = [
        pair
        for left, right in pair_batches
        for pair in zip(leaves[left].tolist(), leaves[right].tolist())
    ]
    assert sorted(actual) == find_pairs_within_distance(leaves.tolist(), budget)


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(3, 100), (4, 10_000), (0, 10_000)]
)
def test_spanning_edges_preserve_components_even_when_cluster_exceeds_task_size(
    cramped, distance, task_rows
):
    cramped.conf.set(ROWS_PER_TASK_KEY, str(task_rows))
    values = generate_clustered_fingerprints(
        1, 1, 400, 4
    ) + generate_clustered_fingerprints(2, 40, 4, 3)
    fingerprints = Stored(
        cramped.createDataFrame([(value,) for value in values], "bits bigint")
    )
    assert find_components(
        rows(find_spanning_edges(fingerprints, distance))
    ) == find_components(find_pairs_within_distance(values, distance))


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 701),
        (701, 700),
    ]
    labels = rows(
        connected_components(spark.createDataFrame(edges, "one bigint, other bigint"))
    )
    assert find_components(labels) == find_components(edges)
    assert (len(labels), len({label for _, label in labels})) == (163, 3)


def test_near_duplicate_clusters_match_brute_force(spark):
    truncated_docs = [
        (100 + num_removed, generate_text(20, 400 - num_removed))
        for num_removed in range(0, 60, 3)
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *truncated_docs]
    simhashes = [compute_reference_simhash(text) for _, text in documents]
    cluster_by_hash = {
        simhash: cluster
        for cluster in find_components(find_pairs_within_distance(set(simhashes), 3))
        for simhash in cluster
    }
    member_ids = [
        [
            doc[0]
            for doc, other_hash in zip(documents, simhashes)
            if other_hash in cluster_by_hash.get(simhash, {simhash})
        ]
        for simhash in simhashes
    ]
    expected = [
        (doc_id, f"{simhash:016x}", min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), simhash, ids in zip(documents, simhashes, member_ids)
    ]
    assert max(map(len, cluster_by_hash.values())) > 3
    assert rows(
        find_near_duplicates(table(spark, documents)).drop("kept", "text_key")
    ) == sort_rows(expected)

    deduped_df = drop_near_duplicates(table(spark, documents))
    min_id_by_cluster = {
        cluster_by_hash.get(simhash, simhash): row[2:3]
        for simhash, row in zip(simhashes, expected)
    }
    assert deduped_df.columns == table(spark, []).columns
    assert rows(deduped_df.select("doc_id")) == sort_rows(min_id_by_cluster.values())


@pytest.mark.parametrize("window", [3, 50])
def test_repeated_passage_removal_matches_brute_force(small_blocks, window):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + seed, generate_text(seed, 40, vocabulary=5)) for seed in range(10)),
    ]
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, tuple(split_on_whitespace(text)))
        for doc_id, text in documents
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs, reverse=True):
        min_rank_by_ngram.update(
            (words[start : start + window], rank)
            for start in range(len(words) - window + 1)
        )
    expected = []
    for (doc_id, _), (rank, words) in zip(documents, ranked_docs):
        starts = (
            start
            for start in range(len(words) - window + 1)
            if min_rank_by_ngram[words[start : start + window]] < rank
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    result_df = remove_repeated_passages(table(small_blocks, documents), window)
    actual = rows(result_df.select("doc_id", "n_words", "n_removed", "text"))
    assert sort_rows(
        (*row[:3], split_on_whitespace(row[3])) for row in actual
    ) == sort_rows(expected)


def test_merges_repeated_windows_and_preserves_remaining_whitespace(spark):
    docs_df = table(
        spark, [(1, "a b c d x y z"), (2, "new\n\na b c d x y z\tmore  text a b c")]
    )
    result_df = remove_repeated_passages(docs_df, 3).select(
        "doc_id", "removed.start", "removed.end", "text"
    )
    assert rows(result_df) == [
        (1, [], [], "a b c d x y z"),
        (2, [1, 10], [8, 13], "new\n\nmore  text "),
    ]


@pytest.mark.parametrize(
    "operator", [drop_exact_duplicates, drop_near_duplicates, remove_repeated_passages]
)
def test_empty_input_returns_no_rows(no_documents, operator):
    assert operator(no_documents).collect() == []
