"""Near-duplicate detection with SimHash: texts that share most shingles get fingerprints that share most bits.

Text is split on ASCII whitespace, with A-Z lowercased. Fingerprints are deduplicated before they are linked, so a group
of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tidegate.llm.arrays import apply_in_chunks, counts_to_parent_indices
from tidegate.llm.components import connected_components
from tidegate.llm.documents import doc_id, filter_by_verdicts, text_key, text_or_empty
from tidegate.llm.hamming import find_spanning_edges
from tidegate.llm.words import LOWER_CASE, Words
from tidegate.plans.scratch import Stored, compact_partitions
from tidegate.plans.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)
)


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a long. A bit is set if it is set in the XXH64 of over half the shingles.

    A shingle is a sequence of ``shingle`` consecutive words, and every occurrence is counted. A shorter text forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    if shingle < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        counts, shingles = Words(texts, LOWER_CASE).shingles(shingle)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
            np.uint64,
            counts.sum(),
        )
        bin_offsets = counts_to_parent_indices(counts) * 256
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(2 * np.hstack(bit_counts) > counts[:, None])
            .view(">i8")
            .astype(np.int64)
        )

    return apply_in_chunks(compute_fingerprints, "bigint", text)


def find_near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, its ``fingerprint`` in hex, the smallest id in its group as
    ``component_id``, the ``group_size``, a ``kept`` flag, and its ``text_key``. Exactly one row per group is kept: the
    one with the smallest id, with ties broken arbitrarily. Null ids sort last. All texts with no words fall into the
    same group.
    """
    fingerprint = simhash(text_or_empty(), shingle).alias("bits")
    hashed_docs = Stored(
        documents.select(doc_id(), text_key(), fingerprint).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "row")
    fingerprint_groups_df = hashed_docs.df.groupBy("bits").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    distinct_fingerprints = hashed_docs.store(fingerprint_groups_df)

    labels_df = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "bits")
    labelled = distinct_fingerprints.store(
        distinct_fingerprints.df.join(labels_df, "bits", "left")
    )
    linked_df = labelled.df.filter(col("label").isNotNull())
    components_df = linked_df.groupBy("label").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    groups_df = lookup_join(
        labelled.view(linked_df.select("bits", "label")),
        labelled.store(components_df).df,
        ["label"],
        "inner",
    )
    grouped_docs_df = lookup_join(
        hashed_docs,
        groups_df.unionByName(labelled.df.filter(isnull("label"))),
        ["bits"],
        "inner",
    )
    return compact_partitions(grouped_docs_df, hashed_docs.rows).select(
        "doc_id",
        format_string("%016x", "bits").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate documents, keeping one from each group found by :func:`find_near_duplicates`."""
    return filter_by_verdicts(
        documents,
        find_near_duplicates(documents, shingle, max_distance).filter(
            col("group_size") > 1
        ),
    )
