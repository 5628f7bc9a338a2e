"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full-text hash.

Texts are duplicates if they are identical after lowercasing ASCII letters. Each stage only considers the candidates
left by the previous one. The texts are never shuffled: only their keys are, after map-side aggregation, and each
filtering stage broadcasts its result as a fixed-size bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidegate.llm.documents import (
    doc_id,
    lower_ascii,
    filter_by_verdicts,
    text_key,
    text_or_empty,
)
from tidegate.plans.scratch import Stored, compact_partitions
from tidegate.plans.skew import lookup_join

PREFIX_CHARACTERS = 256

# Bitmap size in 64-bit words. Bounds the broadcast size regardless of corpus size.
BITMAP_WORDS = 2**20


def find_exact_duplicates(
    documents: DataFrame,
    *extra_cols: Column,
    prefix: int = PREFIX_CHARACTERS,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return one row per document with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Exactly one row per group is kept: the one with the largest id, with nulls ranked lowest and ties broken
    arbitrarily. Null and empty texts are treated as equal. ``text_key`` is null for texts that were never fully hashed.
    The named columns in ``extra_cols`` are computed from the documents and added to the result.

    The bitmap filters can produce false positives, more often as the number of candidate groups approaches the number
    of bits. A false positive costs an extra hash but never changes the result.
    """
    length = octet_length(text_or_empty())
    prefix_hash = xxhash64(length, lower_ascii(substring(text_or_empty(), 1, prefix)))
    df = documents.select(
        struct(doc_id(), *extra_cols).alias("shown"),
        "text",
        lit(True).alias("survives"),
    )
    for key in (length, prefix_hash):
        df = _refine_candidates(df, key, bitmap_words)

    is_candidate = col("survives")
    hashed = Stored(
        df.select(
            "shown",
            when(is_candidate, unhex(sha2(lower_ascii(text_or_empty()), 256))).alias(
                "digest"
            ),
            when(is_candidate, text_key()).alias("text_key"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = struct(col("shown.doc_id"), "text_key", "row")
    candidates_df = hashed.df.filter(col("digest").isNotNull())
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    unique_df = hashed.df.filter(isnull("digest")).withColumns(
        {"keeper": sort_key, "group_size": lit(1).cast("long")}
    )
    joined_df = lookup_join(
        hashed.view(candidates_df), hashed.store(groups_df).df, ["digest"], "inner"
    )
    return (
        compact_partitions(joined_df, hashed.rows)
        .unionByName(unique_df)
        .select(
            "shown.*",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("row") == col("keeper.row")).alias("kept"),
            "text_key",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row that :func:`find_exact_duplicates` selects from each group."""
    return filter_by_verdicts(
        documents, find_exact_duplicates(documents).filter(col("group_size") > 1)
    )


def _refine_candidates(df: DataFrame, key: Column, bitmap_words: int) -> DataFrame:
    """Update ``survives`` so that a row remains a candidate only if another candidate may share its ``key``."""
    duplicates_df = (
        df.filter("survives")
        .groupBy(xxhash64(key).alias("hash"))
        .count()
        .filter(col("count") > 1)
    )
    word_index = pmod(shiftright("hash", 6), bitmap_words)
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = Stored(
        compact_partitions(
            duplicates_df.groupBy(word_index.alias("word")).agg(
                bit_or(bit_mask).alias("bits")
            ),
            bitmap_words,
        )
    )
    keyed_df = df.withColumn("hash", when(col("survives"), xxhash64(key))).withColumn(
        "word", word_index
    )
    is_set = zeroifnull(col("bits").bitwiseAND(bit_mask)) != 0
    return keyed_df.join(broadcast(bitmap.df), "word", "left").select(
        "shown", "text", is_set.alias("survives")
    )
