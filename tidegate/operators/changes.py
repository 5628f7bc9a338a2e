"""Change feed operators: latest row per key, SCD Type 2 history and deduplication of redelivered messages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from tidegate.operators.running import (
    last_before,
    next_value,
    sum_before,
    with_running_columns,
)
from tidegate.plans.scratch import Stored
from tidegate.session import broadcast_rows

# Below this fraction, splitting off the rows with unique keys is not worth the extra scan.
_MIN_UNIQUE_FRACTION = 0.25


def get_latest_rows(df: DataFrame, key: str, modified_col: str) -> DataFrame:
    """Return the row with the greatest ``modified_col`` for each key.

    Ties are broken by the greatest values in the remaining columns, with nulls lowest. The result is independent of
    row order, so this can be applied to arbitrary subsets and then to the union of their results.
    """
    sort_key = struct(modified_col, *df.drop(key, modified_col).columns)
    return (
        df.groupBy(key)
        .agg(F.max(sort_key).alias("_winner"))
        .select(key, "_winner.*")
        .select(*df.columns)
    )


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique ``key`` and potential duplicates, which include null keys.

    Only key hashes are shuffled. Duplicate keys are recorded in a bounded-size bitmap, which is broadcast. A unique key
    that collides with one of them is also treated as a potential duplicate, as are all rows if too few would qualify as
    unique. ``df`` is scanned up to three times, so it should be materialised.
    """
    num_words = max(broadcast_rows(df.sparkSession), 1)
    hashed_df = df.withColumn("_hash", xxhash64(key))
    observation = Observation()
    unique_fraction = zeroifnull(count_if(col("count") == 1) / F.sum("count"))
    counts_df = (
        hashed_df.groupBy("_hash")
        .count()
        .observe(observation, unique_fraction.alias("single_share"))
    )
    duplicate_hashes = Stored(counts_df.filter(col("count") > 1).select("_hash"))
    unset_bit_fraction = math.exp(-duplicate_hashes.rows / (64 * num_words))
    if observation.get["single_share"] * unset_bit_fraction < _MIN_UNIQUE_FRACTION:
        return df.limit(0), df

    word_index = pmod(shiftright("_hash", 6), num_words).alias("_word")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    bitmap_df = duplicate_hashes.df.groupBy(word_index).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = hashed_df.select("*", word_index).join(
        broadcast(bitmap_df), "_word", "left"
    )
    is_unique = col(key).isNotNull() & (zeroifnull("_bits").bitwiseAND(bit_mask) == 0)
    return joined_df.filter(is_unique).select(*df.columns), joined_df.filter(
        ~is_unique
    ).select(*df.columns)


def build_scd2_history(
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    current_versions: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's ``tracked_cols`` are unchanged.

    Changes are ordered by ``arrival_time``, then ``seq``. Each row has a 1-based ``version_no``, a ``valid_from`` and a
    ``valid_to``, which is null for the current version. To extend an existing history, pass ``current_versions`` with
    each key's version in effect just before these changes. Those rows are returned with an updated ``valid_to``.
    """
    records_df = changes.select(
        key,
        *tracked_cols,
        col("arrival_time").alias("valid_from"),
        "seq",
        lit(1).cast("long").alias("_versions"),
    )
    if current_versions is not None:
        existing_df = current_versions.select(
            key, *tracked_cols, "valid_from", col("version_no").alias("_versions")
        )
        records_df = records_df.unionByName(existing_df, allowMissingColumns=True)
    order_cols = ["valid_from", "seq"]
    timeline = Stored(records_df)
    lagged_df = with_running_columns(
        timeline, [key], order_cols, _previous=last_before(struct(*tracked_cols))
    )
    version_starts = timeline.derive(
        lagged_df.filter(~struct(*tracked_cols).eqNullSafe(col("_previous"))).drop(
            "_previous"
        )
    )
    versions_df = with_running_columns(
        version_starts,
        [key],
        order_cols,
        _earlier=sum_before("_versions"),
        valid_to=next_value("valid_from"),
    )
    version_no = (col("_earlier") + col("_versions")).alias("version_no")
    return versions_df.select(key, version_no, *tracked_cols, "valid_from", "valid_to")


def offset_word_index() -> Column:
    """Return the index of the 64-bit bitmap word that contains a message's offset."""
    return shiftright("topic_offset", 6).alias("word")


def _offset_bit() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod("topic_offset", lit(64)).cast("int")
    )


def build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build bitmaps with one bit per message offset, as (``topic_partition``, ``word``, ``bits``, ``deliveries``)."""
    return messages.groupBy("topic_partition", offset_word_index()).agg(
        bit_or(_offset_bit()).alias("bits"), count("*").alias("deliveries")
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps produced by :func:`build_offset_bitmaps`."""
    return bitmaps.groupBy("topic_partition", "word").agg(
        bit_or("bits").alias("bits"), F.sum("deliveries").alias("deliveries")
    )


def deduplicate_messages(
    messages: DataFrame, seen_bitmaps: DataFrame | None = None
) -> DataFrame:
    """Keep the row with the lowest ``seq`` per topic partition and offset, excluding offsets in ``seen_bitmaps``."""
    dedup_keys = ["topic_partition", "topic_offset"]
    first_delivery = min_by(struct(*messages.drop(*dedup_keys).columns), "seq")
    deduped_df = (
        messages.groupBy(*dedup_keys)
        .agg(first_delivery.alias("_first"))
        .select(*dedup_keys, "_first.*")
    )
    if seen_bitmaps is not None:
        # Deduplication leaves at most 64 rows per bitmap word, so this join has no hot keys.
        joined_df = deduped_df.select("*", offset_word_index()).join(
            seen_bitmaps, ["topic_partition", "word"], "left"
        )
        deduped_df = joined_df.filter(zeroifnull("bits").bitwiseAND(_offset_bit()) == 0)
    return deduped_df.select(*messages.columns)
