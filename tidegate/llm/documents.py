"""Column expressions for documents, and filtering by an operator's keep/drop verdicts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    every,
    lit,
    some,
    translate,
    xxhash64,
)

from tidegate.plans.scratch import Stored


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_key() -> Column:
    """Return a cheap hash of the text, used in the verdict join key to distinguish rows that share an id."""
    return xxhash64("text").alias("text_key")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def total_span_length(spans: Column | str) -> Column:
    """Sum ``end - start`` over an array of spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents whose (``doc_id``, ``text_key``, ``kept``) verdict has ``kept`` set to false.

    Only the rejected keys are joined, so the texts are not shuffled unless there are many such keys. If rows with the
    same id and text have conflicting verdicts, one of them is kept.
    """
    outcomes_df = verdicts.groupBy("doc_id", "text_key").agg(
        every("kept").alias("all"), some("kept").alias("one")
    )
    rejected_keys = Stored(outcomes_df.filter(~col("all")), divided=count_if("one"))

    def join_documents(keys_df: DataFrame, how: str) -> DataFrame:
        same_id = documents["doc_id"].eqNullSafe(keys_df["doc_id"])
        return documents.join(
            keys_df, same_id & (xxhash64(documents["text"]) == keys_df["text_key"]), how
        )

    filtered_df = join_documents(rejected_keys.hinted(), "anti")
    if not rejected_keys.metrics["divided"]:
        return filtered_df
    return filtered_df.union(
        join_documents(rejected_keys.hinted().filter("one"), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
