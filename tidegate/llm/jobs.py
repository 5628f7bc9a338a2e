"""Commands for the corpus operators. Each reads Parquet documents and writes its result to a new Parquet directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tidegate.llm import (
    decontamination,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
)
from tidegate.llm.exact_duplicates import drop_exact_duplicates
from tidegate.llm.language_model import MAX_ORDER, InterpolatedModel
from tidegate.llm.queries import repartition_small_table, token_ledger
from tidegate.llm.secret_scans import SecretLedger
from tidegate.llm.tokenizing import PieceCodec, tokenize_documents
from tidegate.session import configure


def drop_junk(
    spark: SparkSession,
    documents: str,
    labels: str,
    to: str,
    *,
    threshold: float = quality.THRESHOLD,
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the (doc_id, quality) rows of ``labels``."""
    documents_df = _read_table(spark, documents)
    classifier = quality.train_quality_classifier(
        documents_df, _read_table(spark, labels)
    )
    return _write_and_reload(
        quality.drop_low_quality(documents_df, classifier, threshold), to
    )


def drop_copies(spark: SparkSession, documents: str, to: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    return _write_and_reload(drop_exact_duplicates(_read_table(spark, documents)), to)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    to: str,
    *,
    max_distance: int = near_duplicates.MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking fingerprints within Hamming distance ``max_distance``."""
    return _write_and_reload(
        near_duplicates.drop_near_duplicates(
            _read_table(spark, documents), max_distance=max_distance
        ),
        to,
    )


def drop_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    to: str,
    *,
    window: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that share a ``window``-word n-gram with the (item_id, text) rows of ``benchmark``."""
    return _write_and_reload(
        decontamination.drop_contaminated(
            _read_table(spark, documents), _read_table(spark, benchmark), window
        ),
        to,
    )


def cut_repeats(
    spark: SparkSession,
    documents: str,
    to: str,
    *,
    window: int = repeated_passages.WINDOW_WORDS,
) -> DataFrame:
    """Remove every ``window``-word n-gram that also appears in an earlier document."""
    return _write_and_reload(
        repeated_passages.remove_repeated_passages(
            _read_table(spark, documents), window
        ),
        to,
    )


def score_fluency(
    spark: SparkSession,
    documents: str,
    training: str,
    to: str,
    *,
    order: int = MAX_ORDER,
) -> DataFrame:
    """Compute each document's probability and perplexity under an n-gram model fitted to the ``training`` documents."""
    scoring_df, training_df = (
        _read_table(spark, path).select(
            "doc_id", "text", lit(is_training).alias("trains")
        )
        for path, is_training in ((documents, False), (training, True))
    )
    scores_df = InterpolatedModel(
        scoring_df.union(training_df), col("trains"), order
    ).scores()
    return _write_and_reload(scores_df.filter(~col("trains")).drop("trains"), to)


def scan_secrets(
    spark: SparkSession,
    documents: str,
    ledger: str,
    to: str,
    *,
    place: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan documents for credentials, one row per finding, reusing results cached in the ``ledger`` directory.

    The ``place`` columns identify each finding's location; for file histories, use the path and revision columns.
    """
    findings_df = SecretLedger(spark, ledger).scan(_read_table(spark, documents), place)
    return _write_and_reload(findings_df.select("place.*", inline("findings")), to)


def count_tokens(
    spark: SparkSession,
    documents: str,
    ledger: str,
    batch: str,
    *,
    deleted: str | None = None,
) -> DataFrame:
    """Update the token totals by upserting documents and removing the ``deleted`` ids. Idempotent per ``batch``."""
    totals_ledger = token_ledger(spark, ledger)
    totals_ledger.commit(
        batch,
        _read_table(spark, documents),
        _read_table(spark, deleted) if deleted else None,
    )
    return totals_ledger.totals()


def plan_shards(
    spark: SparkSession,
    documents: str,
    to: str,
    *,
    shards: int = sharding.DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by size in bytes."""
    return _write_and_reload(
        sharding.assign_shards(_read_table(spark, documents), shards), to
    )


def write_shards(
    spark: SparkSession,
    documents: str,
    to: str,
    *,
    shards: int = sharding.DEFAULT_NUM_SHARDS,
    together: str | None = None,
) -> DataFrame:
    """Write size-balanced shard directories, co-locating equal texts, or rows that match on column ``together``."""
    return sharding.write_shards(
        _read_table(spark, documents), to, shards, col(together) if together else None
    )


def encode(
    spark: SparkSession, documents: str, to: str, *, model: str | None = None
) -> DataFrame:
    """Tokenize the texts into verified ``token_ids`` using a SentencePiece ``model`` file."""
    return _write_and_reload(
        tokenize_documents(_read_table(spark, documents), PieceCodec(spark, model)), to
    )


def decode(
    spark: SparkSession, encoded: str, to: str, *, model: str | None = None
) -> DataFrame:
    """Decode the ``token_ids`` written by ``encode`` back into text."""
    text = PieceCodec(spark, model).decode(col("token_ids"))
    return _write_and_reload(
        _read_table(spark, encoded).select("doc_id", text.alias("text")), to
    )


JOBS = (
    drop_junk,
    drop_copies,
    drop_near_copies,
    drop_leaks,
    cut_repeats,
    score_fluency,
    scan_secrets,
    count_tokens,
    plan_shards,
    write_shards,
    encode,
    decode,
)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    df = configure(spark).read.parquet(path)
    return repartition_small_table(df) if "doc_id" in df.columns else df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
