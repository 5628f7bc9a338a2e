"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Each query that can be expressed in SQL is followed by its DuckDB equivalent.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tidegate.files import FileSystemClient
from tidegate.llm.decontamination import find_contamination
from tidegate.llm.documents import doc_id, lower_ascii, text_or_empty
from tidegate.llm.exact_duplicates import find_exact_duplicates
from tidegate.llm.language_model import InterpolatedModel
from tidegate.llm.near_duplicates import find_near_duplicates
from tidegate.llm.quality import THRESHOLD, QualityClassifier, train_quality_classifier
from tidegate.llm.repeated_passages import remove_repeated_passages
from tidegate.llm.secret_scans import BASE_RULES, SecretLedger
from tidegate.llm.sharding import assign_shards
from tidegate.llm.token_totals import WORD_COUNTER, TokenCounter, TokenLedger
from tidegate.llm.tokenizing import PieceCodec, tokenize_documents
from tidegate.plans.scratch import create_scratch_folder
from tidegate.session import configure

# Parquet files split only at row group boundaries, so a file below this size is usually read by a single task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_BYTES_PER_TASK = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repartition_small_table(documents: DataFrame) -> DataFrame:
    """Repartition a small single-file table so expensive work uses every core. Other tables are returned unchanged."""
    spark = documents.sparkSession
    files = documents.inputFiles()
    size_bytes = (
        FileSystemClient(spark, files[0]).size(unquote(files[0]))
        if len(files) == 1
        else _ROW_GROUP_BYTES
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        documents.repartition(num_partitions, "doc_id")
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else documents
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, by the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with the benchmark, and summarise the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(repartition_small_table(documents), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
patterns AS (
    SELECT item, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM texts, (SELECT DISTINCT n FROM patterns)),
hits AS (SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM runs JOIN patterns USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out a seventh of the corpus."""
    model = InterpolatedModel(
        repartition_small_table(read_table(spark, data_dir, "documents")),
        trains=~in_fold(2, 7),
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return model.scores().select(
        "doc_id", (~col("trains")).alias("held_out"), *metric_columns
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, and whether they match the reference library and round-trip to the text."""
    return tokenize_documents(
        repartition_small_table(read_table(spark, data_dir, "documents")),
        PieceCodec(spark),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for possible credentials using a new ledger, and report them as ``kind:start:end`` spans.

    Findings of the three base kinds are also counted, and ``base_sha256`` is a digest of their entries in ``spans``.
    """
    ledger = SecretLedger(spark, create_scratch_folder(spark, "secrets"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "place.doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in a 50-word window seen in an earlier document, and hash the remaining words."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_passages(
        repartition_small_table(read_table(spark, data_dir, "documents"))
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""WITH
texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
runs AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING) AS run
    FROM words QUALIFY place + 50 <= n),
repeated AS (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Fingerprints within a Hamming distance of three are linked.
    """
    groups_df = find_near_duplicates(
        repartition_small_table(read_table(spark, data_dir, "documents"))
    )
    return groups_df.select(
        "doc_id", "fingerprint", "component_id", "group_size", "kept"
    )


def quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on ``documents``, holding out a fifth of the labels for evaluation."""
    return train_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    score = quality_classifier(spark, documents, data_dir).score()
    scored_df = repartition_small_table(documents).select(
        doc_id(), in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards, co-locating identical texts.

    ``law`` names the balancing strategy: shards have nearly equal sizes in bytes. Adding a shard would reassign all
    groups, so ``grown_shard`` cannot be determined in advance and is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_ledger(spark: SparkSession, path: str) -> TokenLedger:
    """Return the ledger at ``path``, configured to count words and the default SentencePiece model's tokens."""
    return TokenLedger(
        spark, path, [TokenCounter.of_pieces(PieceCodec(spark)), WORD_COUNTER]
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document, byte and token counts by source, language and tokenizer version, using a new ledger."""
    ledger = token_ledger(spark, create_scratch_folder(spark, "tokens"))
    ledger.commit(
        "first load", repartition_small_table(read_table(spark, data_dir, "documents"))
    )
    return ledger.totals()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its exact-duplicate group and a digest of its text."""
    digest = sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")
    groups_df = find_exact_duplicates(
        repartition_small_table(read_table(spark, data_dir, "documents")), digest
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = f"""WITH digests AS (SELECT doc_id, sha256({_LOWERED}) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)"""
