"""Text quality classification with a factorisation machine over word, structure and metadata features.

Quality signals interact: a low ratio of distinct words is normal in a very long text but suspicious in a short one. A
factorisation machine learns these pairwise feature interactions without a separate weight for each pair.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from tidegate.llm.arrays import apply_in_chunks, counts_to_offsets, build_struct_array
from tidegate.llm.documents import doc_id, text_or_empty
from tidegate.llm.factorisation import FactorisationMachine, SparseRows
from tidegate.llm.words import LOWER_CASE, Words
from tidegate.plans.scratch import Stored
from tidegate.session import shuffle_partitions

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 10_000
RANK = 8

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_BINS = 16

# Feature vector layout: hashed words, hashed metadata, statistics, one-hot bins of each statistic, intercept.
_WORD_SLOTS = 2**14
_METADATA_SLOTS = 2**12
_STATISTICS_OFFSET = _WORD_SLOTS + _METADATA_SLOTS
_BINS_OFFSET = _STATISTICS_OFFSET + _NUM_STATISTICS
_INTERCEPT_SLOT = _BINS_OFFSET + _NUM_STATISTICS * _NUM_BINS


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation ``machine`` and the ``metadata`` column expressions it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a document is high quality. Null text is treated as empty."""
        model = self.machine

        def predict_probabilities(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(text_features(texts, metadata)))

        return apply_in_chunks(
            predict_probabilities,
            "double",
            text_or_empty(),
            _metadata_feature_indices(self.metadata),
        )


def size_bucket_columns() -> list[Column]:
    """Return the default metadata features: log2 buckets of a document's character and newline counts."""
    sizes = (length(text_or_empty()), regexp_count(text_or_empty(), lit("\n")))
    return [floor(log2(size + 1)) for size in sizes]


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = RANK,
) -> QualityClassifier:
    """Train a classifier on ``documents`` joined by ``doc_id`` to ``labels``, whose ``quality`` is 1 (good) or 0.

    Each ``metadata`` expression is a categorical feature, with null as its own category; the default is
    :func:`size_bucket_columns`. At most ``max_rows`` documents are sampled by a hash of their id. Their features are
    computed on the cluster and the model is fitted on the driver, where a document takes a few kilobytes and at most
    200 KB.

    Null labels and labels with a null or unmatched id are ignored. Duplicate labels are averaged, and if several texts
    share an id, the first in sort order is used. With no training data, every score is 0.5.
    """
    metadata = size_bucket_columns() if metadata is None else metadata
    valid_labels_df = labels.select(doc_id(), col("quality").cast("double")).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("label")
    )
    sampled_labels_df = (
        valid_labels_df.join(documents.select(doc_id()), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )

    inputs = struct(
        text_or_empty(), _metadata_feature_indices(metadata).alias("metadata")
    )
    training_df = (
        documents.select(doc_id(), inputs.alias("inputs"))
        .join(Stored(sampled_labels_df).hinted(), "doc_id")
        .repartition(shuffle_partitions(documents.sparkSession), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
    )
    features = apply_in_chunks(
        _features_to_arrow,
        "slots array<int>, values array<double>",
        "inputs.text",
        "inputs.metadata",
    )
    table = (
        training_df.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    indices, values = table["features"].combine_chunks().flatten()
    feature_matrix = SparseRows(
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return QualityClassifier(
        FactorisationMachine.fit(
            feature_matrix, table["label"].to_numpy(), _INTERCEPT_SLOT + 1, rank
        ),
        metadata,
    )


def drop_low_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``. Rows are scored independently, with no shuffle."""
    return documents.filter(classifier.score() >= threshold)


def text_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each text.

    Word features are the square roots of the relative term frequencies, so they have unit L2 norm.
    """
    words = Words(texts, LOWER_CASE)
    hashes = words.hashes()
    doc_word_keys, counts = np.unique(
        words.owners * _WORD_SLOTS + (hashes % _WORD_SLOTS).astype(np.int64),
        return_counts=True,
    )
    doc_indices, word_indices = np.divmod(doc_word_keys, _WORD_SLOTS)

    statistics = np.sqrt(_compute_text_statistics(words, hashes))
    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    non_word_indices = np.hstack(
        [
            np.broadcast_to(
                _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS), statistics.shape
            ),
            _BINS_OFFSET + np.arange(_NUM_STATISTICS) * _NUM_BINS + bins,
            _WORD_SLOTS + metadata.flatten().to_numpy().reshape(len(texts), -1),
            np.full((len(texts), 1), _INTERCEPT_SLOT),
        ]
    )
    non_word_values = np.ones(non_word_indices.shape)
    non_word_values[:, :_NUM_STATISTICS] = statistics

    word_feature_counts = np.bincount(doc_indices, minlength=len(texts))
    insert_positions = np.repeat(
        counts_to_offsets(word_feature_counts)[:-1], non_word_indices.shape[1]
    )
    indices = np.insert(word_indices, insert_positions, non_word_indices.ravel())
    values = np.insert(
        np.sqrt(counts / words.counts[doc_indices]),
        insert_positions,
        non_word_values.ravel(),
    )
    return SparseRows(
        word_feature_counts + non_word_indices.shape[1],
        indices.astype(np.int32),
        values,
    )


def _compute_text_statistics(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return one row of ratios from 0 to 1 per text.

    The columns are the fractions of each byte class, the most frequent word, distinct words, consecutive duplicate
    words, duplicate trigrams, and duplicate lines.
    """
    class_masks = np.array(
        [np.bincount(list(byte_class), minlength=256) for byte_class in _BYTE_CLASSES]
    )
    statistics = np.zeros((len(words.texts), _NUM_STATISTICS))
    for row, text, word_hashes in zip(
        statistics, words.texts, np.split(hashes, words.first[1:-1])
    ):
        row[: len(class_masks)] = (
            class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1)
        )
        if len(word_hashes):
            counts = np.unique(word_hashes, return_counts=True)[1]
            trigram_hashes = np.sort(
                word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:]
            )
            repeat_counts = (
                np.count_nonzero(values[1:] == values[:-1])
                for values in (word_hashes, trigram_hashes)
            )
            lines = [line for line in text.splitlines() if line]
            row[len(class_masks) : -1] = [
                count / len(word_hashes)
                for count in (counts.max(), len(counts), *repeat_counts)
            ]
            row[-1] = 1 - len(set(lines)) / len(lines)
    return statistics


def _features_to_arrow(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    features = text_features(texts, metadata)
    indices, values = (
        pa.ListArray.from_arrays(counts_to_offsets(features.counts), array)
        for array in (features.slots, features.values)
    )
    return build_struct_array(slots=indices, values=values)


def _metadata_feature_indices(metadata: Sequence[Column]) -> Column:
    indices = (
        pmod(xxhash64(lit(position), column), _METADATA_SLOTS)
        for position, column in enumerate(metadata)
    )
    return F.array(*indices).cast("array<int>")
