"""Turning texts into the token ids of a SentencePiece model and back, with the ``tokenizers`` library.

Most words of a corpus are repeats. Where the model allows it, a task therefore sends only the words that it has not met
yet to the library, in batches that run on several threads. To verify a text, the ids of each word are compared with
those of the ``sentencepiece`` library, and the ids of the whole text are decoded and compared with the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidegate.llm.arrays import (
    split_at_offsets,
    apply_in_chunks,
    counts_to_offsets,
    build_struct_array,
)
from tidegate.llm.documents import doc_id, text_or_empty
from tidegate.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from tidegate.llm.words import SPACE

DEFAULT_MODEL = "piece_bpe_32k.model"
THREADS = 2

_WORDS_PER_CALL = 16_384
_WORDS_PER_PHRASE = 32
_MAX_CACHE_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 130

# Matches a word containing neither a space nor the space marker's first byte. Only its first piece starts with a marker.
_PLAIN_WORD = re.compile(rb"[^ \xE2]+ ")


class PieceCodec:
    """Column expressions that encode and decode with the model at ``path``.

    The path is a local file or a URI that Spark can read, and defaults to ``DEFAULT_MODEL`` in the directory set
    by the environment variable ``TOKENIZER_DIR``. The model is broadcast, so executors do not need the file.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, threads: int = THREADS
    ):
        model_bytes = _read_binary_file(
            spark, path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model = PieceModel(model_bytes)
        model_data = {
            "content": model_bytes,
            "tokenizer": model.tokenizer().to_str(),
            "words_stand_alone": model.words_stand_alone,
            "maps_characters": bool(model.character_map),
            "is_control": np.array([piece.kind == CONTROL for piece in model.pieces]),
            "opens_word": np.array(
                [
                    model.dummy_prefix and piece.text.startswith(SPACE_MARKER)
                    for piece in model.pieces
                ]
            ),
        }
        self.version = f"sentencepiece@{hashlib.sha256(model_bytes).hexdigest()[:12]}"
        self._worker = _TokenizerWorker(
            spark.sparkContext.broadcast(model_data), threads
        )

    def encode(self, text: Column) -> Column:
        """Encode a text to token ids, without BOS or EOS tokens. A null text yields an empty array."""
        return apply_in_chunks(self._worker.encode, "array<int>", text)

    def count(self, text: Column) -> Column:
        """Count the token ids that :meth:`encode` returns."""
        return apply_in_chunks(self._worker.count, "int", text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Nulls and control pieces are skipped; an out-of-vocabulary id raises an error."""
        return apply_in_chunks(
            self._worker.decode, "string", array_compact(ids.cast("array<int>"))
        )

    def encode_verified(self, text: Column) -> Column:
        """Return a struct of the ``token_ids``, their ``parity`` with ``sentencepiece``, and whether they ``round_trip``."""
        return apply_in_chunks(
            self._worker.encode_verified,
            "token_ids array<int>, parity boolean, round_trip boolean",
            text,
        )


def tokenize_documents(documents: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens`` and the fields of :meth:`PieceCodec.encode_verified`.

    Null and empty texts have no tokens. ``round_trip`` is false when encoding is lossy: due to normalisation, an
    unknown piece, or the character U+2581 in the text, which every model treats as a space.
    """
    encoded = documents.select(
        doc_id(), codec.encode_verified(text_or_empty()).alias("encoded")
    )
    return encoded.select(
        "doc_id", size("encoded.token_ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def _read_binary_file(spark: SparkSession, path: str) -> bytes:
    if not urlsplit(path).scheme:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class _WordCache:
    """A size-bounded cache of per-word encoding or decoding results."""

    def __init__(self, translate: Callable[[Sequence[bytes]], dict[bytes, bytes]]):
        self._translate = translate
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def joined(
        self, words: pa.Array, first_word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated result bytes for all words, and the byte offsets at ``first_word_indices``."""
        if self._size > _MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for batch in batched(
            [word for word in distinct_words if word not in cache], _WORDS_PER_CALL
        ):
            new_entries = self._translate(batch)
            cache.update(new_entries)
            self._size += sum(
                map(len, chain(batch, new_entries.values()))
            ) + _BYTES_PER_ENTRY * len(batch)
        results = pa.array(
            [cache[word] for word in distinct_words], pa.large_binary()
        ).take(dict_encoded.indices)
        offsets = counts_to_offsets(pc.binary_length(results).to_numpy())
        return (
            np.frombuffer(results.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets[first_word_indices],
        )


class _TokenizerWorker:
    """The executor-side tokenizer. The underlying tokenizers are loaded lazily within the task."""

    def __init__(self, model_data: Broadcast[dict], threads: int):
        self._parts, self._threads = model_data, threads
        self._disputed: set[bytes] = set()

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encoded(self._encoder, *self._words(texts))

    def count(self, texts: pa.Array) -> pa.Array:
        return self.encode(texts).value_lengths()

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = self._words(texts)
        ids = self._encoded(self._verifying_encoder, words, first_word_indices)
        parity = np.ones(len(texts), bool)
        if self._disputed:
            is_mismatch = pc.is_in(
                words, pa.array(self._disputed, words.type)
            ).to_numpy(zero_copy_only=False)
            parity = ~np.logical_or.reduceat(is_mismatch, first_word_indices[:-1])
        round_trip = pc.equal(
            self.decode(ids).cast(pa.large_binary()),
            texts.cast(pa.large_binary()).fill_null(b""),
        )
        return build_struct_array(token_ids=ids, parity=parity, round_trip=round_trip)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        is_control = self._parts.value["is_control"]
        is_word_start = self._parts.value["opens_word"]
        ids = id_lists.flatten().to_numpy()
        if ((ids < 0) | (ids >= len(is_control))).any():
            raise ValueError(f"token ids must be from 0 to {len(is_control) - 1}")
        non_control_indices = np.flatnonzero(~is_control[ids])
        ids = ids[non_control_indices]
        text_offsets = np.searchsorted(
            non_control_indices,
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        is_boundary = np.append(is_word_start[ids], False)
        has_prefix = is_boundary[text_offsets[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        texts = split_at_offsets(
            *self._decoder.joined(
                split_at_offsets(ids, word_offsets),
                np.searchsorted(word_offsets, text_offsets),
            )
        )
        return pc.if_else(
            has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        ).cast(pa.string())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of the texts, each with a trailing space, and the index of each text's first word.

        Texts are split at the first space after a word; the next word's dummy prefix restores that space.
        """
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b" ".join([*raw_texts, b""]), np.uint8)
        text_offsets = counts_to_offsets([len(text) + 1 for text in raw_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._parts.value["words_stand_alone"]:
            is_boundary[2:] = (
                (data[1:] == SPACE)
                & (data[:-1] != SPACE)
                & (data[:-1] != SPACE_MARKER.encode()[-1])
            )
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return split_at_offsets(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    @staticmethod
    def _encoded(
        encoder: _WordCache, words: pa.Array, first_word_indices: np.ndarray
    ) -> pa.Array:
        data, offsets = encoder.joined(words, first_word_indices)
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(offsets // ids.itemsize, ids)

    def _encode_words(
        self, words: Sequence[bytes], verify: bool = False
    ) -> dict[bytes, bytes]:
        """Encode words. Plain words are joined into phrases and split afterwards to amortise the per-text overhead."""
        model_data = self._parts.value
        can_join = model_data["words_stand_alone"] and not model_data["maps_characters"]
        plain_words, other_words = [], []
        for word in words:
            (
                plain_words if can_join and _PLAIN_WORD.fullmatch(word) else other_words
            ).append(word)
        encoded = self._encode_phrases(
            [*batched(plain_words, _WORDS_PER_PHRASE), *batched(other_words, 1)], verify
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        other_offsets = counts_to_offsets(list(map(len, encoded)))[
            -1 - len(other_words) :
        ]
        word_offsets = np.append(
            np.flatnonzero(model_data["opens_word"][ids[: other_offsets[0]]]),
            other_offsets,
        )
        return dict(
            zip(
                plain_words + other_words,
                split_at_offsets(ids, word_offsets).to_numpy(zero_copy_only=False),
                strict=True,
            )
        )

    def _encode_phrases(
        self, phrases: Sequence[Sequence[bytes]], verify: bool
    ) -> list[list[int]]:
        """Encode each phrase. If one fails verification, re-encode its words individually to find the mismatches."""
        texts = [b"".join(phrase)[:-1].decode(errors="replace") for phrase in phrases]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        if verify:
            expected = self._processor.encode(texts, num_threads=self._threads)
            for phrase, actual_ids, expected_ids in zip(phrases, encoded, expected):
                if len(phrase) == 1:
                    self._disputed.update(phrase if actual_ids != expected_ids else ())
                elif actual_ids != expected_ids:
                    self._encode_phrases(list(batched(phrase, 1)), verify)
        return encoded

    def _decode_words(self, words: Sequence[bytes]) -> dict[bytes, bytes]:
        """Decode words, restoring the leading space that the library strips as a dummy prefix."""
        is_word_start = self._parts.value["opens_word"].tolist()
        ids = [array("i", word).tolist() for word in words]
        texts = self._tokenizer.decode_batch(ids, skip_special_tokens=False)
        return {
            word: (" " * is_word_start[token_ids[0]] + text).encode()
            for word, token_ids, text in zip(words, ids, texts)
        }

    @cached_property
    def _encoder(self) -> _WordCache:
        return _WordCache(self._encode_words)

    @cached_property
    def _verifying_encoder(self) -> _WordCache:
        return _WordCache(lambda words: self._encode_words(words, verify=True))

    @cached_property
    def _decoder(self) -> _WordCache:
        return _WordCache(self._decode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # The library sizes its thread pool on first use in a process, and would otherwise use every core on the machine.
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(self._threads > 1).lower(),
            RAYON_NUM_THREADS=str(self._threads),
        )
        return Tokenizer.from_str(self._parts.value["tokenizer"])

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._parts.value["content"])
