"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_key kept one all row bits hash word blob block score size group shard trains found tokenizer".split()

_VOCABULARY = [
    f"{prefix}{suffix}"
    for prefix in ("ka", "Lo", "mí", "nu", "ß", "水")
    for suffix in range(60)
]


def generate_text(seed: int, num_words: int, vocabulary: int = len(_VOCABULARY)) -> str:
    """Generate space-separated random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(_VOCABULARY[:vocabulary], k=num_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of documents with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(
        list(documents), "doc_id bigint, text string"
    ).withColumns(extra_columns)


# Covers nulls, empty and very long texts, duplicate texts, ids and rows, and unusual whitespace and characters.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, generate_text(1, 120)),
    (2, generate_text(1, 120).replace("ka", "KA")),
    (3, generate_text(1, 120).replace("mí", "MÍ")),
    (4, f"{generate_text(2, 30)}\n\n{generate_text(1, 80)}\t {generate_text(3, 5)} "),
    (5, None),
    (6, ""),
    (7, " \t\r\n\x0b\x0c"),
    (8, "single"),
    (9, "two words"),
    (10, "no break \x00 nul \x1c 😀😀 İ"),
    (11, generate_text(4, 60)),
    (11, generate_text(4, 60)),
    (12, generate_text(5, 70)),
    (12, generate_text(6, 70)),
    (13, generate_text(5, 70)),
    (None, generate_text(6, 70)),
    (None, generate_text(7, 55)),
    (None, None),
    (-(2**62), generate_text(7, 52)),
    (14, "la " * 300),
    (15, f"{generate_text(8, 120_000)} {'x' * 200_000} {generate_text(1, 60)}"),
]
