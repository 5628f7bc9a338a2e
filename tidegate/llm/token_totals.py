"""Maintain a corpus's token totals incrementally as documents are inserted, updated and deleted.

Every change is written to a journal as signed entries: positive for a document's new counts, and negative to retract
its previous ones. The totals are the sum of the journal, so a batch only has to add the sum of its own entries to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
)

from tidegate.llm.documents import doc_id, text_or_empty
from tidegate.llm.tokenizing import PieceCodec
from tidegate.plans.scratch import short_lived_storage
from tidegate.plans.skew import semi_join
from tidegate.sinks.tables import Table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_documents", "n_bytes", "n_tokens")


@dataclass(frozen=True)
class TokenCounter:
    """An expression that counts the tokens of a text, and a ``version`` that changes whenever its counts would."""

    version: str
    count: Callable[[Column], Column]

    @classmethod
    def of_pieces(cls, codec: PieceCodec) -> TokenCounter:
        """Counts the pieces of a SentencePiece model. The version is a digest of the model file."""
        return cls(codec.version, codec.count)


WORD_COUNTER = TokenCounter(
    "words@1", lambda text: regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
)


class TokenLedger:
    """A per-document ``journal`` and per-group ``deltas``, stored in the directory ``path``.

    Both are append-only, and any Parquet reader can get the current totals by summing either by ``GROUP_COLUMNS``. A
    batch is committed once its entries are in the journal; if a run fails before writing their deltas, the next call
    adds them. Supports one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, counters: Sequence[TokenCounter]
    ):
        if not counters or len({counter.version for counter in counters}) < len(
            counters
        ):
            raise ValueError(
                "a ledger needs at least one counter, and each needs a version of its own"
            )
        self._counters = counters
        self.journal = Table(spark, f"{path}/journal")
        self.deltas = Table(spark, f"{path}/deltas")
        self._committed = {
            self.journal.notes(version)["name"] for version in self.journal.versions
        }

    @short_lived_storage()
    def commit(
        self,
        batch_id: str | int,
        documents: DataFrame,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of upserts and deletes unless ``batch_id`` is already committed. Return whether it was new.

        All previous counts for the ``doc_id``s in either input are retracted, across every tokenizer version, and then
        ``documents`` are counted by ``source`` and ``lang``. An existing id is therefore updated, as is an id in both
        inputs. Deleting an unknown id is a no-op. Every row is counted, including duplicates. A null source or language
        forms its own group, a null text has no tokens, and a row with a null id can never be retracted.
        """
        is_new = str(batch_id) not in self._committed
        if is_new:
            entries = self._counted(documents)
            if self.journal.versions:
                changed_ids = documents.select(doc_id())
                changed_ids = (
                    changed_ids
                    if deleted is None
                    else changed_ids.union(deleted.select(doc_id()))
                )
                entries = entries.unionByName(self._taken_back(changed_ids.dropna()))
            self.journal.write(entries, name=str(batch_id))
            self._committed.add(str(batch_id))
        self._catch_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return document, byte and token totals by source, language and tokenizer version, omitting empty groups."""
        self._catch_up()
        return _sum_metrics(self.deltas.read(), GROUP_COLUMNS).filter(
            col("n_documents") > 0
        )

    def _catch_up(self) -> None:
        self.deltas.follow(
            self.journal, lambda entries: _sum_metrics(entries, GROUP_COLUMNS)
        )

    def _counted(self, documents: DataFrame) -> DataFrame:
        metadata_columns = [
            doc_id(),
            *(col(name).cast("string") for name in ("source", "lang")),
        ]
        token_counts = array(
            *(counter.count(text_or_empty()).cast("long") for counter in self._counters)
        )
        versions = lit([counter.version for counter in self._counters])
        metrics_df = documents.select(
            *metadata_columns,
            lit(1).cast("long").alias("n_documents"),
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            map_from_arrays(versions, token_counts).alias("counts"),
        )
        return metrics_df.select(
            "*", explode_outer("counts").alias("tokenizer", "n_tokens")
        ).drop("counts")

    def _taken_back(self, doc_ids: DataFrame) -> DataFrame:
        previous_entries = semi_join(self.journal.read(), doc_ids, ["doc_id"])
        current_totals = _sum_metrics(
            previous_entries, ["doc_id", *GROUP_COLUMNS]
        ).filter(col("n_documents") > 0)
        return current_totals.withColumns({name: -col(name) for name in METRIC_COLUMNS})


def _sum_metrics(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
