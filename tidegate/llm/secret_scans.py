"""Incremental secret scanning across every version of every text.

Most versions in a history, and many documents in a crawl, duplicate earlier content. Each text is therefore identified
by its SHA-256, as a *blob*, and a ledger records which rule versions each blob has been scanned with and their findings.
A run scans only the (blob, rule version) pairs missing from the ledger. The ledger stores offsets, never the secrets.

Implemented entirely with column expressions and joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidegate.llm.documents import text_or_empty
from tidegate.plans.scratch import SizedTable, Stored
from tidegate.plans.skew import lookup_join
from tidegate.sinks.tables import Table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret and the Java regular expression that detects it, which must not match the empty string.

    Matches are found left to right and do not overlap. The full match is reported if its capturing ``group`` has at
    least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Detect long values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of PEM keys, GitHub and Slack tokens, JWTs, and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    # Neither user nor password can match past the next URL's slashes, so the scan is linear regardless of their length.
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """The scan history, stored in the directory ``path``. Supports one writer at a time.

    Each row of ``table`` has a ``blob``, the ``rule_versions`` that one run scanned it with, and their ``findings``.
    Each run appends its rows atomically, so a failed run can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def scan(
        self,
        documents: DataFrame,
        location_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Update the ledger for the ``text`` of every row, and return each row's findings under ``rules``.

        ``location_columns`` identify where a text came from, such as a path and a revision; their values may be null or
        duplicated. Each output row has those columns in the struct ``place``, plus its ``blob`` and ``findings``. Findings
        are (``kind``, ``start``, ``end``) with offsets in code points, sorted by start and then by rule order. Findings
        from different rules may overlap. A null or empty text has no findings.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        blob = sha2(text_or_empty(), 256).alias("blob")
        locations = Stored(
            documents.select(struct(*location_columns).alias("place"), blob)
        )
        blobs = locations.df.select("blob").distinct()
        unseen = locations.store(self._unseen(locations.view(blobs), rules))
        if unseen.rows or not self.table.versions:
            self.table.write(
                _scan_blobs(
                    _get_unseen_blob_texts(
                        locations.view(documents.select(blob, text_or_empty())), unseen
                    ),
                    rules,
                )
            )
        unseen.release()
        with_findings = lookup_join(
            locations, locations.store(self._findings(blobs, rules)), ["blob"]
        )
        return with_findings.select(
            "place", "blob", coalesce("findings", array()).alias("findings")
        )

    def _unseen(self, blobs: SizedTable, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs not yet scanned by every rule, with their missing ``rule_versions``.

        If the blobs can be broadcast, a semi join filters the ledger first, so a small run avoids shuffling its history.
        """
        required_versions = lit([rule.version for rule in rules])
        if not self.table.versions:
            return blobs.df.withColumn("rule_versions", required_versions)
        ledger_df = self.table.read()
        if blobs.can_broadcast:
            ledger_df = ledger_df.join(blobs.hinted(), "blob", "semi")
        seen = ledger_df.groupBy("blob").agg(
            flatten(collect_list("rule_versions")).alias("seen")
        )
        missing_versions = array_except(
            required_versions, coalesce("seen", array())
        ).alias("rule_versions")
        return (
            blobs.df.join(seen, "blob", "left")
            .select("blob", missing_versions)
            .filter(size("rule_versions") > 0)
        )

    def _findings(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob's recorded findings for the given rule versions, omitting blobs that have none."""
        rule_position = array_position(
            lit([rule.version for rule in rules]), col("rule_version")
        ).cast("int")
        ledger_df = (
            self.table.read().filter(size("findings") > 0).join(blobs, "blob", "semi")
        )
        findings_df = ledger_df.select("blob", inline("findings")).withColumn(
            "rule", rule_position
        )
        sorted_findings = sort_array(collect_list(struct("start", "rule", "end")))

        def format_finding(finding: Column) -> Column:
            kind = element_at(lit([rule.kind for rule in rules]), finding["rule"])
            return struct(
                kind.alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            )

        return (
            findings_df.filter(col("rule") > 0)
            .groupBy("blob")
            .agg(transform(sorted_findings, format_finding).alias("findings"))
        )


def _get_unseen_blob_texts(texts: SizedTable, unseen: SizedTable) -> DataFrame:
    """Return one text per unseen blob. Duplicates are combined map-side. If few blobs are new, only those are shuffled."""
    candidates = texts.df
    if unseen.can_broadcast and 2 * unseen.rows < texts.rows:
        candidates = candidates.join(unseen.hinted().select("blob"), "blob", "semi")
    return candidates.dropDuplicates(["blob"]).join(unseen.df, "blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return their ledger rows. The input is already partitioned by blob, so no shuffle is needed.

    Spark returns the matched text but not its offset, so each match's end offset is computed as the running total of
    the match lengths and the gaps before them.
    """
    matches_by_rule = (
        when(
            array_contains("rule_versions", rule.version), _extract_matches(rule)
        ).otherwise(array())
        for rule in rules
    )
    matches = blobs.select(
        "blob",
        "rule_versions",
        posexplode_outer(concat(*matches_by_rule)).alias("order", "step"),
    )
    running_window = Window.partitionBy("blob", "step.rule_version").orderBy("order")
    with_end_offsets = matches.withColumn(
        "end", F.sum(col("step.gap") + col("step.length")).over(running_window)
    )
    finding = struct(
        "step.rule_version", (col("end") - col("step.length")).alias("start"), "end"
    )
    findings = collect_list(when(col("step.reported"), finding))
    return with_end_offsets.groupBy("blob", "rule_versions").agg(
        findings.alias("findings")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return a struct per match in ``text`` with the ``gap`` before it, its ``length``, and whether it is ``reported``."""

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: length(part))

    def build_match_struct(match: Column) -> Column:
        reported = (match["tested"] >= rule.min_length).alias("reported")
        version = lit(rule.version).alias("rule_version")
        return struct(
            version,
            match["gap"].alias("gap"),
            match["length"].alias("length"),
            reported,
        )

    pattern = lit(rule.pattern)
    matches = arrays_zip(
        get_lengths(split("text", pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", pattern, 0)).alias("length"),
        get_lengths(regexp_extract_all("text", pattern, rule.group)).alias("tested"),
    )
    return when(
        regexp_like("text", pattern), transform(matches, build_match_struct)
    ).otherwise(array())
