from __future__ import annotations

import random
import re
from dataclasses import replace
from hashlib import sha256

from pyspark.sql.functions import explode

from tests.comparing import sort_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, table
from tidegate.llm.queries import document_secrets, read_table
from tidegate.llm.secret_scans import BASE_RULES, SecretRule, SecretLedger

# All credentials in this file are fake test values.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = [
    *"token PassWord api_key ſecret = ' 😀 AKIA Z9 beef".split(),
    ": ",
    " ",
    "\n",
    HEX,
    ACCESS,
]

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_secrets_brute_force(text):
    rules = [
        (f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    findings = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in findings
    ]


def collect_scan_results(ledger, versions_df, *scan_args):
    return sort_rows(
        (*row.place, list(map(tuple, row.findings)))
        for row in ledger.scan(versions_df, *scan_args).collect()
    )


def test_findings_match_brute_force(any_scale, tmp_path):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(200)
    ]
    texts = [
        *random_texts,
        f"token: secret: {HEX}",
        HEX[:15],
        ACCESS[:17],
        ACCESS[:18],
        f"{HEX} " * 20_000,
        *[HEX] * 40,
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 100)]
    results = collect_scan_results(
        SecretLedger(any_scale, str(tmp_path)), table(any_scale, documents)
    )
    assert results == sort_rows(
        (doc_id, find_secrets_brute_force(text)) for doc_id, text in documents
    )


def test_detects_additional_secret_types(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "made-up-token",
        "web_token": ".".join(["eyJ" + "x" * 10] * 3),
        "url_password": "://user:not-real@",
    }
    versions_df = spark.createDataFrame(
        [(kind, f"é {text} z") for kind, text in secrets.items()], ["path", "text"]
    )
    expected = ((kind, [(kind, 2, 2 + len(text))]) for kind, text in secrets.items())
    assert collect_scan_results(
        SecretLedger(spark, str(tmp_path)), versions_df, ["path"]
    ) == sort_rows(expected)


def test_url_password_rule_has_no_max_length(spark, tmp_path):
    # These usernames and passwords are fake test values.
    credentials = [
        f"://{'u' * user_length}:{'x' * password_length}@"
        for user_length, password_length in [(4, 257), (257, 3), (100_000, 100_000)]
    ]
    near_misses = ["://user:" + "x:" * 200_000, "://user:xxx" * 50_000, "://user:xx@"]
    documents_df = table(
        spark, enumerate(f"https{text}host" for text in credentials + near_misses)
    )
    expected = [
        [("url_password", 5, 5 + len(credential))] for credential in credentials
    ] + [[]] * len(near_misses)
    assert collect_scan_results(
        SecretLedger(spark, str(tmp_path)), documents_df
    ) == list(enumerate(expected))


def test_scans_only_new_blob_and_rule_version_pairs(any_scale, tmp_path):
    def scan(history, rules):
        ledger = SecretLedger(any_scale, str(tmp_path))
        previous_version = ledger.table.latest
        results = collect_scan_results(
            ledger,
            any_scale.createDataFrame(history, ["path", "rev", "text"]),
            ["path", "rev"],
            rules,
        )
        appended_df = ledger.table.read_versions(
            range(previous_version + 1, ledger.table.latest + 1)
        )
        return results, appended_df.select(explode("rule_versions")).count()

    history = [
        ("a", 1, f"key {HEX}"),
        ("a", 2, "key removed"),
        ("copy", 1, f"key {HEX}"),
    ]
    hex_findings = [("hex", 4, 20)]
    assert scan(history, BASE_RULES) == (
        [("a", 1, hex_findings), ("a", 2, []), ("copy", 1, hex_findings)],
        2 * 3,
    )
    assert scan([("moved", 3, f"key {HEX}")], BASE_RULES) == (
        [("moved", 3, hex_findings)],
        0,
    )

    updated_rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=17),
        SecretRule("word", "removed"),
    ]
    expected = [
        ("a", 1, []),
        ("a", 2, [("word", 4, 11)]),
        ("b", 1, [("access", 0, 20)]),
        ("copy", 1, []),
    ]
    assert scan([*history, ("b", 1, ACCESS)], updated_rules) == (expected, 2 * 2 + 4)
    assert scan([*history, ("b", 1, f"{ACCESS} again")], updated_rules) == (expected, 4)


def test_scan_handles_empty_table(spark, no_documents, tmp_path):
    assert collect_scan_results(SecretLedger(spark, str(tmp_path)), no_documents) == []


def test_sample_document_report_matches_brute_force(spark, sample_dir):
    def build_expected_row(doc_id, text):
        findings = find_secrets_brute_force(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == rule.kind for finding in findings) for rule in BASE_RULES
        )
        return doc_id, *counts, sha256(spans.encode()).hexdigest(), spans

    documents = rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert rows(document_secrets(spark, sample_dir)) == [
        build_expected_row(*document) for document in documents
    ]
