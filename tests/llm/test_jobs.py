from __future__ import annotations

import pytest

from tests.comparing import rows
from tests.llm.corpora import generate_text
from tidegate.cli import main
from tidegate.llm.jobs import JOBS

# The password is a dummy value for testing.
DOCUMENTS = [
    (1, generate_text(1, 60)),
    (2, generate_text(1, 60)),
    (3, "password=not-a-real-password"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Path to a table with all columns required by the documents, labels and benchmark inputs."""
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    extra_columns = (
        "doc_id AS item_id",
        "1 AS quality",
        "'web' AS source",
        "'en' AS lang",
    )
    spark.createDataFrame(DOCUMENTS, ["doc_id", "text"]).selectExpr(
        "*", *extra_columns
    ).coalesce(1).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "ids"),
    [
        ("drop-junk --labels {source} --threshold 0.5", [1, 2, 3]),
        ("drop-copies", [2, 3]),
        ("drop-near-copies", [1, 3]),
        ("drop-leaks --benchmark {source}", []),
        ("cut-repeats --window 5", [1, 2, 3]),
        ("score-fluency --training {source} --order 1", [1, 2, 3]),
        ("scan-secrets --ledger {folder}/ledger", [3]),
        ("plan-shards --shards 2", [1, 2, 3]),
        ("write-shards --shards 2 --together source", [1, 2, 3]),
    ],
)
def test_command_writes_expected_output(spark, source, tmp_path, command, ids):
    args = command.format(source=source, folder=tmp_path).split()
    assert main([*args, "--documents", source, "--to", f"{tmp_path}/out"], JOBS) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id")) == list(
        zip(ids)
    )


def test_encode_decode_round_trip(spark, source, tmp_path):
    assert main(["encode", "--documents", source, "--to", f"{tmp_path}/ids"], JOBS) == 0
    assert (
        main(
            ["decode", "--encoded", f"{tmp_path}/ids", "--to", f"{tmp_path}/texts"],
            JOBS,
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/texts")) == DOCUMENTS


def test_count_tokens_is_idempotent_per_batch(spark, source, tmp_path):
    for _ in range(2):
        assert (
            main(
                [
                    "count-tokens",
                    "--documents",
                    source,
                    "--ledger",
                    str(tmp_path),
                    "--batch",
                    "monday",
                ],
                JOBS,
            )
            == 0
        )
    assert rows(
        spark.read.parquet(f"{tmp_path}/deltas")
        .filter("tokenizer = 'words@1'")
        .select("n_tokens")
    ) == [(121,)]


def test_scan_secrets_reports_every_affected_path_and_revision(spark, tmp_path):
    secret_text = DOCUMENTS[2][1]
    history = [
        ("app.ini", 1, secret_text),
        ("app.ini", 2, "password="),
        ("backup.ini", 2, secret_text),
    ]
    spark.createDataFrame(history, ["path", "revision", "text"]).write.parquet(
        f"{tmp_path}/history"
    )
    path_args = [
        "--documents",
        f"{tmp_path}/history",
        "--ledger",
        f"{tmp_path}/ledger",
        "--to",
        f"{tmp_path}/out",
    ]
    assert main(["scan-secrets", *path_args, "--place", "path", "revision"], JOBS) == 0
    expected = [("app.ini", 1, "assign", 0, 28), ("backup.ini", 2, "assign", 0, 28)]
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == expected
