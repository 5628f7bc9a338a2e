from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, table
from tidegate.llm.factorisation import FactorisationMachine, SparseRows
from tidegate.llm.quality import drop_low_quality, train_quality_classifier
from tidegate.llm.queries import in_fold, quality_scores, read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_score_matches_pairwise_sum_and_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.4, (4, 9))
    indices = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    row = SparseRows(np.array([4]), indices, values)

    def reference_probability(parameters):
        weights = parameters[0, indices]
        factors = parameters[1:, indices].T
        interactions = sum(
            factors[i] @ factors[j] * values[i] * values[j]
            for i, j in combinations(range(4), 2)
        )
        return 1 / (1 + np.exp(-weights @ values - interactions))

    model = FactorisationMachine(parameters)
    assert model.probabilities(row) == pytest.approx(
        [reference_probability(parameters)]
    )
    perturbation = rng.normal(0, 1e-7, parameters.shape)
    active_indices, gradient = model.gradient(row, np.array([1.0]))
    loss_change = np.log(reference_probability(parameters)) - np.log(
        reference_probability(parameters + perturbation)
    )
    assert (gradient * perturbation[:, active_indices]).sum() == pytest.approx(
        loss_change, rel=1e-4
    )


def test_classifier_learns_xor_interaction(spark):
    documents_df = table(
        spark, ((doc_id, generate_text(0, 20)) for doc_id in range(400))
    )
    feature_a = col("doc_id") % 2
    feature_b = (col("doc_id") / 2).cast("int") % 2
    labels_df = documents_df.select(
        "doc_id", (feature_a != feature_b).cast("int").alias("quality")
    )
    filtered_df = drop_low_quality(
        documents_df,
        train_quality_classifier(documents_df, labels_df, [feature_a, feature_b]),
        0.5,
    )
    assert rows(filtered_df.select("doc_id")) == rows(
        labels_df.filter("quality = 1").select("doc_id")
    )


def test_held_out_recall_is_high_without_metadata_or_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = quality_scores(spark, sample_dir).toArrow()
    labels_df = read_table(spark, sample_dir, "labels")
    held_out = [
        row
        for row in scores.join(
            labels_df.toArrow(), "doc_id", join_type="inner"
        ).to_pylist()
        if row["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )

    masked_df = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = quality_scores(spark, str(tmp_path)).toArrow()
    np.testing.assert_allclose(
        *(result.sort_by("doc_id")["score"] for result in (scores, rerun_scores)),
        rtol=1e-9,
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, awkward):
    labels = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (5, 0),
        (11, 1),
        (11, 0),
        (12, 1),
        (14, 0),
        (15, 1),
        (999, 0),
    ]
    classifier = train_quality_classifier(
        awkward, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_rows = awkward.select("text", classifier.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == pytest.approx(scores[""])
        and scores["la " * 300] < 0.3 < scores[generate_text(1, 120)]
    )
    assert drop_low_quality(awkward, classifier).columns == awkward.columns


def test_empty_training_set_scores_every_document_one_half(
    spark, awkward, no_documents
):
    classifier = train_quality_classifier(
        no_documents, spark.createDataFrame([(1, 0)], LABELS_SCHEMA), metadata=[]
    )
    assert rows(awkward.select(classifier.score()).distinct()) == [(0.5,)]
    assert drop_low_quality(no_documents, classifier).collect() == []
