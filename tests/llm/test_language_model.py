from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    table,
)
from tidegate.llm.blocks import DocumentBlocks
from tidegate.llm.language_model import InterpolatedModel

END_TOKEN = " end"


class ReferenceModel:
    """Dictionary-based reference implementation of the interpolated n-gram model."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            ngram for text in texts for ngrams in self.events(text) for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def events(self, text):
        tokens = (
            *[" begin"] * self.order,
            *split_on_whitespace(lowercase_ascii(text)),
            END_TOKEN,
        )
        for end in range(self.order + 1, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, self.order + 1)]

    def estimate(self, ngrams):
        context_counts = [
            self.contexts[ngram[:-1]] for ngram in ngrams if self.contexts[ngram[:-1]]
        ]
        estimates = [
            self.grams[ngram] / max(self.contexts[ngram[:-1]], 1) for ngram in ngrams
        ]
        return (
            len(context_counts),
            context_counts[-1].bit_length() - 1 if context_counts else 0,
        ), [1 / (self.vocabulary + 1), *estimates]

    def row(self, text, weights):
        events = list(self.events(text))
        unigram_counts = [self.grams[ngrams[0]] for ngrams in events]
        total_tokens = self.contexts[()]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + self.vocabulary + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(weights[bucket] @ estimates)
            for bucket, estimates in map(self.estimate, events)
        )
        return (
            len(events),
            np.count_nonzero(unigram_counts),
            total_tokens,
            base_score,
            score,
        )


def generate_markov_text(seed, num_words=60):
    """Generate text from a second-order Markov chain with mostly deterministic transitions."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(num_words):
        words.append(
            (3 * words[-1] + words[-2] + 1) % 11
            if rng.random() < 0.8
            else rng.randrange(14)
        )
    return " ".join(f"w{word}" for word in words[2:])


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(small_blocks, awkward, order):
    model = InterpolatedModel(awkward, col("doc_id") % 3 != 1, order)
    train_mask = [
        doc_id is not None and math.fmod(doc_id, 3) != 1
        for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    reference = ReferenceModel(
        [
            text
            for (_, text), is_train in zip(EDGE_CASE_DOCUMENTS, train_mask)
            if is_train
        ],
        order,
    )
    expected = [
        (doc_id or 0, is_train, *reference.row(text, model.weights))
        for (doc_id, text), is_train in zip(EDGE_CASE_DOCUMENTS, train_mask)
    ]
    actual = model.scores().fillna(0, ["doc_id"]).drop("perplexity").collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


def test_weights_fit_leave_one_out_counts_and_fluent_text_scores_higher(spark):
    texts = [generate_markov_text(seed) for seed in range(60)]
    shuffled_text = " ".join(
        random.Random(0).sample(generate_markov_text(100).split(), 60)
    )
    model = InterpolatedModel(
        table(spark, enumerate([*texts, generate_markov_text(100), shuffled_text])),
        col("doc_id") < 60,
    )

    reference, events = ReferenceModel(texts, 3), {}
    for i, text in enumerate(texts):
        leave_one_out_model = ReferenceModel(texts[:i] + texts[i + 1 :], 3)
        for bucket, estimates in map(
            leave_one_out_model.estimate, leave_one_out_model.events(text)
        ):
            events.setdefault(bucket, []).append(estimates)
    actual_log_likelihood = best_log_likelihood = 0
    for bucket, estimates in events.items():
        weights = np.full(4, 0.25)
        for _ in range(300):
            weights = (weights * estimates / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        actual_log_likelihood += np.log(estimates @ model.weights[bucket]).sum()
        best_log_likelihood += np.log(estimates @ weights).sum()
    assert actual_log_likelihood == pytest.approx(best_log_likelihood, rel=0.01)

    for context in ("w1 w4", "w1 unseen", "unseen w4"):
        next_words = [*(f"w{word}" for word in range(14)), "unseen", ""]
        events = (list(reference.events(f"{context} {word}"))[2] for word in next_words)
        assert sum(
            model.weights[bucket] @ probs
            for bucket, probs in map(reference.estimate, events)
        ) == pytest.approx(1)

    fluent_row, shuffled_row = (
        model.scores().filter("NOT trains").orderBy("doc_id").collect()
    )
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        fluent_row.score > fluent_row.base_score + 15
        and shuffled_row.perplexity > 4 * fluent_row.perplexity
    )


def test_scoring_does_not_shuffle(awkward, capsys):
    InterpolatedModel(awkward, lit(True)).scores().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_joins_each_document_to_counts_once_across_multiple_batches(
    small_blocks, monkeypatch
):
    batch_sizes, original_map = [], DocumentBlocks.map

    def map_and_record_size(*args):
        joined_df = original_map(*args)
        batch_sizes.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(DocumentBlocks, "map", map_and_record_size)
    InterpolatedModel(
        table(small_blocks, ((n, generate_text(n, 100)) for n in range(60))).coalesce(
            1
        ),
        lit(True),
        order=1,
    )
    assert sum(batch_sizes) == 60 and max(batch_sizes) < 45


def test_edge_case_weights_and_scores_are_independent_of_block_size(spark, request):
    edge_cases = [
        (None, None),
        (1, ""),
        (2, generate_text(1, 90, 9)),
        (2, generate_text(1, 90, 9)),
        (2, generate_text(2, 90, 9)),
        (3, None),
    ]
    edge_cases += [(None, generate_text(3, 200, 12)), (None, generate_text(4, 200, 12))]
    docs_df = table(spark, edge_cases).coalesce(1)
    is_train = col("doc_id") > 0
    single_block_model = InterpolatedModel(docs_df, is_train, order=2)
    request.getfixturevalue("small_blocks")
    multi_block_model = InterpolatedModel(docs_df, is_train, order=2)
    np.testing.assert_array_equal(single_block_model.weights, multi_block_model.weights)

    reference = ReferenceModel([text for doc_id, text in edge_cases if doc_id], 2)
    expected = sorted(
        (doc_id or 0, bool(doc_id), *reference.row(text, single_block_model.weights))
        for doc_id, text in edge_cases
    )
    for model in (single_block_model, multi_block_model):
        actual = model.scores().fillna(0, ["doc_id"]).drop("perplexity").collect()
        np.testing.assert_allclose(sorted(actual), expected, rtol=1e-9)


def test_handles_empty_training_set_and_empty_input(spark, no_documents):
    untrained_scores_df = InterpolatedModel(
        table(spark, [(1, "a b"), (2, None)]), lit(False), order=2
    ).scores()
    metrics_df = untrained_scores_df.select(
        "n_tokens", "n_known", "base_score", "score"
    )
    assert sorted(metrics_df.collect()) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert InterpolatedModel(no_documents, lit(True)).scores().collect() == []
