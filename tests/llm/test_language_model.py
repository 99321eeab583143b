"""Tests for the masked language model."""

import math
from collections import Counter
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from matchloom.llm import batches, queries
from matchloom.llm.language_model import (
    score_pseudo_likelihood,
    train_language_model,
    tokenize_words,
)
from matchloom.llm.tables import read_documents, read_text_table
from matchloom.llm.window_network import (
    PADDING_CLASS,
    N_CLASSES,
    N_HASHES,
    Trainer,
    WindowNetwork,
    iter_batches,
)
from tests.llm.corpus import documents, words


def collect_log_likelihoods(docs_df, model):
    return {
        row.doc_id: row.log_likelihood
        for row in score_pseudo_likelihood(docs_df, model).collect()
    }


def make_unhashed_features(classes):
    return np.stack([classes.ravel(), np.zeros(classes.size, int)], axis=1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(np.ones(N_CLASSES), seed=1)
    network.parameters += rng.normal(0, 0.2, len(network.parameters))
    features = rng.integers([N_CLASSES, N_HASHES], size=(20, 2)).repeat(2, axis=0)
    ((_, contexts, targets),) = iter_batches(features, [40], 40)
    gradient = np.zeros_like(network.parameters)
    network.add_gradient(contexts, targets, WindowNetwork(gradient))
    for _ in range(5):
        step = rng.normal(0, 1e-3, len(gradient))
        logp_minus, logp_plus = (
            WindowNetwork(network.parameters + sign * step).log_probabilities(
                features, [40]
            )
            for sign in (-1, 1)
        )
        assert (logp_minus - logp_plus).sum() / 2 == pytest.approx(
            gradient @ step, abs=1e-4
        )


def test_probabilities_sum_to_one_and_use_bidirectional_context():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(np.ones(N_CLASSES), seed=1)
    left, right = rng.integers(4, size=(2, 30_000))
    Trainer(network, 0.02).learn(
        make_unhashed_features(np.stack([left, 100 + 4 * left + right, right], axis=1)),
        [3] * 30_000,
        256,
    )
    sequences = np.array([(2, middle, 3) for middle in range(N_CLASSES)])
    probabilities = np.exp(
        network.log_probabilities(make_unhashed_features(sequences), [3] * N_CLASSES)[
            1::3
        ]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities[111] > 0.9


def test_distinguishes_rare_words_with_same_suffix(spark):
    common_text = " ".join(f"w{i}" for i in range(6_000))
    docs_df = documents(
        spark,
        [
            f"{common_text} w1 walking w2 w3 talking w4 {common_text} once{i}"
            for i in range(60)
        ],
    )
    model = train_language_model(docs_df)
    eval_df = documents(
        spark, [(1, "w1 walking w2 w3 talking w4"), (2, "w1 talking w2 w3 walking w4")]
    )
    scores = collect_log_likelihoods(eval_df, model)
    assert scores[1] > scores[2] + 0.01
    assert len(model.parameters) == len(
        train_language_model(eval_df, schedule=()).parameters
    )


def test_query_scores_match_reference_implementation(spark, small_sample_dir):
    docs_df = read_documents(spark, small_sample_dir)
    model = train_language_model(docs_df)
    doc_tokens = {
        row.doc_id: row.text.encode().lower().split() for row in docs_df.collect()
    }
    network = WindowNetwork(model.parameters)
    counts = Counter(word for tokens in doc_tokens.values() for word in tokens)
    features = dict(
        zip(
            counts,
            model.lexicon.look_up(
                tokenize_words(pa.array([b" ".join(counts).decode()]))[0]
            )[0].tolist(),
        )
    )
    class_counts = Counter()
    for word, count in counts.items():
        class_counts[features[word][0]] += count
    class_counts.update(model.lexicon.classes[:1_024].tolist())

    def log_softmax(logits, target):
        return float(logits[target]) - math.log(sum(map(math.exp, logits)))

    def score(tokens):
        padded = (
            [(PADDING_CLASS, 0)] * 2
            + [features[word] for word in tokens]
            + [(PADDING_CLASS, 0)] * 2
        )
        total = 0
        for position, word in enumerate(tokens):
            context = [padded[position + offset] for offset in (0, 1, 3, 4)]
            inputs = [
                network.embeddings[class_id]
                + network.embeddings[PADDING_CLASS + 1 + hash_id]
                for class_id, hash_id in context
            ]
            hidden, class_id = (
                np.append(np.tanh(np.concatenate(inputs) @ network.hidden)[:-1], 1),
                features[word][0],
            )
            total += log_softmax(network.groups @ hidden, class_id // 64) + math.log(
                counts[word] / class_counts[class_id]
            )
            total += log_softmax(
                network.members[class_id // 64] @ hidden, class_id % 64
            )
        return total

    actual = {
        row.doc_id: row.log_likelihood
        for row in queries.pseudo_likelihoods(spark, small_sample_dir).collect()
    }
    assert actual == pytest.approx(
        {doc_id: score(tokens) for doc_id, tokens in doc_tokens.items()}, rel=1e-4
    )


def test_scores_are_independent_of_partitioning(spark, sample_dir, monkeypatch):
    docs_df = read_documents(spark, sample_dir)
    scores = []
    for n_partitions, partitions_per_group in ((1, 100), (32, 1)):
        monkeypatch.setattr(batches, "PARTITIONS_PER_LOT", partitions_per_group)
        scores.append(
            collect_log_likelihoods(
                docs_df,
                train_language_model(
                    docs_df.repartition(n_partitions), shard_words=100_000
                ),
            )
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    assert sum(scores[0].values()) > 0.95 * sum(
        collect_log_likelihoods(
            docs_df, train_language_model(docs_df, schedule=())
        ).values()
    )


def test_trained_model_beats_unigram_baseline_on_held_out_documents(
    spark, large_sample_dir
):
    docs_df = read_documents(spark, large_sample_dir)
    train_df = docs_df.filter("doc_id % 10 != 0")
    held_out_df = docs_df.filter("doc_id % 10 = 0")
    trained, baseline = (
        collect_log_likelihoods(held_out_df, train_language_model(train_df, **options))
        for options in ({}, {"schedule": ()})
    )
    assert sum(trained.values()) > 0.92 * sum(baseline.values())


def perplexities_by_quality(scored_df, labels_df):
    rows = scored_df.join(labels_df, "doc_id").collect()
    return (
        [row.pseudo_perplexity for row in rows if row.quality == label]
        for label in (0, 1)
    )


def test_model_trained_on_high_quality_gives_low_quality_higher_perplexity(
    spark, sample_dir
):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_text_table(spark, sample_dir, "labels")
    model = train_language_model(
        docs_df.join(labels_df.filter("quality = 1 AND doc_id % 3 != 0"), "doc_id")
    )
    low_quality, high_quality = perplexities_by_quality(
        score_pseudo_likelihood(docs_df.filter("doc_id % 3 = 0"), model), labels_df
    )
    assert median(low_quality) > median(high_quality)


def test_query_scores_most_low_quality_documents_as_perplexity_outliers(
    spark, sample_dir
):
    labels_df = read_text_table(spark, sample_dir, "labels")
    low_quality, high_quality = perplexities_by_quality(
        queries.pseudo_likelihoods(spark, sample_dir), labels_df
    )
    p5, p95 = np.percentile(high_quality, [5, 95])
    assert (
        sum(p5 <= perplexity <= p95 for perplexity in low_quality)
        < len(low_quality) / 3
    )


def test_out_of_vocabulary_words_use_exact_counts(spark):
    rng = Random(1)
    docs_df = documents(
        spark, [" ".join(words(rng, 3_000, vocabulary=30_000)) for _ in range(50)]
    )
    models = (
        train_language_model(docs_df, lexicon_words=size, schedule=())
        for size in (5_000, 50_000)
    )
    small_vocab_scores, large_vocab_scores = (
        collect_log_likelihoods(docs_df, model) for model in models
    )
    assert small_vocab_scores == pytest.approx(large_vocab_scores)


def test_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, "word " * 200_000),
        (5, "x" * 500_000),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'x' AS n_tokens", "0 AS row")
    empty_df = documents(spark, [])
    for model in (train_language_model(docs_df), train_language_model(empty_df)):
        actual = sorted(
            score_pseudo_likelihood(docs_df, model).collect(),
            key=lambda row: row.n_tokens,
        )
        assert [row.n_tokens for row in actual] == [0, 0, 1, 2, 2, 2, 200_000]
        assert {row[2:] for row in actual[:2]} == {(0, None)}
        assert [row.log_likelihood for row in actual[3:6]] == pytest.approx(
            [actual[3].log_likelihood] * 3
        )
        assert all(1 <= row.pseudo_perplexity < math.inf for row in actual[2:])
    assert collect_log_likelihoods(empty_df, model) == {}
