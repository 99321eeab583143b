"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning (2012). N-grams are limited to a word and its surrounding spaces. Counts are
normalized per thousand characters, so that length alone does not make a text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.llm.batches import (
    distinct,
    release_freed_memory,
    slabs,
    sum_over_partitions,
    with_computed_columns,
)
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.words import get_normalized_code_points
from matchloom.session import scratch, stage

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8

_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
_BUCKET_GROUPS = 32
_SMOOTHING = 2.0
_SHORT_TEXT_CHARS = 300
_WEIGHT_PENALTY = 10.0
_PRIOR_LOG_ODDS = float(np.log(1 / 9))

# Feature selection: an n-gram must be at least twice as frequent in one class and pass a G-test at the 0.1% level.
_MIN_LOG_RATIO = float(np.log(2))
_MIN_G_STATISTIC = 10.83

# Counting materializes every n-gram in a batch, which takes dozens of bytes per character.
_COUNTING_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram hash buckets selected as model features."""

    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(_BUCKETS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature

    def rates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature counts per thousand characters as a sparse COO matrix: (rows, features, values)."""
        codes, lengths = get_normalized_code_points(texts)
        ends, flat_indices = np.cumsum(lengths), []
        for positions, buckets in _ngrams(codes):
            feature_ids = self._numbers[buckets]
            selected = np.flatnonzero(feature_ids >= 0)
            flat_indices.append(
                np.searchsorted(ends, positions[selected], "right") * _BUCKETS
                + feature_ids[selected]
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, features = np.divmod(unique_indices, _BUCKETS)
        return rows, features, counts * 1_000 / (lengths[rows] + _SHORT_TEXT_CHARS)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose weights include the log-count ratios."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features, rates = self.features.rates(texts)
        return _sigmoid(
            np.bincount(rows, rates * self.weights[features], len(texts)) + self.bias
        )


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 100_000,
    sample_cells: int = 2_000_000,
) -> ToxicityModel:
    """Train a toxicity classifier on texts labelled 0 or 1.

    Log-count ratios and feature selection use all labelled texts. The regression is fitted on a hash-based sample of at
    most `sample_rows` texts and about `sample_cells` non-zero feature values.

    Null texts are treated as empty. Rows with a null or any other label are ignored, as are other columns. Examples are
    deduplicated by text and label. With no labelled texts, the model scores every text 0.1.
    """
    examples = labelled.select(
        F.col(label_col).cast("int").alias("label"),
        sanitized_text(text_col).alias("text"),
    )
    with scratch(labelled.sparkSession):
        model = _train(
            stage(examples.filter("label IN (0, 1)").distinct()),
            sample_rows,
            sample_cells,
        )
    release_freed_memory()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted`: 1 if `score >= threshold`, else 0.

    Rows are scored independently, including duplicates. Null and empty texts are scored on the bias alone. Empty input
    produces empty output. Other columns pass through; existing `score` and `predicted` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        scores = model.probabilities(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_computed_columns(
        docs, "score double, predicted int", score_batch, sanitized_text(text_col)
    )


def _train(examples: DataFrame, sample_rows: int, sample_cells: int) -> ToxicityModel:
    totals = sum_over_partitions(
        examples, _count_document_frequencies, 2 * _BUCKETS + 1
    )
    counts = totals[:-1].reshape(2, _BUCKETS)
    n_texts = float(totals[-1])

    class_fractions = (counts.sum(axis=1, keepdims=True, dtype=float) + 1) / (
        counts.sum(dtype=float) + 2
    )
    buckets = _select_informative_buckets(counts, class_fractions)
    counts = counts[:, buckets]

    fraction = min(
        sample_rows / max(n_texts, 1), sample_cells / max(float(counts.sum()), 1), 1
    )
    sample = examples.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    labels, rows, features, rates = _collect_rates(
        sample, NgramFeatures(buckets), sample_rows
    )

    # Use leave-one-out ratios for each text; otherwise the regression would badly overfit to rare n-grams.
    self_counts = np.stack([labels[rows] == 0, labels[rows] == 1])
    scaled_rates = rates * _log_count_ratios(
        counts[:, features] - self_counts, class_fractions
    )
    weights, bias = _fit_logistic(labels, rows, features, scaled_rates, len(buckets))
    return ToxicityModel(
        NgramFeatures(buckets),
        weights * _log_count_ratios(counts, class_fractions),
        bias,
    )


def _ngrams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the start positions and hash buckets of n-grams with no interior space."""
    multiplier = np.uint32(0x9E3779B1)
    hashes = (codes[:-1] * multiplier + codes[1:]) * multiplier
    within_word = np.ones(len(hashes), bool)
    for length in range(3, LONGEST_NGRAM + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * multiplier
        within_word = within_word[:-1] & (codes[length - 2 : -1] != ord(" "))
        if length >= SHORTEST_NGRAM:
            positions = np.flatnonzero(within_word)
            yield positions, hashes[positions] >> np.uint32(32 - _BUCKET_BITS)


def _count_document_frequencies(examples: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the document frequency per label and bucket, followed by the total document count."""
    counts = np.zeros(2 * _BUCKETS + 1, np.int32)
    for batch in slabs(examples, _COUNTING_CHUNK_BYTES):
        codes, lengths = get_normalized_code_points(batch["text"])
        base_keys = np.repeat(
            (2 * np.arange(len(batch)) + batch["label"].to_numpy()) * _BUCKETS, lengths
        )
        keys = distinct(
            np.concatenate(
                [
                    base_keys[positions] + buckets
                    for positions, buckets in _ngrams(codes)
                ]
            )
        )
        np.add.at(counts, keys & (2 * _BUCKETS - 1), np.int32(1))
        counts[-1] += len(batch)
    return counts


def _log_count_ratios(counts: np.ndarray, class_fractions: np.ndarray) -> np.ndarray:
    non_toxic, toxic = counts / class_fractions.astype(counts.dtype) + _SMOOTHING
    return np.log(toxic / non_toxic)


def _select_informative_buckets(
    counts: np.ndarray, class_fractions: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(counts, _BUCKET_GROUPS, axis=1)
    candidates = np.flatnonzero(
        np.concatenate(
            [
                np.abs(_log_count_ratios(chunk, class_fractions)) >= _MIN_LOG_RATIO
                for chunk in chunks
            ]
        )
    )
    observed = counts[:, candidates]
    g_stat = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_fractions))
    ).sum(axis=0)
    return candidates[g_stat >= _MIN_G_STATISTIC]


def _collect_rates(
    examples: DataFrame, features: NgramFeatures, max_rows: int
) -> list[np.ndarray]:
    """Collect a sample's labels and sparse feature matrix (rows, features, values) to the driver."""

    def vectorize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        rows, feature_ids, rates = features.rates(texts)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {
            "features": pa.ListArray.from_arrays(bounds, feature_ids),
            "rates": pa.ListArray.from_arrays(bounds, rates),
        }

    vectors = with_computed_columns(
        examples,
        "features array<int>, rates array<float>",
        vectorize_batch,
        F.col("text"),
    )
    labels, feature_ids, rates = vectors.drop("text").limit(max_rows).toArrow().columns
    columns = (
        labels,
        pc.list_parent_indices(feature_ids),
        pc.list_flatten(feature_ids),
        pc.list_flatten(rates),
    )
    return [column.to_numpy() for column in columns]


def _fit_logistic(
    labels: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Weights are regularized towards a shared value, which corresponds to naive Bayes."""
    penalties = np.append(np.full(n_features, _WEIGHT_PENALTY), [1.0, 0.01])

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, float]:
        return parameters[:-2] + parameters[-2], float(parameters[-1]) + _PRIOR_LOG_ODDS

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = unpack(parameters)
        log_odds = np.bincount(rows, values * weights[features], len(labels)) + bias
        errors = _sigmoid(log_odds) - labels
        weight_gradient = np.bincount(features, values * errors[rows], n_features)
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ parameters**2 / 2
        return (
            loss,
            np.append(weight_gradient, [weight_gradient.sum(), errors.sum()])
            + penalties * parameters,
        )

    return unpack(_minimise(objective, np.zeros(n_features + 2)))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(200):
        direction, corrections = -gradient, []
        for step, grad_diff in history:
            corrections.append(step @ direction / (step @ grad_diff))
            direction = direction - corrections[-1] * grad_diff
        for step, grad_diff in history[:1]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), correction in zip(
            reversed(history), reversed(corrections)
        ):
            direction = direction + step * (
                correction - grad_diff @ direction / (step @ grad_diff)
            )
        if gradient @ direction > -1e-7:
            break
        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history = [(direction, trial[1] - gradient), *history[:9]]
        point, (value, gradient) = point + direction, trial
    return point


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
