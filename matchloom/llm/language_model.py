"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a model trained on the corpus.

A `WindowNetwork` predicts each word from its left and right context with a class-based factorization (Brown et al.,
1992). The network outputs the probability of the word's class: the word itself if it is frequent, otherwise its suffix.
That probability is divided among the words of the class in proportion to their exact corpus counts. The count table
grows with the corpus, so it stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.batches import (
    broadcast_value,
    slabs,
    sum_over_partitions,
    with_computed_columns,
)
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.window_network import N_CLASSES, N_HASHES, Trainer, WindowNetwork
from matchloom.llm.words import mix64, hash_lowercase_words
from matchloom.operators.skew import lookup
from matchloom.session import scratch, stage, staged_result

TRAINING_SCHEDULE = ((1, 0.02), (3, 0.01), (12, 0.005))
"""Training phases as (relative share of the corpus, learning rate) pairs."""

_SUFFIX_BUCKETS = 1_024
_COUNTING_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """The subset of the vocabulary broadcast to every task. Words are hashes with the suffix bucket in the low bits."""

    words: pd.Index
    """The most frequent words, by descending count."""
    log_counts: np.ndarray
    classes: np.ndarray
    """Class ids of the suffix buckets, followed by those of the words with a dedicated class."""
    totals: np.ndarray
    """Corpus count of each class. Suffix classes use add-one smoothing to allow for unseen words."""

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's network input encoding and its lexicon index, or -1 if it is not in the lexicon."""
        indices = self.words.get_indexer(words)
        has_own_class = (indices >= 0) & (indices < N_CLASSES - _SUFFIX_BUCKETS)
        classes = self.classes[
            np.where(
                has_own_class, _SUFFIX_BUCKETS + indices, words & (_SUFFIX_BUCKETS - 1)
            )
        ]
        return np.stack([classes, (words >> 32) & (N_HASHES - 1)]).T, indices


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` holds the `count` of every `word` in the corpus and stays distributed."""

    parameters: np.ndarray
    lexicon: Lexicon
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_words: int = 1 << 18,
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    shard_words: int = 1 << 21,
    seed: int = 0,
) -> LanguageModel:
    """Compute word counts, then train the network for one epoch over the corpus.

    A hash of id and text determines each document's training phase, its shard of about `shard_words` words, and its
    order within the shard. Each shard trains a replica of the network, and every parameter is averaged over the shards
    that updated it. The model is therefore independent of input partitioning, and duplicate texts spread across shards.

    Counts are broadcast for at most `lexicon_words` words and looked up with a join for the rest, so above a few
    thousand this setting does not affect scores.

    Null and empty texts contribute nothing, and duplicate rows are counted each time. Other columns are ignored. Empty
    input produces a model that gives all words roughly the same low probability.
    """
    spark = docs.sparkSession
    text = sanitized_text(text_col)
    texts = docs.select(
        F.shiftrightunsigned(F.xxhash64(id_col, text), 1).alias("draw"),
        text.alias("text"),
    )
    word_counts = _word_counts(texts.select("text"))
    lexicon = _build_lexicon(word_counts, lexicon_words)

    parameters = WindowNetwork.untrained(lexicon.totals, seed).parameters
    n_parts = sum(parts for parts, _ in schedule)
    parts_read = 0
    for parts, learning_rate in schedule:
        n_shards = -(-int(lexicon.totals.sum()) * parts // (n_parts * shard_words))
        phase_texts = texts.where(
            (F.col("draw") % n_parts).between(parts_read, parts_read + parts - 1)
        )
        shards = phase_texts.repartitionById(
            n_shards, F.expr(f"int(draw div {n_parts} % {n_shards})")
        )
        model_broadcast = broadcast_value(spark, (parameters, lexicon))
        with scratch(spark):
            train = partial(_train_replica, model_broadcast, learning_rate)
            sums = sum_over_partitions(
                shards.sortWithinPartitions("draw"),
                train,
                2 * len(parameters),
                n_shards,
            )
        delta_sums, update_counts = np.split(sums, 2)
        parameters = parameters + delta_sums / np.maximum(update_counts, 1)
        parts_read += parts
        model_broadcast.destroy()
    return LanguageModel(parameters, lexicon, word_counts)


@staged_result
def score_pseudo_likelihood(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `log_likelihood` and `pseudo_perplexity` of each input row.

    The log-likelihood sums the natural log of each word's probability given its context. Words are split on ASCII
    whitespace and A to Z are lowercased; unseen words are given a count of one. Garbled text has high perplexity and
    repetitive text very low perplexity, so a quality filter should apply both an upper and a lower threshold.

    Rows are scored independently, even if their id is null or duplicated. A null or empty text has no tokens, a
    log-likelihood of 0 and a null perplexity. Other columns are ignored, and empty input returns an empty result.
    """
    score = partial(
        _score_texts,
        broadcast_value(docs.sparkSession, (model.parameters, model.lexicon)),
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    scored = with_computed_columns(
        texts, "n_tokens long, known double, unlisted array<long>", score, F.col("text")
    )
    scored = stage(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = scored.selectExpr("row", "explode(unlisted) AS word")
    rare_counts = lookup(
        rare_words, model.word_counts.where("count > 1"), "word", "inner"
    )
    rare_log_counts = rare_counts.groupBy("row").agg(*aliased(rest="sum(ln(count))"))
    total_sql = "(known + coalesce(rest, 0))"
    return scored.join(rare_log_counts, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        *aliased(
            log_likelihood=total_sql,
            pseudo_perplexity=f"exp(-try_divide({total_sql}, n_tokens))",
        ),
    )


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the number of words in each text."""
    words = hash_lowercase_words(texts)
    return (
        words.hashes * _SUFFIX_BUCKETS + (mix64(words.endings) & (_SUFFIX_BUCKETS - 1))
    ).view(np.int64), words.counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slabs(batches, _COUNTING_CHUNK_BYTES):
        yield pa.record_batch(
            list(np.unique_counts(tokenize_words(chunk["text"])[0])), ["word", "count"]
        )


@staged_result
def _word_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    return partial_counts.groupBy("word").agg(*aliased(count="sum(count)"))


def _build_lexicon(word_counts: DataFrame, max_words: int) -> Lexicon:
    """Collect the words above a frequency cutoff that admits at most `max_words`, and assign word classes."""
    histogram = (
        word_counts.groupBy(*aliased(level="floor(16 * log2(count))")).count().collect()
    )
    running_total, cutoff = 0, -1
    for level, n_words in sorted(histogram, reverse=True):
        if (running_total := running_total + n_words) > max_words:
            cutoff = level
            break
    frequent = word_counts.where(f"floor(16 * log2(count)) > {cutoff}").toArrow()
    words, counts = (
        column.to_numpy()
        for column in frequent.sort_by([("count", "descending"), ("word", "ascending")])
    )

    top_words = words[: N_CLASSES - _SUFFIX_BUCKETS]
    top_counts = counts[: N_CLASSES - _SUFFIX_BUCKETS]
    totals = np.ones(N_CLASSES, np.int64)
    for suffix, total in (
        word_counts.groupBy(F.expr(f"word & {_SUFFIX_BUCKETS - 1}"))
        .sum("count")
        .collect()
    ):
        totals[suffix] += total
    np.subtract.at(totals, top_words & (_SUFFIX_BUCKETS - 1), top_counts)
    totals[_SUFFIX_BUCKETS : _SUFFIX_BUCKETS + len(top_counts)] = top_counts
    by_frequency = np.argsort(-totals, kind="stable")
    return Lexicon(
        pd.Index(words), np.log(counts), np.argsort(by_frequency), totals[by_frequency]
    )


def _train_replica(
    sent: Broadcast, learning_rate: float, texts: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Train a replica on one shard and return its parameter deltas, followed by a mask of the updated parameters."""
    parameters, lexicon = sent.value
    network = WindowNetwork(parameters.copy())
    trainer = Trainer(network, learning_rate)
    for batch in texts:
        words, counts = tokenize_words(batch["text"])
        trainer.learn(lexicon.look_up(words)[0], counts)
    return np.append(network.parameters - parameters, network.parameters != parameters)


def _score_texts(sent: Broadcast, texts: pa.Array) -> dict[str, object]:
    """Compute each text's log-likelihood, excluding the log-counts of words outside the lexicon (`unlisted`)."""
    (parameters, lexicon), (words, counts) = sent.value, tokenize_words(texts)
    encoded, indices = lexicon.look_up(words)
    scores = (
        WindowNetwork(parameters).log_probabilities(encoded, counts)
        - np.log(lexicon.totals)[encoded[:, 0]]
    )
    found = indices >= 0
    text_ids = np.repeat(np.arange(len(texts)), counts)
    scores[found] += lexicon.log_counts[indices[found]]
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(text_ids[~found], np.arange(len(texts) + 1)), words[~found]
    )
    return {
        "n_tokens": counts,
        "known": np.bincount(text_ids, scores, len(texts)),
        "unlisted": rare_words,
    }
