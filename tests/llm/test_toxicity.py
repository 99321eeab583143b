"""Test the toxicity classifier. The insults here are made up for the tests."""

import math
import re
from functools import reduce

import pytest

from matchloom.llm import queries
from matchloom.llm.tables import read_documents, read_text_table
from matchloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int").selectExpr(
        "*", "'x' AS label", "0 AS features"
    )


def test_holdout_precision_and_recall_exceed_90_percent(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    rows = (
        scores_df.join(read_text_table(spark, large_sample_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_text_table(spark, sample_dir, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    )
    assert queries.toxicity_model(docs_df, flipped_df).weights == pytest.approx(
        queries.toxicity_model(docs_df, labels_df).weights
    )


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [(f"you utter grobnak number {n}", 1) for n in range(30)] + [
        (f"a fine day, {n}", 0) for n in range(90)
    ]
    rows += [*rows[:5], (None, 0), ("", 0), ("x", None), ("y", 7)]
    model = train_toxicity(make_labelled_df(spark, rows), sample_rows=80)
    texts = [
        (0, "GROBNAKS!"),
        (0, "GROBNAKS!"),
        (None, None),
        (2, ""),
        (3, "a fine day " * 200_000),
        (4, "😀"),
    ]
    scores_df = score_toxicity(
        documents(spark, texts).selectExpr("*", "'x' AS score"), model
    )
    assert scores_df.columns == ["doc_id", "text", "score", "predicted"]
    actual = scores_df.collect()
    assert [row.predicted for row in actual] == [1, 1, 0, 0, 0, 0]
    assert actual[2].score == actual[3].score
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("only clean text", 0)]])
def test_score_is_low_without_toxic_training_examples(spark, rows):
    (row,) = score_toxicity(
        documents(spark, ["anything"]), train_toxicity(make_labelled_df(spark, rows))
    ).collect()
    assert 0 < row.score < 0.11


def test_query_scores_match_python_reference(spark, small_sample_dir):
    docs_df = read_documents(spark, small_sample_dir)
    model = queries.toxicity_model(
        docs_df, read_text_table(spark, small_sample_dir, "labels")
    )
    weights = dict(zip(model.features.buckets.tolist(), model.weights))

    def hash_to_bucket(ngram):
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 11
        )

    def score_text(text):
        padded_words = [f" {word} " for word in re.findall("[a-z0-9]+", text.lower())]
        ngrams = (
            word[i : i + n]
            for word in padded_words
            for n in range(3, 9)
            for i in range(len(word) - n + 1)
        )
        weight_sum = sum(weights.get(hash_to_bucket(ngram), 0) for ngram in ngrams)
        return 1 / (1 + math.exp(-model.bias - 1_000 * weight_sum / (len(text) + 302)))

    expected = {
        row.doc_id: score_text(row.text)
        for row in docs_df.collect()
        if row.text.isascii()
    }
    actual = {
        row.doc_id: row.score
        for row in queries.toxicity_scores(spark, small_sample_dir).collect()
    }
    assert weights and expected
    assert {doc_id: actual[doc_id] for doc_id in expected} == pytest.approx(expected)
