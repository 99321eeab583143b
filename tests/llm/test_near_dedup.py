"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from matchloom.llm import joins, queries
from matchloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from matchloom.llm.tables import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, words


def brute_force_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a_id, a), (b_id, b) in combinations(shingles.items(), 2):
        if 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b), 1) and 100 * len(
            a & b
        ) >= 80 * len(a | b):
            merged = clusters[a_id] | clusters[b_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).collect(),
        brute_force_near_dedup(rows, 4),
    )


def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 32)
    rng = Random(11)
    original = words(rng, 120)
    passage = words(rng, 60)
    chain = [words(rng, 100)]
    variant = replace_random_words(rng, original, 4)
    texts = [
        replace_random_words(rng, source, rng.randrange(5))
        for source in (original, variant)
        for _ in range(120)
    ]
    texts += [passage + words(rng, rng.randrange(5, 30)) for _ in range(100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += [
        *chain,
        list("abcdefghijkl"),
        list("abcdefghijklmn"),
        list("opqrstuvwxy"),
        list("opqrstuvwxyz0"),
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).collect(),
        brute_force_near_dedup(rows, 5),
    )


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a B"),
        (5, "A\tb "),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, long_text + " x"),
    ]
    rows += [(10, "a"), (11, "a\0"), (12, "a\xa0b")]
    docs_df = documents(
        spark, [*rows, (5, "a b"), (None, "a b"), (4, "other")]
    ).selectExpr("*", "0 AS size", "0 AS id")
    expected = [
        *brute_force_near_dedup(rows, 5),
        (5, 1, 4, False),
        (None, 1, None, True),
        (4, 1, 4, True),
    ]
    assert_same_rows(find_near_duplicates(docs_df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_collisions_is_derived_from_miss_rate():
    assert (
        70
        < SimilarityConfig().min_collisions
        < SimilarityConfig(miss_rate=1e-3).min_collisions
        < 100
    )
    assert SimilarityConfig(percent=100).min_collisions == 128
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=5)
