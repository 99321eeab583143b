"""Test spelling variant grouping and the k-d tree against brute-force pairwise comparisons on synthetic words."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from matchloom.llm import spelling
from matchloom.llm.kd_tree import KdTree
from matchloom.llm.spelling import (
    find_near_words,
    group_spelling_variants,
    letter_counts,
    word_occurrences,
)
from tests.llm.corpus import documents


def is_within_one_edit(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(longer) == len(shorter) + 1 and shorter in (
        longer[:i] + longer[i + 1 :] for i in range(len(longer))
    )


def expected_variants(counts, get_neighbours):
    """Build the expected rows from word counts and a function that returns each word's neighbours."""
    neighbours = {
        word: sorted(get_neighbours(word), key=lambda other: (-counts[other], other))
        for word in counts
    }
    parents = {
        word: ranked[0]
        for word, ranked in neighbours.items()
        if ranked and counts[ranked[0]] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return {
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    }


def random_words(rng, count):
    return sorted(
        {"".join(rng.choices("aabcáÁ𝐚", k=rng.randint(1, 7))) for _ in range(count)}
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "'x' AS n", "'y' AS form"
    )


@pytest.mark.parametrize(("surplus", "deficit"), [(0, 0), (1, 0), (1, 1)])
def test_search_finds_all_points_in_range_and_prunes_most_others(surplus, deficit):
    rng = np.random.default_rng(1)
    points, query_points = (
        rng.poisson(0.7, (count, 10)).astype(np.int8) for count in (3_000, 300)
    )
    tree = KdTree.build(points, 2)
    visited_leaves = np.zeros((len(query_points), len(tree)), bool)
    visited_leaves[tree.search(query_points, surplus, deficit)] = True
    is_candidate = visited_leaves[:, tree.leaves_of(points)]
    deltas = query_points[:, None] - points
    in_range = (deltas.clip(0).sum(axis=2) <= surplus) & (
        (-deltas).clip(0).sum(axis=2) <= deficit
    )
    assert in_range.any() and is_candidate[in_range].all()
    assert is_candidate.mean() < 0.05


@pytest.mark.parametrize(
    ("tile_letters", "sample_letters"),
    [(10**6, 10**6), (200, 10**6), (300, 400), (100, 0)],
)
def test_near_words_match_brute_force_regardless_of_partitioning(
    spark, tile_letters, sample_letters
):
    words = random_words(Random(1), 1_200)
    pairs_df = find_near_words(
        spark.createDataFrame([(w, 1) for w in words], ["word", "n"]),
        tile_letters,
        sample_letters,
    )
    expected = [
        (word, other)
        for word in words
        for other in words
        if word < other and is_within_one_edit(word, other)
    ]
    assert (
        sorted(tuple(sorted((row.word, row.other))) for row in pairs_df.collect())
        == expected
    )


def test_variants_match_brute_force(spark):
    rng = Random(2)
    counts = {
        word: rng.choice([1, 2, 2, 10, 10, 50, 250]) for word in random_words(rng, 600)
    }
    actual = group_spelling_variants(
        make_occurrences_df(spark, counts), min_length=3, min_count=2
    ).collect()
    eligible = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    assert len(actual) == len(eligible)
    assert set(actual) == expected_variants(
        eligible,
        lambda word: [other for other in eligible if is_within_one_edit(word, other)],
    )


def test_handles_ties_transitive_chains_and_edge_case_words(spark):
    long_word = "ab" * 40_000
    counts = {
        "colours": 625,
        "colour": 125,
        "colout": 25,
        "kolout": 5,
        "coluor": 9,
        None: 9,
        "": 9,
        "short": 9,
    }
    counts |= {
        "tanker": 25,
        "banker": 25,
        "canker": 5,
        "hanker": 6,
        "ranker": 4,
        long_word: 25,
        long_word[1:]: 5,
    }
    actual = {
        row.word: row[1:]
        for row in group_spelling_variants(make_occurrences_df(spark, counts)).collect()
    }
    assert actual == {
        "colours": (None, "colours", 625, 1, None),
        "colour": ("colours", "colours", 125, 2, 625),
        "colout": ("colour", "colours", 25, 2, 125),
        "kolout": ("colout", "colours", 5, 1, 25),
        "coluor": (None, "coluor", 9, 0, None),
        "tanker": (None, "tanker", 25, 3, None),
        "banker": (None, "banker", 25, 3, None),
        "canker": ("banker", "banker", 5, 3, 25),
        "hanker": (None, "hanker", 6, 3, None),
        long_word: (None, long_word, 25, 1, None),
        long_word[1:]: (long_word, long_word, 5, 1, 25),
    }
    assert group_spelling_variants(make_occurrences_df(spark, {})).isEmpty()


def test_only_ascii_letters_are_lowercased(spark):
    docs_df = documents(
        spark, ["ÉCOLE d'Été, 2×3", "Plain ÿ", "İXK", None, ""]
    ).selectExpr("*", "1 AS word")
    actual = [tuple(row) for row in word_occurrences(docs_df).collect()]
    assert actual == [
        (0, "École"),
        (0, "d"),
        (0, "Été"),
        (0, "×"),
        (1, "plain"),
        (1, "ÿ"),
        (2, "x"),
    ]


def test_skewed_anagram_group_is_distributed_across_tiles():
    words = pa.array(map("".join, permutations("abcdefg")))
    ((_, _, letters),) = spelling._group_by_length(words)
    points = letter_counts(letters)
    partitioner = spelling._TilePartitioner.fit(points, points[:0], tile_points=500)
    for search_range in ((0, 0), (1, 1)):
        assert max(Counter(partitioner.tiles(letters, *search_range)[1]).values()) < 600
