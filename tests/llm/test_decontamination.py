"""Tests for benchmark decontamination."""

import re
from random import Random

import numpy as np
import pytest

from matchloom.llm import decontamination, queries
from matchloom.llm.decontamination import find_contamination, tile_lengths
from matchloom.llm.tables import read_documents, read_text_table
from matchloom.llm.words import mix64
from tests.llm.corpus import documents


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest, starts = 0, None
        for i in range(len(item)):
            for j in range(len(text)):
                length = next(
                    (
                        k
                        for k, (a, b) in enumerate(
                            zip([*item[i:], -1], [*text[j:], -2])
                        )
                        if a != b
                    )
                )
                if length > longest:
                    longest, starts = length, (i, j)
        if longest < min_match:
            return tiles
        item[starts[0] : starts[0] + longest], text[starts[1] : starts[1] + longest] = [
            -1
        ] * longest, [-2] * longest
        tiles.append(longest)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "0 AS words", "0 AS item"
    )


def test_tiling_matches_brute_force():
    rng = Random(2)
    for _ in range(400):
        item, text = (rng.choices(range(1, 4), k=rng.randrange(25)) for _ in range(2))
        hashes = [mix64(np.array(words, np.uint64)) for words in (item, text)]
        assert tile_lengths(*hashes, 2) == reference_greedy_tiling(item, text, 2)


def test_query_flags_exactly_the_documents_containing_full_items(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        row.item_id: normalize(row.text)
        for row in read_text_table(spark, sample_dir, "benchmark").collect()
    }
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    expected = {
        doc_id: [item_id for item_id, item in sorted(items.items()) if item in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
    } == expected
    assert any(expected.values())


@pytest.mark.parametrize("filter_bits", [6, 26])
def test_handles_reordered_text_partial_overlap_and_edge_cases(spark, filter_bits):
    def make_span(start, end, prefix="q"):
        return " ".join(f"{prefix}{index}" for index in range(start, end))

    items = [(1, make_span(0, 20)), (1, make_span(0, 20)), (2, make_span(0, 60, "é"))]
    items += [(3, "too short"), (4, None), (None, make_span(0, 8, "n"))]
    cases = {
        f"{make_span(15, 20)} and {make_span(5, 15)}, then {make_span(0, 5)}": (
            True,
            [1],
            1.0,
        ),
        make_span(0, 10).upper().replace(" ", "…\n"): (True, [1], 0.5),
        f"{make_span(0, 9)} {make_span(0, 9)} too short": (False, [], 0.0),
        f"{make_span(0, 3)} x {make_span(3, 6)} x {make_span(6, 9)} x {make_span(9, 12)}": (
            False,
            [],
            0.0,
        ),
        make_span(30, 45, "É"): (True, [2], 0.25),
        make_span(30, 42, "é"): (False, [], 0.0),
        f"{make_span(0, 4)} " * 100_000
        + make_span(0, 20)
        + " "
        + make_span(0, 60, "é"): (True, [1, 2], 1.0),
        make_span(0, 8, "n"): (True, [], 1.0),
        "": (False, [], 0.0),
        None: (False, [], 0.0),
    }
    docs_df = documents(spark, [(None, text) for text in cases] * 2).selectExpr(
        "*", "'x' AS coverage", "1 AS key"
    )
    rows = find_contamination(
        docs_df, benchmark(spark, items), filter_bits=filter_bits
    ).collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        (row.contaminated, row.item_ids, row.coverage) == cases[row.text]
        and row.key == 1
        for row in rows
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b c d")])
        ).collect()
        == []
    )
    assert (
        not find_contamination(documents(spark, ["a b c d"]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_query_matches_all_pairs_tiling(spark, tmp_path):
    rng = Random(3)
    items = [
        rng.choices(range(1, 4), k=rng.choice([4, 7, 12, 20, 34])) for _ in range(12)
    ]
    texts = [rng.choices(range(1, 4), k=rng.randrange(14)) for _ in range(70)]
    texts += [
        [*item[start : start + 13], 9, *item[:4]] for item in items for start in (5, 18)
    ]

    def to_text_rows(sequences):
        return [
            (row_id, " ".join(map(str, words)))
            for row_id, words in enumerate(sequences)
        ]

    def is_contaminated(item, text):
        tiles = reference_greedy_tiling(item, text, 4)
        return 2 * sum(tiles) >= len(item) or max(tiles, default=0) >= 13

    documents(spark, to_text_rows(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, to_text_rows(items)).write.parquet(f"{tmp_path}/benchmark.parquet")
    actual = [
        row.item_ids
        for row in sorted(
            queries.benchmark_contamination(spark, str(tmp_path)).collect()
        )
    ]
    assert actual == [
        [item_id for item_id, item in enumerate(items) if is_contaminated(item, text)]
        for text in texts
    ]


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_lookup = decontamination.lookup

    def counting_lookup(*args):
        join_row_counts.append((joined_df := original_lookup(*args)).count())
        return joined_df

    def make_question(prefix):
        return f"which of the following is true of {' '.join(f'{prefix}x{index}' for index in range(9))}"

    monkeypatch.setattr(decontamination, "lookup", counting_lookup)
    docs_df = documents(
        spark,
        [*(make_question(f"text{i}") for i in range(500)), make_question("item7")],
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [(i, make_question(f"item{i}")) for i in range(500)])
    )
    assert [
        (row.doc_id, row.item_ids) for row in result_df.filter("contaminated").collect()
    ] == [(500, [7])]
    assert max(join_row_counts) <= 500 * 13
