"""Tests for line deduplication, using a brute-force all-pairs comparison as the reference."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from matchloom import session
from matchloom.llm import joins, line_dedup, queries
from matchloom.llm.line_dedup import remove_repeated_lines
from matchloom.llm.line_outlines import build_set_signatures, token_sets
from matchloom.llm.tables import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, uses_python_workers, words

COLUMNS = ("doc_id", "text", "n_lines", "n_removed", "removed_lines")


def brute_force_line_dedup(rows, percent=80):
    seen_by_size, result = defaultdict(set), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], []
        for index, line in enumerate(lines):
            a = frozenset(line.encode().split())
            sizes = range(len(a) * percent // 100, len(a) * 100 // percent + 1)
            if a and any(
                (100 + percent) * len(a & b) >= percent * (len(a) + n)
                for n in sizes
                for b in seen_by_size[n]
            ):
                removed.append(index)
            seen_by_size[len(a)].add(a)
        deduplicated_text = "\n".join(
            lines[index] for index in sorted(set(range(len(lines))) - set(removed))
        )
        result.append(
            (
                doc_id,
                deduplicated_text if removed else text,
                len(lines),
                len(removed),
                removed,
            )
        )
    return result


def test_query_matches_brute_force(spark, small_sample_dir):
    rows = read_documents(spark, small_sample_dir).select("doc_id", "text").collect()
    assert_same_rows(
        queries.deduplicated_lines(spark, small_sample_dir).collect(),
        brute_force_line_dedup(rows),
    )


@pytest.mark.parametrize("percent, long_list_bits", [(80, 16), (80, 2), (55, 5)])
def test_near_duplicate_line_clusters_match_brute_force(
    spark, monkeypatch, percent, long_list_bits
):
    monkeypatch.setattr(joins, "TILE_ROWS", 32)
    monkeypatch.setattr(line_dedup, "_LONG_LIST_BITS", long_list_bits)
    rng = Random(percent)
    lines = [words(rng, rng.randrange(8), vocabulary=12) for _ in range(500)]
    for length in (5, 9, 10, 20, 45, 100, 130, 400, 900):
        original = words(rng, length, vocabulary=100_000)
        for _ in range(60):
            lines.append(
                replace_random_words(rng, original, rng.randrange(length // 5 + 1))[
                    rng.randrange(length // 4) :
                ]
            )
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(map(" ".join, lines[start : start + 5])))
        for start in range(0, len(lines), 5)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows), percent=percent, rarity_bits=10
    )
    assert_same_rows(
        result_df.select(*COLUMNS).collect(), brute_force_line_dedup(rows, percent)
    )


def test_posting_list_prefilter_depends_on_length_not_token_frequency(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LONG_LIST_BITS", 3)
    short_list_key = (60 << line_dedup.HASH_BITS) + 1
    long_list_key = (60 << line_dedup.HASH_BITS) + 2
    # No two bitmaps are similar, so the prefilter drops every posting it checks.
    rows = [
        (
            row,
            row,
            1,
            4,
            15 << 4 * row,
            0,
            [short_list_key if row < 7 else long_list_key],
        )
        for row in range(15)
    ]
    schema = "row long, node long, copies long, size int, parity long, odd_parity long, prefix array<long>"
    postings_df = line_dedup._candidate_postings(
        spark.createDataFrame(rows, schema), 80
    )
    assert_same_rows(
        postings_df.select("list", "node").collect(),
        [(long_list_key, row) for row in range(7, 15)],
    )


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark):
    long_line = " ".join(map(str, range(50_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a b\n\n \nb\ta a\r\n\nA b"),
        (4, "a b"),
        (5, long_line),
        (6, f"new\n{long_line} x\n"),
    ]
    rows.append((7, "again\n" * 50_000))
    docs_df = documents(spark, [*rows, rows[2], (None, "a b\na b")]).selectExpr(
        "*", "'x' AS n_lines", "1 AS doc"
    )
    expected = brute_force_line_dedup(rows)
    expected += [expected[2], (None, "a b\na b", 2, 0, [])]
    result_df = remove_repeated_lines(docs_df, rarity_bits=10)
    assert_same_rows(result_df.select(*COLUMNS).collect(), expected)


def test_handles_invalid_utf8_and_uncommon_whitespace(spark):
    # These synthetic texts deliberately contain invalid UTF-8.
    rows = [(1, b"a\xff b c"), (2, b"c\x0bb\x0ca\xfe\nd\te")]
    docs_df = spark.createDataFrame(rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    result_df = remove_repeated_lines(docs_df, rarity_bits=2)
    assert_same_rows(
        result_df.filter("n_removed > 0").select(*COLUMNS).collect(),
        [(2, "d\te", 2, 1, [0])],
    )


def test_building_signatures_tokenizes_each_line_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    def make_line(line_id):
        udf_calls.add(1)
        return f"a b c d{line_id % 20} a"

    lines_df = spark.range(30).select(
        F.col("id").alias("node"), F.udf(make_line)("id").alias("line")
    )
    signatures = build_set_signatures(
        token_sets(lines_df), percent=80, rarity_bits=10
    ).collect()
    assert udf_calls.value == 30
    assert sorted((row.node, row.size, row.copies) for row in signatures) == [
        (n, 4, 1 + (n < 10)) for n in range(20)
    ]
    assert len({key for row in signatures for key in row.prefix}) == 20


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, []), rarity_bits=4).collect() == []


def test_no_query_step_uses_python_workers(spark, small_sample_dir, monkeypatch):
    uses_python_by_step = []
    count_splits = session._input_splits
    monkeypatch.setattr(
        session,
        "_input_splits",
        lambda df: uses_python_by_step.append(uses_python_workers(df))
        or count_splits(df),
    )
    uses_python_by_step.append(
        uses_python_workers(queries.deduplicated_lines(spark, small_sample_dir))
    )
    assert len(uses_python_by_step) > 5 and not any(uses_python_by_step)
