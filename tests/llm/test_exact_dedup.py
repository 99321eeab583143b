"""Tests for exact deduplication."""

import hashlib
import re
from random import Random

from matchloom.llm import queries
from matchloom.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries.reference_sql("exact_duplicates"),
        sample_dir,
    )


def test_texts_differing_at_any_stage_are_not_duplicates(spark):
    long_text = "x" * 1_000_000
    docs_df = documents(
        spark,
        [
            "a b",
            "a \t\r\n b",
            "a b ",
            "a c",
            "A b",
            "a b",
            long_text + "y",
            long_text + "z",
            long_text + "y",
        ],
    )
    actual = {
        row.doc_id: (row.keep_id, row.group_size, row.kept)
        for row in find_exact_duplicates(docs_df).collect()
    }
    duplicates = {0: (0, 2, True), 1: (0, 2, False), 6: (6, 2, True), 8: (6, 2, False)}
    assert actual == {doc_id: (doc_id, 1, True) for doc_id in range(9)} | duplicates


def test_handles_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (3, "other"),
        (4, "same"),
        (None, "same"),
        (5, " \n"),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "0 AS id", "0 AS keep_id", "'x' AS length", "'x' AS normal"
    )
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (3, 3, 1, True),
    ]
    expected += [(4, 3, 3, False), (None, None, 1, True), (5, 5, 1, True)]
    assert_same_rows(find_exact_duplicates(docs_df).collect(), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_preserves_row_count_and_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab \n", k=rng.randrange(6))))
        for _ in range(200)
    ]
    rows += [rows[0], (None, rows[1][1]), (7, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    normalized = [(doc_id, re.sub("[ \n]+", " ", text or "")) for doc_id, text in rows]
    expected = []
    for doc_id, text in normalized:
        matching_ids = [
            other_id
            for other_id, other_text in normalized
            if other_text == text and None not in (doc_id, other_id)
        ] or [None]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                min(matching_ids),
                len(matching_ids),
                doc_id == min(matching_ids),
                digest,
            )
        )
    assert_same_rows(queries.exact_duplicates(spark, str(tmp_path)).collect(), expected)
