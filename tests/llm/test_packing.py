"""Test document splitting and sequence packing against the tokenizers library and sequential best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchloom.llm import packing, queries
from matchloom.llm.packing import (
    TOKEN_TYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    min_additional_sequences,
)
from matchloom.llm.queries import TOKENIZER_FILE, tokenizer_path
from matchloom.llm.tables import read_documents
from matchloom.llm.vocabularies import ByteLevelVocabulary
from tests.llm.corpus import documents

LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.randint(1, 100),
    "mostly short": lambda rng: min(int(rng.lognormvariate(2, 1)) + 1, 100),
    "a third equal": lambda rng: rng.choice(
        [1, rng.randint(1, 60), rng.randint(20, 100)]
    ),
    "just over a third": lambda rng: 34,
}


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    """Return the sequence count, asserting that IDs and offsets are contiguous and no sequence exceeds capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")


def test_query_matches_reference_tokenizer_and_packs_as_tightly_as_best_fit(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    expected = []
    for row in read_documents(spark, sample_dir).collect():
        token_ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 2_048)):
            piece_tokens = token_ids[start : start + 2_048]
            expected.append(
                (
                    row.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_sequences(rows, 2_048)
        <= best_fit_decreasing([row.length for row in rows], 2_048) + 1
    )


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_packing_is_valid_and_within_one_percent_of_best_fit(spark, monkeypatch, kind):
    monkeypatch.setattr(packing, "RANGE_ROWS", 20)
    rng = Random(1)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(3_000)]
    rows = pack_pieces(make_lengths_df(spark, lengths), 100).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert count_sequences(rows, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_competing_pieces_take_best_and_next_best_fit(spark):
    lengths_by_sequence = defaultdict(list)
    for row in (
        pack_pieces(make_lengths_df(spark, [11, 13, 15, 17, 5, 4]), 20)
        .orderBy("offset")
        .collect()
    ):
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence.values()) == [[11], [13, 4], [15, 5], [17]]


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = make_lengths_df(spark, Random(2).choices([3, 4, 5], k=200))
    single_partition, multi_partition = (
        sorted(pack_pieces(pieces_df.repartition(n), 8).collect()) for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_handles_invalid_lengths_column_name_collisions_and_empty_input(spark):
    pieces_df = make_lengths_df(spark, [None, 0, 9, 4, 4]).selectExpr(
        "length", "'x' AS size", "'y' AS id", "-1 AS OFFSET"
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert packed_df.columns == ["length", "size", "id", "sequence_id", "offset"]
    unassigned_rows = {(length, "x", "y", None, None) for length in (None, 0, 9)}
    assert set(packed_df.collect()) == unassigned_rows | {
        (4, "x", "y", 0, 0),
        (4, "x", "y", 0, 4),
    }
    assert pack_pieces(pieces_df.limit(0), 8).isEmpty()


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_path(TOKENIZER_FILE)
    texts = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "very long. " * 20_000),
    ]
    docs_df = documents(spark, [*texts, (2, "")]).selectExpr(
        "*", "'x' AS tokens", "'y' AS id"
    )
    pieces_df = tokenize_and_split(
        docs_df, ByteLevelVocabulary(path), end_id=7, capacity=16
    )
    packed_df = pack_pieces(pieces_df, 16)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets
        actual[row.doc_id] += np.frombuffer(sequence.tokens, TOKEN_TYPE)[row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(path))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for doc_id, text in texts
    }
    assert actual == expected | {2: [7, 7]}
    assert sorted(
        row.length for row in pieces_df.filter("doc_id IN (3, 4)").collect()
    ) == [1, 16, 16]
    assert tokenize_and_split(
        docs_df.limit(0), ByteLevelVocabulary(path), end_id=7
    ).isEmpty()


@pytest.mark.parametrize(
    ("lengths", "gaps", "needed"),
    [([6, 6, 6], [], 3), ([4] * 5, [3] * 9, 3), ([4] * 5, [9], 2), ([1] * 11, [2], 1)],
)
def test_min_additional_sequences_returns_lower_bound(lengths, gaps, needed):
    assert (
        min_additional_sequences(
            *(np.bincount(sizes, minlength=11) for sizes in (lengths, gaps))
        )
        == needed
    )
