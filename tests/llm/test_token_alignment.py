"""Test token alignment against a pure Python reference that compares byte ranges."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchloom.llm import queries, token_alignment
from matchloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    tokenizer_path,
)
from matchloom.llm.tables import read_documents
from matchloom.llm.token_alignment import (
    align_texts,
    align_tokens,
    count_links,
    score_links,
)
from matchloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from tests.llm.corpus import documents, make_adversarial_texts


@pytest.fixture(scope="module")
def vocabularies():
    byte_level = ByteLevelVocabulary(
        tokenizer_path(BYTE_TOKENIZER_FILE), plain_specials=True
    )
    return byte_level, SentencePieceVocabulary(tokenizer_path(PIECE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def brute_force():
    a_tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER_FILE)))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(PIECE_TOKENIZER_FILE))
    )

    def align(text, link_rule):
        has_tokens = text and "▁" not in text
        a_ids, b_ids = (
            (
                a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
                b_tokenizer.encode(text),
            )
            if has_tokens
            else ([], [])
        )
        a_ends = list(accumulate(len(a_tokenizer.id_to_token(a_id)) for a_id in a_ids))
        b_ends = list(
            accumulate(
                b_tokenizer.is_byte(b_id)
                or len(b_tokenizer.id_to_piece(b_id).replace("▁", " ").encode())
                for b_id in b_ids
            )
        )
        b_index_by_end = {end: j for j, end in enumerate(b_ends)}
        links = shared_boundaries = [
            (i, b_index_by_end[end])
            for i, end in enumerate(a_ends)
            if end in b_index_by_end
        ]
        if link_rule == "overlap":
            a_spans, b_spans = (
                list(enumerate(pairwise([0, *ends]))) for ends in (a_ends, b_ends)
            )
            links = [
                (i, j)
                for i, (a_start, a_end) in a_spans
                for j, (b_start, b_end) in b_spans
                if a_start < b_end and b_start < a_end
            ]
        groups = [
            "|".join(
                ",".join(map(str, ids))
                for ids in (a_ids[i + 1 : next_i + 1], b_ids[j + 1 : next_j + 1])
            )
            for (i, j), (next_i, next_j) in pairwise([(-1, -1), *shared_boundaries])
        ]
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "a_cuts": [i + 1 for i, _ in shared_boundaries],
            "b_cuts": [j + 1 for _, j in shared_boundaries],
            "a_linked": [i for i, _ in links],
            "b_linked": [j for _, j in links],
            "groups": ";".join(groups),
        }

    return align


def linked_ids(alignment):
    return [
        (alignment["a_ids"][i], alignment["b_ids"][j])
        for i, j in zip(alignment["a_linked"], alignment["b_linked"])
    ]


@pytest.mark.parametrize("lane_tokens", [1, 5, 512])
@pytest.mark.parametrize("link_rule", token_alignment.LINK_RULES)
def test_align_texts_matches_brute_force(
    vocabularies, brute_force, link_rule, lane_tokens, monkeypatch
):
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", lane_tokens)
    for texts in (
        [""],
        ["▁", "a▁b", "", *make_adversarial_texts(Random(1), 400), "x" * 900, "▁"],
    ):
        alignments = pa.table(
            align_texts(pa.array(texts), *vocabularies, link_rule)
        ).to_pylist()
        assert alignments == [brute_force(text, link_rule) for text in texts]


def test_query_matches_brute_force(spark, sample_dir, brute_force):
    alignments = {
        row.doc_id: brute_force(row.text, "end")
        for row in read_documents(spark, sample_dir).collect()
    }
    counts = Counter(
        link for alignment in alignments.values() for link in linked_ids(alignment)
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_expected_row(alignment):
        sizes = (
            len(alignment[name]) for name in ("a_ids", "b_ids", "a_cuts", "a_linked")
        )
        n_best = sum(
            counts[link] == max_counts[link[1]] for link in linked_ids(alignment)
        )
        digest = (
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest()
        )
        return *sizes, n_best, sum(map(counts.get, linked_ids(alignment))), digest

    actual = {
        row.doc_id: row[1:]
        for row in queries.token_alignments(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: build_expected_row(alignment)
        for doc_id, alignment in alignments.items()
    }


def test_handles_edge_case_rows(spark, vocabularies, brute_force):
    texts = [
        None,
        "",
        "a▁b",
        "twice over",
        "twice over",
        "unbelievably long " * 300_000,
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "7 AS groups", "8 AS links", "9 AS row"
    )
    aligned_df = align_tokens(docs_df, *vocabularies, link_rule="end")
    scored_rows = score_links(aligned_df, "doc_id", "links", "row").collect()
    expected = [linked_ids(brute_force(text, "end")) for text in texts]
    counts = Counter(link for links in expected for link in links)
    assert sorted(row.count_sum for row in scored_rows) == sorted(
        sum(map(counts.get, links)) for links in expected
    )
    assert {row[:3] for row in scored_rows} == {(None, 8, 9)}
    assert score_links(
        align_tokens(docs_df.limit(0), *vocabularies), "doc_id"
    ).isEmpty()


def test_links_tied_for_max_count_are_all_marked_best(spark):
    rows = [([1, 2, 3, 1, 2], [9], [0, 1, 2, 3, 4], [0] * 5)]
    aligned_df = spark.createDataFrame(rows, ["a_ids", "b_ids", "a_linked", "b_linked"])
    assert sorted(count_links(aligned_df).collect()) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_scores_match_with_and_without_broadcast(
    spark, settings, monkeypatch, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(token_alignment, "fits_broadcast", lambda counts_df: broadcast)
    rows = [(1, [4, 5], [9], [0, 1], [0, 0]), (2, [4], [9], [0], [0])]
    aligned_df = spark.createDataFrame(
        rows, ["doc_id", "a_ids", "b_ids", "a_linked", "b_linked"]
    )
    assert sorted(score_links(aligned_df, "doc_id").collect()) == [(1, 1, 3), (2, 1, 2)]
