"""Tests for byte-pair encoding (BPE) and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchloom.llm import queries
from matchloom.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from matchloom.llm.merges import MergeTable
from matchloom.llm.queries import tokenizer_path
from matchloom.llm.tables import read_documents
from tests.llm.corpus import documents


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    return BpeTokenizer(tokenizer_path(request.param)), Tokenizer.from_file(
        str(tokenizer_path(request.param))
    )


def encode_with_library(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))

    def compute_digests(text):
        ids = encode_with_library(reference, text)
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = {
        row.doc_id: compute_digests(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    assert {
        row[0]: row[1:] for row in queries.token_digests(spark, sample_dir).collect()
    } == expected


def test_encoding_matches_reference_on_random_fragments_and_long_words(tokenizers):
    tokenizer, reference = tokenizers
    rng = Random(7)
    fragments = [
        *"aab   \n\t\0\x1c'sΣİé1²!.😀語",
        "\u0301",
        "\xa0",
        "\u2003",
        "\x85",
        "\ua7cb",
        "'ll",
        " the",
        "<|",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [
        "a" * 50_001,
        "".join(rng.choices("etaoinshr", k=10_000)),
        " " * 1_000,
        "-=" * 5_000,
    ]
    for text, ids in zip(
        texts, tokenizer.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert ids == encode_with_library(reference, text), repr(text)


def test_refute_flags_exactly_the_incorrect_proposals():
    table = MergeTable(
        np.array(
            [
                (1, 0, 2),
                (0, 0, 3),
                (0, 1, 4),
                (3, 3, 5),
                (4, 0, 6),
                (2, 4, 7),
                (3, 0, 8),
            ]
        ),
        9,
    )
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    symbols = np.concatenate(words)
    lengths = np.array([len(word) for word in words])
    proposed = table.propose(symbols, lengths)
    mismatch_mask = np.logical_or.reduceat(
        proposed != table.merge(symbols, lengths), np.cumsum(lengths) - lengths
    )
    assert 0 < mismatch_mask.sum() < len(words)
    assert (table.refute(proposed, lengths) == mismatch_mask).all()


def test_merge_table_construction_has_low_peak_memory():
    model = json.loads(tokenizer_path(queries.TOKENIZER_FILE).read_text())["model"]
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
    tracemalloc.start()
    try:
        MergeTable(merges, len(vocab))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 << 20


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, tokenizers):
    tokenizer, reference = tokenizers
    rows = [
        (1, None),
        (2, ""),
        (None, "Héllo  😀<|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, "word " * 200_000),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS token_ids", "2 AS decoded")
    result = decode_ids(encode_texts(docs_df, tokenizer), tokenizer).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == encode_with_library(reference, row.text)
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_decoding_invalid_sequences_matches_reference(spark, tokenizers):
    tokenizer, reference = tokenizers
    rng = Random(1)
    rows = [
        ([rng.choice([rng.randrange(256), 99_999]) for _ in range(12)],)
        for _ in range(300)
    ]
    for row in decode_ids(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer
    ).collect():
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(tokenizer_path("byte_bpe_50k.json").read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(tmp_path / "tokenizer.json")
