"""Test that encoding with cached chunks yields the token IDs the reference tokenizers produce for whole texts."""

import json
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    PIECE_TOKENIZER_FILE,
    TOKENIZER_FILE,
    tokenizer_path,
)
from matchloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from tests.llm.corpus import make_adversarial_texts


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def test_byte_level_ids_match_reference_tokenizer_regardless_of_cache_state(
    name, plain_specials
):
    vocabulary = ByteLevelVocabulary(tokenizer_path(name), plain_specials)
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.encode_special_tokens = plain_specials
    for texts in (
        [],
        [""],
        ["a"],
        *(make_adversarial_texts(Random(seed), 1_000) for seed in range(5)),
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            vocabulary.encode(pa.array(texts, pa.string()), 200_000).to_pylist()
            == expected
        )


def test_sentencepiece_ids_match_reference_tokenizer():
    path = tokenizer_path(PIECE_TOKENIZER_FILE)
    vocabulary = SentencePieceVocabulary(path)
    tokenizer = SentencePieceProcessor(model_file=str(path))
    for seed in range(5):
        texts = [text for text in make_adversarial_texts(Random(seed), 1_000) if text]
        assert vocabulary.encode(
            pa.array([f" {text}" for text in texts])
        ).to_pylist() == tokenizer.encode(texts)


def test_rejects_tokenizer_with_tokens_spanning_chunk_boundaries(tmp_path):
    spec = json.loads(tokenizer_path(BYTE_TOKENIZER_FILE).read_text(encoding="utf-8"))
    spec["added_tokens"].append(
        spec["added_tokens"][0] | {"id": 50_257, "content": "two words"}
    )
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="reach across"):
        ByteLevelVocabulary(path)
