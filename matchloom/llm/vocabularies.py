"""A common interface to public tokenizers that encodes Arrow strings to the underlying library's token ids.

Tokenizing full texts costs far more than the operators that consume the ids. Texts are therefore split into roughly
word-sized chunks that no token spans, and only chunks missing from the per-process cache are passed to the library.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchloom.llm.batches import counts_to_offsets, utf8_bytes
from matchloom.llm.bpe import CHAR_TO_BYTE, take_and_concat

_SEGMENTS_PER_CALL = 256
# Synthetic text covering every kind of chunk boundary, used to validate a tokenizer.
_PROBE_TEXT = (
    "It's 1,5 times  as long, isn't it...\n\n Yes;\tcafé  x. ,y ǅ 日本語.\r\nend  "
)


class Vocabulary(ABC):
    """Base class for tokenizers. `spellings` maps each token id to its bytes."""

    spellings: pa.Array

    def __init__(self, spellings: list[bytes], unbroken: list[str]) -> None:
        """Raise ValueError if chunking changes the token ids of the probe text or the `unbroken` strings."""
        self.spellings = pa.array(spellings, pa.large_binary())
        self._forget()
        probe_text = " ".join([_PROBE_TEXT, *unbroken])
        if self.encode(pa.array([probe_text])) != self._encode_each([probe_text]):
            raise ValueError(
                "this tokenizer's tokens reach across spaces or punctuation, which is not supported"
            )
        self._forget()

    def encode(self, texts: pa.Array, max_cache_bytes: int = 48 << 20) -> pa.ListArray:
        """Return the token ids of each full text, without adding special tokens. Texts must not be null.

        The chunk cache is cleared once it exceeds `max_cache_bytes`.
        """
        if self._chunks.nbytes + self._ids.nbytes > max_cache_bytes:
            self._forget()
        # The cache arrays are copied as they grow, and Arrow's memory pool would otherwise retain the freed pages.
        pa.default_memory_pool().release_unused()
        chunks, text_bounds = _cut(texts)
        chunks = chunks.dictionary_encode()
        dict_indices = (
            pc.index_in(self._chunks, chunks.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        uncached = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(uncached)])
        return take_and_concat(
            self._ids.take(cache_indices), chunks.indices, text_bounds
        )

    @abstractmethod
    def _encode_each(self, chunks: list[str]) -> pa.ListArray:
        """Encode each chunk independently with the underlying library."""

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        return self._encode_each(chunks.to_pylist())

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer loaded from a `tokenizers` JSON file.

    Special token strings in a text are encoded as those tokens, or as ordinary text if `plain_specials` is set.
    """

    def __init__(self, path: str | Path, plain_specials: bool = False) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        added = {token["id"]: token["content"] for token in spec["added_tokens"]}
        enabled_tokens = [
            token
            for token in spec["added_tokens"]
            if not (plain_specials and token["special"])
        ]
        overrides = {
            "added_tokens": enabled_tokens,
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._library = Tokenizer.from_str(json.dumps(spec | overrides))

        id_to_token = {
            token_id: token
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in added
        }
        id_to_bytes = {
            token_id: bytes(map(CHAR_TO_BYTE.get, token))
            for token_id, token in id_to_token.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for token_id, content in added.items()
        }
        self._plain_words = _LatinChunkEncoder(self._library, id_to_token)
        super().__init__(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            list(added.values()),
        )

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        is_latin = self._plain_words.covers(chunks)
        latin_chunks, other_chunks = (
            chunks.filter(mask).to_pylist() for mask in (is_latin, ~is_latin)
        )
        ids = pa.concat_arrays(
            [self._plain_words.encode(latin_chunks), self._encode_each(other_chunks)]
        )
        return ids.take(
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_chunks) + np.cumsum(~is_latin)
            )
            - 1
        )

    def _encode_each(self, chunks: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for batch in batched(chunks, _SEGMENTS_PER_CALL):
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), np.array(ids, np.int32)
        )


class _LatinChunkEncoder:
    """Fast path for chunks of only Latin letters, where normalization and pre-tokenization would dominate the cost.

    Characters are mapped through a translation table derived from the tokenizer and passed directly to its model. A
    chunk prefix is supported only if the prefix plus the full alphabet pre-tokenizes to one word matching the table.
    """

    def __init__(self, tokenizer: Tokenizer, id_to_token: dict[int, str]) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        letters = "".join(
            letter for letter in map(chr, range(0x41, 0x100)) if letter.isalpha()
        )
        self._table = {
            ord(character): "".join(pre_tokenize(character))
            for character in f" \n{letters}"
        }
        samples = {prefix: prefix + letters for prefix in ("", " ", "\n")}
        prefixes = [
            prefix
            for prefix, sample in samples.items()
            if pre_tokenize(sample) == [sample.translate(self._table)]
        ]
        self._pattern = (
            "|".join(f"^{prefix}[{letters}]+$" for prefix in prefixes) or "^$"
        )
        self._library = tokenizer
        self._suffix = tokenizer.model.end_of_word_suffix or ""
        self._widths = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def covers(self, chunks: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(chunks, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, chunks: list[str]) -> pa.ListArray:
        tokenizer = Tokenizer(self._library.model)
        words = [chunk.translate(self._table) for chunk in chunks]
        ids = []
        for batch in batched(words, _SEGMENTS_PER_CALL):
            ids += tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        word_bounds = counts_to_offsets(
            [len(word) + len(self._suffix) for word in words]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._widths[ids]), word_bounds), ids
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. The library prepends a space to every text; this wrapper leaves that to the caller."""

    # No piece contains a newline, so prefixing one stops the library's leading space from merging with the chunk.
    _SHIELD = "\n"

    def __init__(self, path: str | Path) -> None:
        self._library = tokenizer = SentencePieceProcessor(model_file=str(path))
        self._shield_tokens = len(tokenizer.encode(self._SHIELD))
        pieces = [
            tokenizer.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(tokenizer.piece_size())
        ]
        spellings = [
            (
                bytes.fromhex(piece[3:-1])
                if tokenizer.is_byte(token_id)
                else piece.encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        _, bounds = _cut(pa.array(pieces))
        super().__init__(
            spellings,
            [pieces[token_id] for token_id in np.flatnonzero(np.diff(bounds) > 1)],
        )

    def _encode_each(self, chunks: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for batch in batched(chunks, _SEGMENTS_PER_CALL):
            prefixed_ids = self._library.encode(
                [self._SHIELD + chunk for chunk in batch], num_threads=1
            )
            ids += chain.from_iterable(
                chunk_ids[self._shield_tokens :] for chunk_ids in prefixed_ids
            )
            counts += [
                len(chunk_ids) - self._shield_tokens for chunk_ids in prefixed_ids
            ]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), np.array(ids, np.int32)
        )


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks without copying. Return the chunks and each text's bounds in the chunk array.

    A chunk starts at a space or newline after a visible character, or at a comma or period after a-z.
    """
    data, bounds = utf8_bytes(texts)
    positions = np.flatnonzero(data[3:] <= ord(".")) + 3
    byte = data[positions]
    prev_byte = data[positions - 1]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    after_visible = (
        (prev_byte > ord(" "))
        & (data[positions - 2] != 0xC2)
        & (data[positions - 3] - np.uint8(0xE1) > 2)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_space & after_visible | is_punctuation & after_letter
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(offsets, bounds)
