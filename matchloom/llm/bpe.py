"""Byte-pair encoding and decoding from a `tokenizers` tokenizer file, matching that library's output.

Texts are split at spaces, and each distinct chunk and word in a batch is encoded once by `MergeTable`. The library
only handles normalisation and pre-tokenization, since both depend on its own Unicode tables. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchloom.llm.batches import counts_to_offsets, utf8_bytes, with_computed_columns
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.merges import MergeTable

# Larger batches have a higher share of repeated words, so deduplication saves more work.
_SLAB_BYTES = 8 << 20
_SEGMENTS_PER_CALL = 256
_WORDS_PER_CALL = 16_384

_SUPPORTED_STEPS = {
    "normalizer": {"NFC", "Replace", "Lowercase"},
    "pre_tokenizer": {"Split", "ByteLevel"},
    "decoder": {"ByteLevel"},
    "model": {"BPE"},
}

# UTF-8 leading bytes that never start a whitespace character. A word boundary always precedes a space followed by one.
_VISIBLE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(code): code for code in _PRINTABLE} | {
    chr(0x100 + i): code
    for i, code in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class BpeTokenizer:
    """A byte-level BPE tokenizer, with or without word-end marks, from a `tokenizer.json` file."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_supported(config)
        # The library only normalises and pre-tokenizes, so it does not need a copy of the vocabulary.
        steps = {step: config[step] for step in ("normalizer", "pre_tokenizer")}
        hf_tokenizer = Tokenizer.from_str(
            json.dumps({**steps, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._decodes_bytes = config["decoder"] is not None

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._symbols = np.zeros((2, ord(max(CHAR_TO_BYTE)) + 1), np.int64)
        for char in CHAR_TO_BYTE:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.fromiter(
            ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs),
            np.dtype((np.int64, 3)),
        )
        self.merges = MergeTable(merges, len(self._tokens))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, chunk_offsets = self._cut(texts)
        chunks = chunks.dictionary_encode()
        return take_and_concat(
            self._encode_chunks(chunks.dictionary), chunks.indices, chunk_offsets
        )

    def spellings(self) -> tuple[list[bytes | None], str]:
        """Return the decoded bytes for each token id, and the separator used to join tokens."""

        def to_bytes(token: str) -> bytes:
            is_byte_level = self._decodes_bytes and token not in self._specials
            return (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )

        return [token and to_bytes(token) for token in self._tokens.to_pylist()], (
            "" if self._decodes_bytes else " "
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into zero-copy chunks that no token crosses. Return the chunks and per-text chunk offsets."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _VISIBLE[data[1:]]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        if self._specials:
            special_re = re.compile(
                "|".join(
                    map(re.escape, sorted(self._specials, key=len, reverse=True))
                ).encode()
            )
            for start, end in pairwise(text_offsets.tolist()):
                for match in special_re.finditer(data.data, start, end):
                    is_boundary[max(match.start() - 1, start + 1) : match.end()] = False
                    is_boundary[match.start()] = is_boundary[match.end()] = True
                    start = match.end()
        offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(offsets, text_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as the token ids of its words, or as a single id if the chunk is a special token."""
        special_by_index = {
            chunks.index(token).as_py(): token_id
            for token, token_id in self._specials.items()
        }
        special_by_index.pop(-1, None)
        batches = list(self._split(chunks))
        words = (
            pa.chunked_array([words for words, _ in batches], pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        word_offsets = counts_to_offsets(
            np.concatenate([np.zeros(0, int), *(counts for _, counts in batches)])
        )
        starts = range(0, len(words.dictionary) + 1, _WORDS_PER_CALL)
        word_ids = pa.concat_arrays(
            [
                self._encode_words(words.dictionary.slice(i, _WORDS_PER_CALL))
                for i in starts
            ]
        )

        regular_ids = take_and_concat(word_ids, words.indices, word_offsets)
        indices = np.arange(len(chunks))
        indices[list(special_by_index)] = len(chunks) + np.arange(len(special_by_index))
        special_ids = pa.array(
            [[token_id] for token_id in special_by_index.values()], regular_ids.type
        )
        return pa.concat_arrays([regular_ids, special_ids]).take(indices)

    def _split(self, chunks: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Pre-tokenize chunks in batches, yielding each batch's words and per-chunk word counts.

        A chunk that starts with a space followed by a `_VISIBLE` byte can safely be appended to any other chunk.
        """
        data, offsets = utf8_bytes(chunks)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_append = (data[offsets[:-1]] == ord(" ")) & _VISIBLE[second_bytes]
        can_append[::_SEGMENTS_PER_CALL] = False
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        for start, end in pairwise([*np.flatnonzero(~can_append), len(chunks)]):
            batch = [
                "" if chunk in self._specials else normalize(chunk)
                for chunk in chunks[start:end].to_pylist()
            ]
            words = self._pre_tokenizer.pre_tokenize_str("".join(batch))
            word_offsets = np.searchsorted(
                [pos for _, (pos, _) in words], counts_to_offsets(list(map(len, batch)))
            )
            yield pa.array([word for word, _ in words], pa.string()), np.diff(
                word_offsets
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_pylist()
        lengths = np.fromiter(map(len, word_list), np.int64)
        code_points = np.frombuffer("".join(word_list).encode("utf-16-le"), np.uint16)
        is_word_end = np.zeros(len(code_points), np.int8)
        is_word_end[np.cumsum(lengths) - 1] = 1
        ids, offsets = self.merges.encode(
            self._symbols[is_word_end, code_points], lengths
        )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


def encode_texts(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    slab_bytes: int = _SLAB_BYTES,
) -> DataFrame:
    """Add a `token_ids` column that encodes the full text, without extra tokens, truncation or padding.

    Special token strings in a text are encoded as those tokens. Every row is encoded independently, including
    duplicates. Null or empty text gives no ids, and empty input gives an empty result. Other columns pass through, but
    an existing `token_ids` column is replaced. Each task encodes about `slab_bytes` of text per batch; smaller batches
    use less memory but take longer.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": tokenizer.encode(texts)}

    return with_computed_columns(
        docs,
        "token_ids array<int>",
        encode_batch,
        sanitized_text(text_col),
        slab_bytes=slab_bytes,
    )


def decode_ids(
    df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column, replacing it if it exists.

    If the tokenizer has no decoder, the raw tokens are joined by spaces. Null and unknown ids are skipped, and
    invalid UTF-8 bytes become U+FFFD. A null list gives null.
    """
    token_bytes, separator = tokenizer.spellings()
    table = pa.table({"spellings": pa.array([token_bytes], pa.list_(pa.binary()))})
    vocabulary = df.sparkSession.createDataFrame(table).select(
        F.col("spellings").cast("array<string>")
    )
    # A lambda cannot contain a subquery, but it can reference a column defined by one.
    tokens = F.transform(ids_col, lambda token_id: F.get("decoded", token_id))
    with_vocabulary = df.withColumn("decoded", vocabulary.scalar())
    return with_vocabulary.withColumn(
        "decoded", F.make_valid_utf8(F.array_join(tokens, separator))
    )


def take_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take lists by index, then concatenate those between each pair of consecutive offsets into one list."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _require_supported(config: dict) -> None:
    def get_types(step: dict | None) -> set[str]:
        if step is None:
            return set()
        substeps = step.get("normalizers") or step.get("pretokenizers")
        return set().union(*map(get_types, substeps)) if substeps else {step["type"]}

    unsupported = {
        name
        for step, supported in _SUPPORTED_STEPS.items()
        for name in get_types(config[step]) - supported
    }
    options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "single_word",
        "lstrip",
        "rstrip",
    )
    unsupported |= {
        name
        for part in (config["model"], *config["added_tokens"])
        for name in options
        if part.get(name)
    }
    if "ByteLevel" not in get_types(config["pre_tokenizer"]):
        unsupported.add("an alphabet other than bytes")
    if unsupported:
        raise ValueError(
            f"this tokenizer needs what is not supported: {', '.join(sorted(unsupported))}"
        )
