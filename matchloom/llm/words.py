"""Vectorised tokenisation of text batches into 64-bit word hashes, with no Python loop over the words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchloom.llm.batches import counts_to_offsets, concat_ranges, utf8_bytes

# The golden ratio as a 64-bit fraction: the base of all rolling hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordHashes:
    """The flattened word hashes of a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    endings: np.ndarray
    """The last two bytes of each word."""

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.hashes[start:end] for start, end in pairwise(self.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def hash_exact_words(texts: pa.Array) -> WordHashes:
    """Split the texts on ASCII whitespace and hash each word unchanged."""
    return _hash_words(*_replace_separators(_pad_with_spaces(texts), _WHITE_SPACE))


def hash_lowercase_words(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, then apply `hash_exact_words`."""
    return hash_exact_words(pc.ascii_lower(texts))


def hash_normalized_words(texts: pa.Array) -> WordHashes:
    """Hash each lowercased run of letters, marks and digits, so that case and punctuation are ignored."""
    return _hash_words(
        *_replace_separators(
            _pad_with_spaces(_normalize_texts(texts)), _NOT_ALPHANUMERIC
        )
    )


def get_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalized texts and the number of code points per text.

    Words are normalized as in `hash_normalized_words`, with spaces around and between them.
    """
    padded = _pad_with_spaces(_normalize_texts(texts))
    text_bytes, _ = _replace_separators(padded, _NOT_ALPHANUMERIC)
    return (
        np.frombuffer(text_bytes.decode().encode("utf-32-le"), np.uint32),
        pc.utf8_length(padded).to_numpy(),
    )


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of `window_size` consecutive words."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        window_hashes *= HASH_BASE
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _replace_separators(texts: pa.Array, separators: bytes) -> tuple[bytes, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    return (
        data.tobytes().translate(bytes.maketrans(separators, b" " * len(separators))),
        offsets,
    )


def _hash_words(text_bytes: bytes, text_offsets: np.ndarray) -> WordHashes:
    """Hash each space-delimited word by summing its 8-byte chunks, each mixed with its distance from the word's end."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(text_bytes, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    uint64_view = np.ndarray(
        len(text_bytes), "<u8", text_bytes + bytes(8), strides=(1,)
    )

    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = concat_ranges(starts, chunk_counts, step=8)
    remaining = np.repeat(ends, chunk_counts) - chunk_offsets
    chunks = uint64_view[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    hashes = np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * HASH_BASE),
        counts_to_offsets(chunk_counts)[:-1],
    )
    return WordHashes(
        hashes,
        np.searchsorted(starts, text_offsets),
        uint64_view[ends - 2] & _LOW_BYTE_MASKS[2],
    )
