"""Align two tokenizations of the same text, for cross-tokenizer distillation.

Both token sequences decode to the same bytes, so alignment is a merge of two sorted lists of end offsets. The merge is
vectorized across all documents in a batch: one array holds their pointers, and each NumPy step advances all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.batches import (
    counts_to_offsets,
    distinct,
    concat_ranges,
    broadcast_value,
    utf8_bytes,
    with_computed_columns,
)
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.vocabularies import Vocabulary
from matchloom.operators.skew import fits_broadcast, lookup
from matchloom.session import stage, staged_result

LINK_RULES = ("overlap", "end")

LANE_TOKENS = 512
"""Approximate tokens per merge lane. Longer documents are split into lanes so that they do not stall the batch."""

_CACHE_BYTES = 16 << 20
_ARRAY_COLUMNS = ("a_ids", "b_ids", "a_cuts", "b_cuts", "a_linked", "b_linked")
_SCHEMA = ", ".join(
    [*(f"{name} array<int>" for name in _ARRAY_COLUMNS), "groups string"]
)
# Pack each link into a bigint, with the A id in the upper 32 bits and the B id in the lower 32.
_LINK_KEYS = "zip_with(a_linked, b_linked, (in_a, in_b) -> (bigint(a_ids[in_a]) << 32) | b_ids[in_b])"


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's flattened output for a batch: token ids, per-text token bounds and per-token byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, lists: pa.ListArray, vocabulary: Vocabulary, kept: np.ndarray
    ) -> _Tokens:
        ids = lists.filter(kept).flatten().to_numpy()
        counts = lists.value_lengths().to_numpy() * kept
        return cls(
            ids,
            counts_to_offsets(counts),
            counts_to_offsets(pc.binary_length(vocabulary.spellings).to_numpy()[ids]),
        )


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    text_col: str = "text",
    link_rule: str = "overlap",
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both vocabularies and add token alignment columns.

    - `a_ids` and `b_ids` are the token ids.
    - A group ends wherever tokens on both sides end at the same byte. `a_cuts` and `b_cuts` are the cumulative token
      counts at each group boundary, and `groups` formats the groups as a string, such as `a1,a2|b1;a3|b2,b3`.
    - `a_linked` and `b_linked` hold the zero-based indices of the two tokens in each link. `link_rule` selects either
      all pairs whose byte ranges `overlap`, or only those that `end` at the same byte.

    A text that is null, empty or does not round-trip byte for byte through both vocabularies gets empty lists and empty
    `groups`. Rows are aligned independently, including duplicates, without a shuffle. Empty input produces empty
    output. Other columns pass through; existing columns with the same names as the new ones are overwritten.
    """
    if link_rule not in LINK_RULES:
        raise ValueError(f"the link rule must be one of {', '.join(LINK_RULES)}")
    vocabularies_bc = broadcast_value(docs.sparkSession, (a, b))

    def align_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return align_texts(texts, *vocabularies_bc.value, link_rule)

    return with_computed_columns(docs, _SCHEMA, align_batch, sanitized_text(text_col))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link `count` per (`a_id`, `b_id`) pair. `is_best` flags each B id's top count, including ties.

    The best pairs define a mapping between the two vocabularies.
    """
    counts = _aggregate_links(aligned.select(*aliased(links=_LINK_KEYS)))
    return counts.selectExpr(
        "int(link >> 32) AS a_id", "int(link & 4294967295) AS b_id", "count", "is_best"
    )


@staged_result
def score_links(aligned: DataFrame, *keep: str) -> DataFrame:
    """Score each row by the table-wide frequency of its links. Return the `keep` columns, `n_best` and `count_sum`.

    `n_best` counts the links whose id pair is marked best by `count_links`, and `count_sum` sums the counts of all the
    row's links. Rows without links get zeros. Duplicate rows are each counted and each produce an output row.
    """
    rows = stage(
        aligned.select(
            *aliased(
                kept=F.struct(*keep),
                links=_LINK_KEYS,
                row=F.monotonically_increasing_id(),
            )
        )
    )
    counts = stage(_aggregate_links(rows))
    links = rows.selectExpr("row", "explode(links) AS link")
    scores = (
        lookup(
            links,
            F.broadcast(counts) if fits_broadcast(counts) else counts,
            "link",
            "inner",
        )
        .groupBy("row")
        .agg(*aliased(n_best="count_if(is_best)", count_sum="sum(count)"))
    )
    return rows.join(scores, "row", "left").select(
        "kept.*",
        *aliased(n_best="coalesce(n_best, 0)", count_sum="coalesce(count_sum, 0)"),
    )


def align_texts(
    texts: pa.Array, a: Vocabulary, b: Vocabulary, link_rule: str
) -> dict[str, pa.Array]:
    """Compute the `align_tokens` columns for one batch."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    encoded = [
        (vocabulary.encode(prefixed, _CACHE_BYTES), vocabulary) for vocabulary in (a, b)
    ]
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for id_lists, vocabulary in encoded:
        decoded = _concat_pieces(
            vocabulary.spellings.take(id_lists.values), id_lists.offsets.to_numpy()
        )
        is_valid &= pc.equal(decoded, prefixed.cast(decoded.type)).to_numpy(
            zero_copy_only=False
        )
    a_tokens, b_tokens = (
        _Tokens.of(id_lists, vocabulary, is_valid) for id_lists, vocabulary in encoded
    )

    a_indices, b_indices, is_boundary = merge_in_lockstep(
        a_tokens.offsets[1:],
        b_tokens.offsets[1:],
        *_find_lane_starts(a_tokens, b_tokens),
    )
    a_last = a_indices[is_boundary]
    b_last = b_indices[is_boundary]
    a_linked, b_linked = (
        (a_last, b_last) if link_rule == "end" else (a_indices, b_indices)
    )
    columns = {"groups": _format_groups(a_tokens, b_tokens, a_last, b_last)}
    for side, tokens, last, linked in (
        ("a", a_tokens, a_last, a_linked),
        ("b", b_tokens, b_last, b_linked),
    ):
        columns[f"{side}_ids"] = pa.ListArray.from_arrays(tokens.bounds, tokens.ids)
        columns[f"{side}_cuts"] = _group_indices_by_text(last, tokens.bounds, first=1)
        columns[f"{side}_linked"] = _group_indices_by_text(
            linked, tokens.bounds, first=0
        )
    return columns


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all overlapping token pairs in order: their A and B indices, and whether they end at the same byte.

    A lane runs from one pair of start indices to the next. At each step, every lane emits its current token pair and
    advances past the token that ends first, or past both on a tie. Finished lanes are then dropped from the state.
    """
    # The sum of a lane's pointers strictly increases, so using it as the output slot orders the pairs without a sort.
    a_indices = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_boundary = np.zeros(len(a_indices), bool)
    state = np.stack([a_starts, b_starts, np.append(a_starts, len(a_ends))[1:]])
    while state.size:
        a_ptr, b_ptr, stop = state
        a_end = a_ends[a_ptr]
        b_end = b_ends[b_ptr]
        slot = a_ptr + b_ptr
        a_indices[slot], is_boundary[slot] = a_ptr, a_end == b_end
        a_ptr += a_end <= b_end
        b_ptr += b_end <= a_end
        if not (is_active := a_ptr < stop).all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_indices >= 0).astype(np.int32)
    return a_indices[slots], slots - a_indices[slots], is_boundary[slots]


def _find_lane_starts(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices where lanes start: each text's first token, plus shared boundaries at intervals."""
    starts = a.offsets[
        concat_ranges(a.bounds[:-1], -(-np.diff(a.bounds) // LANE_TOKENS), LANE_TOKENS)
    ]
    # One of the next few B tokens almost always starts a word, and therefore also starts an A token.
    candidates = b.offsets[
        np.minimum(
            np.searchsorted(b.offsets, starts)[:, None] + np.arange(8), len(b.ids) - 1
        )
    ]
    is_shared = a.offsets[np.searchsorted(a.offsets, candidates)] == candidates
    shared_offsets = distinct(candidates[is_shared & (is_shared.cumsum(axis=1) == 1)])
    return np.searchsorted(a.offsets, shared_offsets), np.searchsorted(
        b.offsets, shared_offsets
    )


def _group_indices_by_text(
    indices: np.ndarray, bounds: np.ndarray, first: int
) -> pa.ListArray:
    """Split sorted batch-level token indices into one list per text, numbering each text's tokens from `first`."""
    list_offsets = np.searchsorted(indices, bounds)
    starts = np.repeat((bounds[:-1] - first).astype(np.int32), np.diff(list_offsets))
    return pa.ListArray.from_arrays(list_offsets, indices - starts)


def _format_groups(
    a: _Tokens, b: _Tokens, a_last: np.ndarray, b_last: np.ndarray
) -> pa.Array:
    """Format each text's groups as a string, given the index of every group's last token on both sides."""
    sizes = np.stack(
        [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)], axis=1
    ).ravel()
    from_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    ids = np.empty(len(from_a), np.int32)
    ids[from_a], ids[~from_a] = a.ids, b.ids

    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
    )
    characters, offsets = utf8_bytes(id_strings.take(ids))
    characters = characters.copy()
    side_ends = offsets[np.cumsum(sizes)] - 1
    characters[side_ends[0::2]], characters[side_ends[1::2]] = ord("|"), ord(";")
    return pc.binary_slice(
        _binary_array(characters, offsets[a.bounds + b.bounds]), 0, -1
    ).cast(pa.string())


def _concat_pieces(pieces: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the pieces between each pair of consecutive bounds into one binary value."""
    data, offsets = utf8_bytes(pieces)
    return _binary_array(data, offsets[bounds])


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _aggregate_links(rows: DataFrame) -> DataFrame:
    """Count links with map-side aggregation, then flag the best per B id. Each window has at most one row per A id."""
    counts = rows.selectExpr("explode(links) AS link").groupBy("link").count()
    return counts.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY link & 4294967295) AS is_best"
    )
