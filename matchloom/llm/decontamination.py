"""Detect benchmark contamination with greedy string tiling (Wise, 1993), which also catches reordered passages."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, with_columns_once
from matchloom.llm.batches import distinct, with_computed_columns
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.joins import enrich_with_lookup
from matchloom.llm.words import HASH_BASE, hash_normalized_words, compute_rolling_hashes
from matchloom.operators.skew import lookup
from matchloom.session import stage

_GAP = np.uint64(0)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    min_match: int = 4,
    min_coverage: float = 0.5,
    long_match: int = 13,
    filter_bits: int = 26,
) -> DataFrame:
    """Add `contaminated`, the `item_ids` of matching benchmark rows (`item_id`, `text`), and their maximum `coverage`.

    Texts are compared word by word, ignoring case and punctuation. A tile is a common run of at least `min_match` words
    that overlaps no other tile in either text. An item contaminates a document if tiles cover at least `min_coverage`
    of the item's words, in any order, or if one tile has at least `long_match` words. Items with fewer than `min_match`
    words never match.

    Each n-gram of `min_match` words is a seed. Documents are prefiltered with a bitmap of the benchmark's seeds, of
    2 ** `filter_bits` bits, so only candidate excerpts are shuffled. Use more bits for a larger benchmark; the filter
    size never changes the result. Candidate pairs come from a join on each item's rarer seeds, which avoids joining on
    common phrases without missing any match. Pairs that share enough seeds are then tiled.

    The result depends only on the text, so duplicate texts and rows are tiled once. Null and empty texts are clean with
    coverage 0, as are all texts if the benchmark is empty. Items with a null id count but are omitted from `item_ids`.
    Empty input gives an empty result. Other columns pass through, but existing output columns are replaced.
    """
    items = stage(_seeded_items(benchmark, min_match))
    item_seeds = items.selectExpr("item", "posexplode(seeds) AS (place, seed)")
    key = F.unhex(F.md5(sanitized_text(text_col)))
    excerpts = stage(
        _extract_candidate_excerpts(
            docs, text_col, key, _build_seed_filter(item_seeds, filter_bits), min_match
        )
    )

    text_seeds = excerpts.selectExpr("key", "explode(seeds) AS seed")
    join_seeds = _select_informative_seeds(
        item_seeds,
        text_seeds,
        partial(telling_places, min_match, min_coverage, long_match),
    )
    candidates = (
        lookup(text_seeds, join_seeds, "seed", "inner").select("key", "item").distinct()
    )
    joined = lookup(
        candidates.join(excerpts.withColumnRenamed("seeds", "own_seeds"), "key"),
        items,
        "item",
        "inner",
    )
    joined = with_columns_once(joined, shared=F.array_intersect("seeds", "own_seeds"))
    pairs = with_columns_once(
        joined, count="size(filter(seeds, seed -> array_contains(shared, seed)))"
    ).filter(
        f"count * {min_match} / n_words >= {min_coverage} OR count > {long_match - min_match}"
    )

    def tile_pairs(item_words: pa.Array, excerpt_words: pa.Array) -> pa.Array:
        words = (map(_hashes, item_words), map(_hashes, excerpt_words))
        return pa.array(
            [tile_lengths(item, excerpt, min_match) for item, excerpt in zip(*words)],
            pa.list_(pa.int32()),
        )

    tiles = F.arrow_udf(tile_pairs, "array<int>")("words", "excerpt")
    matches = stage(
        with_columns_once(pairs, tiles=tiles)
        .withColumn(
            "coverage",
            F.expr("aggregate(tiles, 0, (total, tile) -> total + tile) / n_words"),
        )
        .filter(f"coverage >= {min_coverage} OR array_max(tiles) >= {long_match}")
        .groupBy("key")
        .agg(
            *aliased(
                item_ids="sort_array(collect_set(item_id))", coverage="max(coverage)"
            )
        )
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "item_ids": F.coalesce(match["item_ids"], F.array()),
            "coverage": F.coalesce(match["coverage"], F.lit(0.0)),
        }

    return enrich_with_lookup(docs, key, matches, build_output_columns)


def telling_places(
    min_match: int, min_coverage: float, long_match: int, counts: list[int]
) -> list[int]:
    """Return the positions of a subset of an item's seeds such that every match contains at least one of them.

    `counts` holds each seed's document frequency. Seeds are pruned, most frequent first, as long as the pruned seeds
    together cannot reach either contamination threshold.
    """
    covered = np.zeros(len(counts) + min_match - 1, bool)
    n_covered = 0
    selected = []
    # The length of each run of pruned seeds, stored at both of its endpoints.
    run_lengths: dict[int, int] = {}
    for pos in sorted(np.flatnonzero(counts).tolist(), key=lambda pos: -counts[pos]):
        left_len = run_lengths.get(pos - 1, 0)
        right_len = run_lengths.get(pos + 1, 0)
        new_n_covered = (
            n_covered + min_match - np.count_nonzero(covered[pos : pos + min_match])
        )
        if (
            new_n_covered / len(covered) >= min_coverage
            or left_len + min_match + right_len >= long_match
        ):
            selected.append(pos)
        else:
            covered[pos : pos + min_match], n_covered = True, new_n_covered
            run_lengths[pos - left_len] = run_lengths[pos + right_len] = (
                left_len + 1 + right_len
            )
    return selected


def tile_lengths(item: np.ndarray, text: np.ndarray, min_match: int) -> list[int]:
    """Greedily mark the longest common runs of unmarked words, leftmost first, and return their lengths."""
    item_seq = _UnmarkedSequence(item)
    text_seq = _UnmarkedSequence(text)

    def has_no_match(length: int) -> bool:
        return set(item_seq.runs(length)[1]).isdisjoint(text_seq.runs(length)[1])

    tiles, longest = [], min(len(item), len(text))
    while n_match_lengths := bisect_left(
        range(min_match, longest + 1), True, key=has_no_match
    ):
        longest = min_match + n_match_lengths - 1
        starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(*text_seq.runs(longest)):
            starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(*item_seq.runs(longest)):
            while starts_by_hash[run_hash] and item_seq.is_free(start, longest):
                if text_seq.is_free(
                    text_start := starts_by_hash[run_hash].popleft(), longest
                ):
                    item_seq.marked[start : start + longest] = text_seq.marked[
                        text_start : text_start + longest
                    ] = True
                    tiles.append(longest)
    return tiles


class _UnmarkedSequence:
    """A word sequence with Karp-Rabin rolling hashes for the runs that no tile has marked yet."""

    def __init__(self, words: np.ndarray) -> None:
        self.marked = np.zeros(len(words), bool)
        self._sums = np.append(
            _GAP, np.cumsum(words * np.cumprod(np.full(len(words), HASH_BASE)))
        )
        self._shifts = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def runs(self, length: int) -> tuple[list[int], list[int]]:
        marked_cumsum = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return (
            starts.tolist(),
            (
                (self._sums[starts + length] - self._sums[starts])
                * self._shifts[starts]
            ).tolist(),
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a run is unmarked. Earlier tiles are at least as long, so checking the endpoints suffices."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _seeded_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> dict[str, list[np.ndarray]]:
        item_words = list(hash_normalized_words(texts))
        seeds = [
            compute_rolling_hashes(words, min_match).view(np.int64)
            for words in item_words
        ]
        return {"words": [words.view(np.int64) for words in item_words], "seeds": seeds}

    items = with_computed_columns(
        benchmark,
        "words array<long>, seeds array<long>",
        hash_batch,
        sanitized_text("text"),
    )
    return items.selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "words",
        "size(words) n_words",
        "seeds",
    )


def _select_informative_seeds(
    item_seeds: DataFrame,
    text_seeds: DataFrame,
    selector: Callable[[list[int]], list[int]],
) -> DataFrame:
    """Return the (`item`, `seed`) pairs chosen by `selector` from the document frequencies of each item's seeds."""
    seed_counts = lookup(item_seeds, text_seeds.groupBy("seed").count(), "seed").fillna(
        0, "count"
    )
    by_item = seed_counts.groupBy("item").agg(
        *aliased(own="sort_array(collect_list(struct(place, seed, count)))")
    )

    def select_positions(counts: pa.Array) -> pa.Array:
        return pa.array(map(selector, counts.to_pylist()), pa.list_(pa.int32()))

    selected = by_item.withColumn(
        "places", F.arrow_udf(select_positions, "array<int>")("own.count")
    )
    return selected.selectExpr(
        "item",
        "explode(array_distinct(transform(places, place -> own[place].seed))) AS seed",
    )


def _build_seed_filter(item_seeds: DataFrame, bits: int) -> np.ndarray:
    """Build a membership bitmap indexed by the highest `bits` bits of each seed."""
    bitmasks = (
        item_seeds.selectExpr(f"shiftrightunsigned(seed, {64 - bits}) AS bit")
        .groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[indices] = values
    return bitmap


def _extract_candidate_excerpts(
    docs: DataFrame, text_col: str, key: Column, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return one row per distinct text that has seeds passing the filter.

    Each row holds those seeds and an excerpt of the words they cover, with `_GAP` between non-adjacent runs.
    """
    shift = np.uint64(65 - (64 * len(seed_filter)).bit_length())

    def extract_batch(texts: pa.Array) -> dict[str, list[np.ndarray | None]]:
        words = hash_normalized_words(texts)
        seeds = compute_rolling_hashes(words.hashes, min_match)
        bits = (seeds >> shift).view(np.int64)
        hits = np.flatnonzero((seed_filter[bits >> 6] >> (bits & 63)) & 1)
        hits = hits[
            hits + min_match
            <= words.bounds[np.searchsorted(words.bounds, hits, "right")]
        ]
        result = {"seeds": [None] * len(texts), "excerpt": [None] * len(texts)}
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(hits, words.bounds).tolist())
        ):
            if start < end:
                positions = distinct(
                    np.add.outer(hits[start:end], np.arange(min_match)).ravel()
                )
                excerpt = np.insert(
                    words.hashes[positions],
                    np.flatnonzero(np.diff(positions) > 1) + 1,
                    _GAP,
                )
                result["seeds"][row] = distinct(seeds[hits[start:end]]).view(np.int64)
                result["excerpt"][row] = excerpt.view(np.int64)
        return result

    texts = docs.select(key.alias("key"), sanitized_text(text_col).alias("text"))
    excerpts = with_computed_columns(
        texts, "seeds array<long>, excerpt array<long>", extract_batch, F.col("text")
    )
    return excerpts.filter("seeds IS NOT NULL").drop("text").dropDuplicates(["key"])


def _hashes(words: pa.ListScalar) -> np.ndarray:
    return words.values.to_numpy().view(np.uint64)
