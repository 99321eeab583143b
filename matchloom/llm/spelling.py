"""Group spelling variants in a corpus by mapping words to a much more frequent form at edit distance 1.

Each word is represented as a vector of letter counts. A deletion decrements one count, and a substitution also
increments another, so words one edit apart are within L1 distance 2. Each word length has a k-d tree, queried by words
of that length and words one letter longer. The upper levels partition the words across tasks, and each task builds the
subtree for its leaf. Letter counts ignore order, so candidate pairs are then verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import ddl, aliased
from matchloom.llm.batches import counts_to_offsets, concat_ranges, broadcast_value
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.kd_tree import MAX_COUNT, KdTree
from matchloom.llm.words import HASH_BASE
from matchloom.operators.skew import lookup
from matchloom.session import stage, staged_result

LETTERS = r"[A-Za-zÀ-ÿ]+"

# Letters a-z each get their own axis. Other letters may collide with them, which can only reduce distances.
_AXES = 32
_LEAF_POINTS = 2
_PROBES_PER_SEARCH = 2_048
_ROUTED_SCHEMA = {
    "length": "int",
    "tile": "long",
    "is_probe": "boolean",
    "word": "string",
    "n": "long",
}
_PAIR_SCHEMA = {"word": "string", "n": "long", "other": "string", "other_n": "long"}


def word_occurrences(
    docs: DataFrame, text_col: str = "text", pattern: str = LETTERS
) -> DataFrame:
    """Return one `word` row per match of the pattern in each full text, with A-Z lowercased.

    Null and empty texts produce no rows. Other columns pass through, except the text column and any existing `word`.
    """
    text = sanitized_text(text_col)
    # lower() is several times faster than translate(), and equivalent unless the text has non-ASCII uppercase letters.
    ascii_upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    needs_translate = text.rlike(r"[^\x00-\xBF\xDF-\xFF]")
    lowered = F.when(
        needs_translate, F.translate(text, ascii_upper, ascii_upper.lower())
    ).otherwise(F.lower(text))
    return docs.withColumn(
        "word", F.explode(F.regexp_extract_all(lowered, F.lit(pattern), 0))
    ).drop(text_col)


@staged_result
def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    `n_near` is the number of neighbours: words that differ by one inserted, deleted or substituted code point. The most
    frequent neighbour, with ties broken by code point order, is the `form` if its count `form_n` is at least `ratio`
    times `n`; otherwise both are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are skipped, and there is no maximum word length. Duplicate rows are all counted. Other columns
    are ignored, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must be above 1, or two words could be each other's form"
        )
    word_counts = occurrences.groupBy(F.col(word_col).alias("word")).agg(
        *aliased(n="count(*)")
    )
    words = stage(
        word_counts.filter(f"length(word) >= {max(min_length, 1)} AND n >= {min_count}")
    )

    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = (
        find_near_words(words)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            *aliased(
                n_near="count(*)",
                best="min(struct(-other_n AS rank, other AS form, other_n AS form_n))",
            )
        )
    )
    word_forms = (
        words.join(neighbours, "word", "left")
        .withColumn("best", F.expr(f"IF(best.form_n >= {ratio} * n, best, NULL)"))
        .selectExpr(
            "word", "best.form", "n", "coalesce(n_near, 0) AS n_near", "best.form_n"
        )
    )
    return _with_roots(stage(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_words(
    words: DataFrame, tile_letters: int = 500_000, sample_letters: int = 1_000_000
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as `word`, `n`, `other` and `other_n`.

    Each task indexes words totalling about `tile_letters` letters and probes with about as many. The upper tree levels
    are fitted on a sample of about `sample_letters` letters. Neither setting affects the result: every word is both
    indexed and used as a probe. `words` is scanned three times and must not contain duplicate words.
    """
    fraction = min(
        1.0, sample_letters / (words.selectExpr("sum(length(word))").first()[0] or 1)
    )
    sample = (
        words.select("word").sample(fraction, seed=0).toArrow()["word"].combine_chunks()
    )
    sampled = {
        length: letter_counts(codes) for length, _, codes in _group_by_length(sample)
    }
    partitioners = {
        length: _TilePartitioner.fit(
            points,
            sampled.get(length + 1, points[:0]),
            max(fraction * tile_letters / length, 1),
        )
        for length, points in sampled.items()
    }
    partitioners_bc = broadcast_value(words.sparkSession, partitioners)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            routed
            for batch in batches
            for routed in _route_to_tiles(batch, partitioners_bc.value)
        )

    routed = words.select("word", "n").mapInArrow(route_batches, ddl(_ROUTED_SCHEMA))
    # The search is expensive relative to the data size, so repartition explicitly to prevent partition coalescing.
    n_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = routed.repartition(n_partitions, "length", "tile").groupBy("length", "tile")
    return tiles.applyInArrow(_search_tile, ddl(_PAIR_SCHEMA))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Return letter-count vectors for equal-length words given as rows of code points."""
    flat_indices = codes % _AXES + _AXES * np.arange(len(codes))[:, None]
    counts = np.bincount(flat_indices.ravel(), minlength=_AXES * len(codes))
    return np.minimum(counts, MAX_COUNT).astype(np.int8).reshape(-1, _AXES)


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check, per row of code points, whether exactly one substitution or deletion turns `longer` into `shorter`."""
    length = shorter.shape[1]
    mismatches = longer[:, :length] != shorter
    if longer.shape[1] == length:
        return np.count_nonzero(mismatches, axis=1) == 1
    return ~(
        np.logical_or.accumulate(mismatches, axis=1) & (longer[:, 1:] != shorter)
    ).any(axis=1)


@dataclass(frozen=True)
class _TilePartitioner:
    """The upper k-d tree levels for one word length. Each leaf has a tile grid sized for its index and probe load.

    A word is indexed in one column of its leaf's grid, and probes one row of the grid of each leaf in its search range.
    """

    tree: KdTree
    widths: np.ndarray
    heights: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, longer_points: np.ndarray, tile_points: float
    ) -> _TilePartitioner:
        tree = KdTree.build(points, tile_points)
        probed_leaves = np.append(
            tree.search(points, 1, 1)[1], tree.search(longer_points, 1, 0)[1]
        )
        loads = (
            np.bincount(leaves, minlength=len(tree))
            for leaves in (tree.leaves_of(points), probed_leaves)
        )
        return cls(
            tree,
            *(
                np.maximum(np.ceil(load / tile_points), 1).astype(np.int64)
                for load in loads
            ),
        )

    def tiles(
        self, codes: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word index, tile) pairs: the tiles a word probes or, if the range is zero, those that index it."""
        word_idx, leaves = self.tree.search(letter_counts(codes), surplus, deficit)
        widths = self.widths[leaves]
        heights = self.heights[leaves]
        base = counts_to_offsets(self.widths * self.heights)[leaves]
        salt = (_hash_rows(codes)[word_idx] >> 33).view(np.int64)
        if surplus:
            return np.repeat(word_idx, widths), concat_ranges(
                base + salt % heights * widths, widths
            )
        rows = concat_ranges(np.zeros_like(heights), heights)
        return np.repeat(word_idx, heights), np.repeat(
            base + salt % widths, heights
        ) + rows * np.repeat(widths, heights)


class _LocalIndex:
    """The lower k-d tree levels, built over the distinct letter-count vectors of equal-length words."""

    def __init__(self, codes: np.ndarray) -> None:
        self._letters = codes
        points, point_ids = np.unique(
            letter_counts(codes).view(f"V{_AXES}").ravel(), return_inverse=True
        )
        self._points = points.view(np.int8).reshape(-1, _AXES)
        self._tree = KdTree.build(self._points, _LEAF_POINTS)
        leaves = self._tree.leaves_of(self._points)
        self._by_leaf, self._leaf_bounds = np.argsort(leaves), counts_to_offsets(
            np.bincount(leaves, minlength=len(self._tree))
        )
        keys = (self._halves(codes) + point_ids.astype(np.uint64)).ravel()
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, indexed word) index pairs at edit distance 1. Probe words may be one letter longer."""
        probes = letter_counts(codes)
        same_length = int(codes.shape[1] == self._letters.shape[1])
        probe_idx, leaves = self._tree.search(probes, 1, same_length)
        sizes = self._leaf_bounds[leaves + 1] - self._leaf_bounds[leaves]
        probe_idx = np.repeat(probe_idx, sizes)
        point_ids = self._by_leaf[concat_ranges(self._leaf_bounds[leaves], sizes)]
        distances = np.einsum(
            "ij->i",
            np.abs(probes.take(probe_idx, 0) - self._points.take(point_ids, 0)),
            dtype=np.int16,
        )
        probe_idx = probe_idx[distances <= 1 + same_length]
        point_ids = point_ids[distances <= 1 + same_length]

        # Many anagrams can share a point. One edit leaves half the word intact, so only compare words sharing a half.
        keys = (self._halves(codes)[:, probe_idx] + point_ids.astype(np.uint64)).ravel()
        starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - starts
        probe_idx = np.repeat(np.tile(probe_idx, 2), sizes)
        match_idx = self._by_key[concat_ranges(starts, sizes)] % len(self._letters)
        is_match = one_edit_apart(codes[probe_idx], self._letters[match_idx])
        return np.divmod(
            np.unique(probe_idx[is_match] * len(self._letters) + match_idx[is_match]),
            len(self._letters),
        )

    def _halves(self, codes: np.ndarray) -> np.ndarray:
        """Hash each word's prefix and suffix, using the lengths of the two halves of an indexed word."""
        length = self._letters.shape[1]
        return np.stack(
            [
                _hash_rows(codes[:, : length // 2]),
                ~_hash_rows(codes[:, length // 2 - length :]),
            ]
        )


def _route_to_tiles(
    batch: pa.RecordBatch, partitioners: dict[int, _TilePartitioner]
) -> Iterator[pa.RecordBatch]:
    """Route each word to its index tiles and probe tiles. Lengths missing from the sample use a single tile."""
    for word_length, indices, codes in _group_by_length(batch["word"]):
        for length, surplus, deficit in (
            (word_length, 0, 0),
            (word_length, 1, 1),
            (word_length - 1, 1, 0),
        ):
            word_idx = np.arange(len(indices))
            tiles = np.zeros(len(indices), np.int64)
            if length in partitioners:
                word_idx, tiles = partitioners[length].tiles(codes, surplus, deficit)
            routing_cols = [
                np.full(len(word_idx), length, np.int32),
                tiles,
                np.full(len(word_idx), surplus > 0),
            ]
            yield pa.record_batch(
                [*routing_cols, *batch.take(indices[word_idx]).columns],
                list(_ROUTED_SCHEMA),
            )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Match a tile's probes to its indexed words at edit distance 1. Equal-length pairs appear in one order only."""
    indexed, probes = (
        tile.filter(pc.field("is_probe") == flag).select(["word", "n"])
        for flag in (False, True)
    )
    probe_rows = [np.zeros(0, np.int64)]
    match_rows = [np.zeros(0, np.int64)]
    for _, _, indexed_codes in _group_by_length(indexed["word"].combine_chunks()):
        index = _LocalIndex(indexed_codes)
        for _, indices, codes in _group_by_length(probes["word"].combine_chunks()):
            for start in range(0, len(indices), _PROBES_PER_SEARCH):
                probe_idx, match_idx = index.near(
                    codes[start : start + _PROBES_PER_SEARCH]
                )
                probe_rows.append(indices[start + probe_idx])
                match_rows.append(match_idx)
    pairs = pa.table(
        [
            *probes.take(np.concatenate(probe_rows)),
            *indexed.take(np.concatenate(match_rows)),
        ],
        list(_PAIR_SCHEMA),
    )
    word, other = pc.field("word"), pc.field("other")
    return pairs.filter((pc.utf8_length(word) > pc.utf8_length(other)) | (word < other))


def _group_by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, word indices, code point matrix) for each distinct word length."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        encoded = "".join(words.take(indices).to_pylist()).encode("utf-32-le")
        yield length, indices, np.frombuffer(encoded, np.uint32).reshape(
            len(indices), length
        )


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.uint64) @ np.cumprod(np.full(codes.shape[1], HASH_BASE))


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    pointers = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not pointers.filter("moved").isEmpty():
        joined = lookup(
            pointers, pointers.selectExpr("word AS root", "root AS further"), "root"
        )
        pointers = stage(
            joined.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return word_forms.join(pointers, "word", "left").withColumn(
        "root", F.expr("coalesce(root, word)")
    )
