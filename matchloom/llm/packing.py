"""Best-fit packing of documents into training sequences, avoiding unnecessary truncation (Ding et al., 2024).

Best-fit decreasing assigns each piece, longest first, to the smallest gap (a sequence's remaining capacity) that fits.
That algorithm is sequential, so this module places whole size classes at once, in supersteps over a table of pending
pieces and open gaps:

1. Pieces longer than half the longest pending length, and the gaps that could fit one, are range-partitioned and
   sorted by descending size.
2. A sweep matches each piece to the nearest preceding gap that is still free. As in bracket matching, gaps open and
   pieces close, so a running sum gives each row its rank among the free gaps. Pieces competing for the same gap get
   different ranks, and each piece is assigned to the gap with the same rank.
3. Each gap shrinks by the length of its assigned pieces, and unassigned pieces carry over to the next superstep.

The number of supersteps scales with the logarithm of the capacity, not with the number of documents. Only the piece
and gap counts per size are collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    broadcast_value,
    with_computed_columns,
)
from matchloom.llm.expressions import sanitized_text
from matchloom.llm.vocabularies import Vocabulary
from matchloom.operators.skew import with_running_aggregates
from matchloom.session import stage, staged_result

CAPACITY = 2_048
TOKEN_TYPE = np.dtype("<u4")
"""The dtype of the ids in the binary `tokens` column. Read them with `np.frombuffer(tokens, TOKEN_TYPE)`."""

RANGE_ROWS = 1_000
"""A size is salted across several ranges if its piece and slot count exceeds both this and the per-task average."""

_CHUNK_BYTES = 8 << 20


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns one row per piece: the document id, `piece` (zero-based), `start` (token offset in the document), `length`
    and `tokens`. A null or empty text yields only the end id. Rows are split independently, even with null or duplicate
    ids. Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_vocab = broadcast_value(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        token_lists = broadcast_vocab.value.encode(texts)
        ids = np.insert(
            token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:], end_id
        ).astype(TOKEN_TYPE)
        lengths = token_lists.value_lengths().to_numpy() + 1
        counts = -(-lengths // capacity)
        offsets = (
            np.append(
                concat_ranges(counts_to_offsets(lengths)[:-1], counts, capacity),
                len(ids),
            )
            * TOKEN_TYPE.itemsize
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(), counts.sum(), [None, *map(pa.py_buffer, (offsets, ids))]
        )
        return {
            "pieces": pa.ListArray.from_arrays(
                counts_to_offsets(counts), pieces.cast(pa.binary())
            )
        }

    texts = docs.select(
        F.col(id_col).alias("id"), sanitized_text(text_col).alias("text")
    )
    encoded = with_computed_columns(
        texts, "pieces array<binary>", encode, F.col("text"), slab_bytes=_CHUNK_BYTES
    )
    return encoded.selectExpr("id", "posexplode(pieces) AS (piece, tokens)").select(
        F.col("id").alias(id_col),
        "piece",
        *aliased(
            start=f"piece * {capacity}L",
            length=f"length(tokens) div {TOKEN_TYPE.itemsize}",
        ),
        "tokens",
    )


@staged_result
def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. Both are zero-based and contiguous.

    Ties in length are broken by a row hash, so the result does not depend on the partitioning. Duplicate rows are
    placed separately. A piece whose length is null, below 1 or above `capacity` cannot be placed and gets nulls. Empty
    input returns an empty result. Other columns pass through; existing `sequence_id` and `offset` columns are replaced.
    """
    spark = pieces.sparkSession
    input_row = F.struct(*(pieces[f"`{name}`"] for name in pieces.columns))
    keyed = stage(
        pieces.select(
            *aliased(
                given=input_row,
                id=F.monotonically_increasing_id(),
                size=F.col(length_col).cast("long"),
            )
        )
    )
    state = stage(
        keyed.filter(F.col("size").between(1, capacity)).select(
            "id", "size", *aliased(is_piece="true", tie="xxhash64(string(given))")
        )
    )
    placements = [
        state.selectExpr("id", "id AS sequence_id", "size AS offset").limit(0)
    ]
    n_sequences = 0
    while (counts := _count_sizes(state, capacity))[0].any():
        piece_counts, gap_counts = counts
        if n_new := min_additional_sequences(piece_counts, gap_counts):
            new_ids = spark.range(
                n_sequences, n_sequences + n_new, numPartitions=1 + (n_new >> 20)
            )
            state = state.unionByName(
                new_ids.select(
                    "id", *aliased(size=f"{capacity}L", is_piece="false", tie="id")
                )
            )
            n_sequences += n_new
            gap_counts[capacity] += n_new

        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        updated = _apply_assignments(
            _assign_pieces_to_slots(state, piece_counts, gap_counts, max_length),
            capacity,
        )
        step_result = stage(
            union_all(
                updated,
                state.filter(f"size BETWEEN {min_length} AND {max_length // 2}"),
            )
        )
        placements.append(step_result.filter("placed IS NOT NULL").select("placed.*"))
        state = step_result.filter("size > 0").drop("placed")

    packed = keyed.join(union_all(*placements), "id", "left")
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(packed["given"][name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `tokens` and its pieces' start `offsets` for building an attention mask."""
    by_sequence = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(
        *aliased(pieces="sort_array(collect_list(struct(`offset`, tokens)))")
    ).select(
        "sequence_id",
        *aliased(
            tokens="aggregate(pieces, X'', (joined, piece) -> joined || piece.tokens)",
            offsets="pieces.offset",
        ),
    )


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the piece and gap counts per size.

    Pieces of at least a given length only fit gaps of at least that length, which bounds both tokens and piece counts.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    lower_bounds = [
        np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max() / capacity,
        0,
    ]
    piece_suffix_sums = np.cumsum(piece_counts[::-1])[::-1]
    gap_suffix_sums = np.cumsum(gap_counts[::-1])[::-1]
    for length in np.flatnonzero(piece_counts):
        lower_bounds.append(
            (piece_suffix_sums[length] - gap_suffix_sums[length::length].sum())
            / (capacity // length)
        )
    return int(np.ceil(max(lower_bounds)))


def _count_sizes(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces (row 0) and gaps (row 1) of each size up to `capacity`."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        counts[0 if is_piece else 1, size] = count
    return counts


def _assign_pieces_to_slots(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray, max_length: int
) -> DataFrame:
    """Return each gap slot with its assigned piece (`taken`), if any, along with the unassigned pieces.

    A gap has one slot per multiple of `max_length` that fits in it, and at least one, so it can never overflow.
    """
    n_slots = f"IF(is_piece, 1, greatest(size div {max_length}, 1))"
    eligible = state.filter(f"size > {max_length // 2}").withColumn(
        "slot", F.expr(f"explode(sequence(1, {n_slots}))")
    )
    sizes = np.arange(len(gap_counts))
    row_counts = (piece_counts + gap_counts * np.maximum(sizes // max_length, 1)) * (
        sizes > max_length // 2
    )
    rows_per_task = max(
        row_counts.sum()
        // int(state.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        RANGE_ROWS,
    )
    salt_buckets = "".join(
        f", {size}, {row_counts[size] // rows_per_task + 1}"
        for size in np.flatnonzero(row_counts > rows_per_task)
    )
    range_key = f"((int(is_piece) - 2 * size) << 32) + pmod(tie, nvl(try_element_at(map(0L, 1{salt_buckets}), size), 1))"
    ranked = with_running_aggregates(
        eligible,
        [],
        ["tie", "id", "slot"],
        range_key,
        free=(F.sum, "IF(is_piece, -1L, 1L)"),
    )
    # The free slot count is monotonic within each (size, is_piece) group, so a rank has at most two rows per size.
    rank_window = (
        "OVER (PARTITION BY free + int(is_piece) ORDER BY size DESC, is_piece)"
    )
    return ranked.selectExpr(
        "*",
        f"is_piece AND NOT lag(is_piece, 1, true) {rank_window} AS is_taken",
        f"IF(is_piece, NULL, lead(IF(is_piece, struct(id, size), NULL)) {rank_window}) AS taken",
    ).filter("NOT is_taken")


def _apply_assignments(assignments: DataFrame, capacity: int) -> DataFrame:
    """Compute each assigned piece's position (`placed`). Rows with a nonzero `size` carry over to the next state."""
    running_window = "OVER (PARTITION BY is_piece, id ORDER BY slot DESC)"
    return assignments.selectExpr(
        "*", f"size - coalesce(sum(taken.size) {running_window}, 0) AS room"
    ).selectExpr(
        "id",
        "IF(slot = 1, room, 0) AS size",
        "is_piece",
        "tie",
        f"""IF(taken IS NULL, NULL, struct(taken.id, id AS sequence_id, {capacity} - room - taken.size AS offset))
            AS placed""",
    )
