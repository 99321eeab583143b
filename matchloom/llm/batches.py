"""Helpers for running NumPy code over a DataFrame in size-bounded chunks."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
PARTITIONS_PER_LOT = 4_096

_ROW_OVERHEAD_BYTES = 64
_VECTOR_BLOCKS = 128


def slabs(
    batches: Iterable[pa.RecordBatch], slab_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `slab_bytes` of text in the last column. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy() + _ROW_OVERHEAD_BYTES
        _, starts, counts = np.unique(
            np.cumsum(sizes) // slab_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def with_computed_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, object]],
    *inputs: Column,
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing any existing columns with the same names.

    `compute` receives a chunk of the inputs as Arrow arrays, text column last, and returns the new columns by name.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slabs(map(pa.RecordBatch.from_struct_array, batches), slab_bytes):
            computed = compute(*chunk.columns)
            yield pa.StructArray.from_arrays(
                [pa.array(computed[f.name], f.type) for f in fields], fields=fields
            )
        release_freed_memory()

    compute_udf = F.arrow_udf(compute_chunks, output_schema)
    # Spark inlines plain columns into downstream filters but not generators, so explode makes the UDF run once per row.
    temp_column = f"computed_{uuid.uuid4().hex}"
    rows = rows.select(
        "*", F.explode(F.array(compute_udf(F.struct(*inputs)))).alias(temp_column)
    )
    return (
        rows.drop(*output_schema.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded value with its class definitions. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def sum_over_partitions(
    rows: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    n_partitions: int = 1,
) -> np.ndarray:
    """Sum the vectors of length `size` that `compute_vector` returns for each partition's chunks.

    Executors sum the vectors block by block, so the driver collects a single total regardless of the partition count.
    For very many partitions, pass an estimate as `n_partitions` to pre-aggregate each block in hash buckets.
    """

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.array_split(compute_vector(slabs(batches)), _VECTOR_BLOCKS)
        release_freed_memory()
        return (
            _block_row(block_id, values.astype(np.float32))
            for block_id, values in enumerate(blocks)
            if values.any()
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
                totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(float)
        return (
            _block_row(block_id, total.astype(np.float32))
            for block_id, total in totals.items()
        )

    schema = "block long, values binary"
    partial_sums = rows.mapInArrow(compute_blocks, schema)
    if n_partitions > PARTITIONS_PER_LOT:
        salt = F.pmod(
            F.xxhash64("values"), F.lit(-(-n_partitions // PARTITIONS_PER_LOT))
        )
        partial_sums = partial_sums.repartition("block", salt).mapInArrow(
            sum_blocks, schema
        )
    total = np.zeros(size, np.float32)
    blocks = np.array_split(total, _VECTOR_BLOCKS)
    for block_id, values in (
        partial_sums.repartition("block").mapInArrow(sum_blocks, schema).collect()
    ):
        blocks[block_id][:] = np.frombuffer(values, np.float32)
    return total


def release_freed_memory() -> None:
    """Release memory from freed Arrow and NumPy arrays to the OS. Their allocators would otherwise keep it indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate integer ranges, where range `i` has `counts[i]` values from `starts[i]`, spaced by `step`."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + np.arange(
        0, step * counts.sum(), step
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each string. `texts` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _block_row(block_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block_id], "values": [values.tobytes()]})
