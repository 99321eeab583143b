"""Joins and running aggregates that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.columns import Expression, as_column

Aggregate = tuple[Callable[[str], Column], Expression]
"""An aggregate function (`F.sum`, `F.min` or `F.max`) and its input expression."""

BROADCAST_BYTES = 64 << 20

# Skew threshold: a key with at most this many rows is never worth splitting.
CROWD_ROWS = 20_000

BUCKET_COUNT = "buckets"
"""Column metadata key that holds the bucket count when the table is bucketed by that column."""

OFFSET_BLOCK = "coalesce(floor(2 * sign({0}) * sqrt(abs(double({0})))), 0)"

_KEY_BUCKETS = 1 << 16
_ROW_OVERHEAD_BYTES = 32
_SMALLEST_SPLIT_BYTES = 4 << 20
_BLOCK = "_block"
_IS_ROW = "_is_row"
_KEY_HASH = "_key_hash"


def repartition_small_input(
    rows: DataFrame, unique_key: str, backlog: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that is too small to give every core a split, ahead of expensive per-row work.

    A large input already has enough splits and is returned unchanged, as is a stream unless its full `backlog` is given.
    """
    full_input = rows if backlog is None else backlog
    if full_input.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, unique_key)
        if estimate_size_bytes(full_input) < cores * _SMALLEST_SPLIT_BYTES
        else rows
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle, and a table
    just aggregated by the same keys does not. Adding the keys' hash as an extra join key forces that shuffle on both
    sides. A table bucketed by the join key is first filtered to the keys present in `rows`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _bucket_count(table, keys):
        table = filter_by_keys(table, rows.select(*keys).distinct())
    key_hash = F.hash(*keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        table.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a full scan to measure its size."""
    size_bytes = rows.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, optional: bool = False
) -> DataFrame:
    """Semi-join `rows` to `keys`, broadcasting a small key set to avoid shuffling a large table.

    An `optional` filter is only an optimization, applied when a broadcast makes it nearly free. A table bucketed by
    the key is never shuffled, however many keys there are: the keys are repartitioned to match its buckets.
    """
    if num_buckets := _bucket_count(rows, keys.columns):
        return rows.join(
            keys.repartition(num_buckets, *keys.columns), keys.columns, "left_semi"
        ).select(*rows.columns)
    if estimate_size_bytes(rows) > BROADCAST_BYTES and fits_broadcast(keys):
        keys = F.broadcast(keys)
    elif optional:
        return rows
    return lookup(rows, keys, keys.columns, "left_semi").select(*rows.columns)


def _bucket_count(table: DataFrame, keys: Sequence[str]) -> int | None:
    return table.schema[keys[0]].metadata.get(BUCKET_COUNT) if len(keys) == 1 else None


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def offset_block(offset: str) -> Column:
    """Assign a log's unique offsets to consecutive blocks, without scanning the data.

    A block is about as wide as the square root of its offsets. Up to offset n, a key therefore has at most sqrt(n)
    rows in a block and at most 2 * sqrt(n) blocks: one to two million of each in a log of a trillion records.
    """
    return F.expr(OFFSET_BLOCK.format(offset))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Expression,
    *,
    inclusive: bool = True,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and sorted by `order`, spreading skewed keys across tasks.

    Only keys with more than one task's share of the rows are split by `block`, which must be non-decreasing in `order`.
    Each block is aggregated map-side to one row of totals. A window over those few rows computes the aggregate of all
    preceding blocks, which is then prepended to the block's own window as a seed row. With or without skew, the rows
    are shuffled once. If `inclusive` is false, the window frame excludes the current row.

    `rows` is read more than once, so materialize it first if it is expensive to compute.
    """
    agg_inputs = rows.withColumns(
        {name: as_column(value) for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    is_skewed = _crowded(rows, keys)
    if is_skewed is None:
        running_window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        return agg_inputs.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )

    block_inputs = agg_inputs.withColumns(
        {_BLOCK: F.when(is_skewed, as_column(block)), _IS_ROW: F.lit(True)}
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        block_inputs.filter(is_skewed)
        .groupBy(*keys, _BLOCK)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
    )

    running_window = (
        Window.partitionBy(*keys, _BLOCK).orderBy(_IS_ROW, *order).rowsBetween(*frame)
    )
    return (
        block_inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(_IS_ROW)
        .drop(_BLOCK, _IS_ROW)
    )


def _crowded(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching potentially skewed keys, or None if there are none. Counts are per hash bucket."""
    if not keys:
        return F.lit(True)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    counts = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets_expr = f"collect_list(struct(*)) FILTER (WHERE count > {CROWD_ROWS})"
    total_rows, large_buckets = counts.selectExpr(
        "sum(count)", large_buckets_expr
    ).first()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_buckets = [
        bucket_id
        for bucket_id, count in large_buckets
        if count * num_partitions >= total_rows
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Expression,
    name: str,
) -> DataFrame:
    """Add a 1-based row number per key, using `with_running_aggregates` to handle skew."""
    return with_running_aggregates(rows, keys, order, block, **{name: (F.sum, "1L")})


def with_rolling_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    length: int,
    block_rows: int = 4_096,
    **sums: Expression,
) -> DataFrame:
    """Add rolling sums over each row and the `length - 1` before it. `position` must be a gapless row number per key.

    Rows are partitioned into blocks by position, and each block's trailing rows are replicated into the next block.
    """
    if length > block_rows:
        raise ValueError("a block must be at least as long as the sums")
    source_block = f"{position} div {block_rows}"
    last_block = f"({position} + {length - 1}) div {block_rows}"
    rolling_window = (
        Window.partitionBy(*keys, _BLOCK).orderBy(position).rowsBetween(1 - length, 0)
    )
    return (
        rows.withColumn(
            _BLOCK, F.expr(f"explode(sequence({source_block}, {last_block}))")
        )
        .withColumns(
            {
                name: F.sum(as_column(value)).over(rolling_window)
                for name, value in sums.items()
            }
        )
        .filter(f"{_BLOCK} = {source_block}")
        .drop(_BLOCK)
    )
