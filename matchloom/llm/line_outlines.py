"""Line signatures for the set-similarity join: a prefix of the rarest tokens, the set size and a parity bitmap."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, with_columns_once

# A token key packs its frequency level above 56 bits of its hash. Levels are log-scaled, three per doubling.
HASH_BITS = 56
LEVELS_PER_DOUBLING = 3
_HIGHEST_LEVEL = 127
_LANE_BITS = 3
_OTHER_WHITESPACE = "\t\v\f\r"

# Lines with at least this many tokens get a second bitmap word, for the half of the tokens with negative hashes.
LONG_LINE = 56

# Even two bitmap words filter very long lines poorly. Each multiple of this many tokens adds one token to the prefix
# and one to the required prefix overlap.
TOKENS_PER_EXTRA_HIT = 64


def split_lines(text_col: str) -> Column:
    """Split text into lines, normalizing other whitespace to spaces. Most texts have none and skip the replacement."""
    as_bytes = F.col(text_col).cast("binary")
    has_other_whitespace = reduce(
        or_, (F.contains(as_bytes, F.lit(char.encode())) for char in _OTHER_WHITESPACE)
    )
    normalized = F.regexp_replace(text_col, f"[{_OTHER_WHITESPACE}]", " ")
    return F.split(
        F.when(has_other_whitespace, normalized).otherwise(F.col(text_col)), "\n"
    )


def pieces(line_col: str) -> Column:
    """Tokenize a line from `split_lines`, keeping duplicates and empty strings.

    Splitting on a single character is faster than splitting on a regex.
    """
    return F.split(line_col, " ")


def token_sets(lines: DataFrame) -> DataFrame:
    """Deduplicate (`node`, `line`) rows by token set, returning its sorted hash `codes`, first `node` and `copies`."""
    # Inputs to higher-order functions are interpreted, so apply the set operations last, where they get codegen.
    token_hashes = F.transform(pieces("line"), lambda token: F.xxhash64(token))
    distinct_hashes = F.sort_array(
        F.array_except(token_hashes, F.array(F.xxhash64(F.lit(""))))
    )
    # The filter references both aggregates to prevent column pruning, so all consumers in a query reuse one shuffle.
    return (
        lines.select("node", distinct_hashes.alias("codes"))
        .groupBy(*aliased(digest="xxhash64(codes)", checksum="xxhash64(1, codes)"))
        .agg(*aliased(first="min(struct(node, codes))", copies="count(*)"))
        .filter("size(first.codes) > 0 AND copies > 0")
        .select("first.*", "copies")
    )


def _frequency_levels(sets: DataFrame, bucket_mask: int) -> DataFrame:
    """Return a single row with an array of frequency levels, indexed by hash bucket.

    Adjacent buckets are counted as columns of the same group, which keeps the aggregation table small and fast.
    """
    buckets = sets.selectExpr("explode(codes) AS code").selectExpr(
        f"int(code & {bucket_mask}) AS bucket"
    )
    lanes = range(1 << _LANE_BITS)
    counts = (
        buckets.select(
            *aliased(
                id=f"shiftright(bucket, {_LANE_BITS})",
                lane=f"shiftleft(1L, bucket & {lanes[-1]})",
            )
        )
        .groupBy("id")
        .agg(
            F.array(
                *(F.expr(f"sum(shiftright(lane, {lane}) & 1)") for lane in lanes)
            ).alias("counts")
        )
    )
    level_sql = f"least({LEVELS_PER_DOUBLING} * log2(greatest(counts[lane], 1)), {_HIGHEST_LEVEL})"
    levels_sql = f"transform(sequence(0, {lanes[-1]}), lane -> tinyint({level_sql}))"
    groups = sets.sparkSession.range((bucket_mask >> _LANE_BITS) + 1).join(
        counts, "id", "left"
    )
    return groups.selectExpr(
        f"flatten(sort_array(collect_list(struct(id, {levels_sql} AS levels))).levels)"
    )


def build_set_signatures(sets: DataFrame, percent: int, rarity_bits: int) -> DataFrame:
    """Replace the `codes` from `token_sets` with their `size`, two parity words and a `prefix` of the rarest tokens.

    Token frequencies are counted per hash bucket across all sets.
    """
    bucket_mask = (1 << rarity_bits) - 1

    def sort_key(token_hash: Column) -> Column:
        # Spark sorts an array without boxing only if its elements are non-nullable.
        level = F.coalesce(
            F.col("levels")[token_hash.bitwiseAND(bucket_mask)].cast("long"), F.lit(0)
        )
        return F.shiftleft(level, HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(token_hash, 64 - HASH_BITS)
        )

    def parity_sql(hashes_sql: str) -> str:
        return f"aggregate({hashes_sql}, 0L, (word, code) -> word ^ shiftleft(1L, int(code & 63)))"

    n_negative = "int(array_position(sort_array(concat(codes, array(0L))), 0L)) - 1"
    split_sets = with_columns_once(
        sets, n_odd=f"if(size(codes) < {LONG_LINE}, 0, {n_negative})"
    )
    prefix_length = f"int(size(codes) * {100 - percent}L div 100 + 1 + size(codes) div {TOKENS_PER_EXTRA_HIT})"
    columns = aliased(
        size="size(codes)",
        even_parity=parity_sql("slice(codes, n_odd + 1, size(codes))"),
        odd_parity=parity_sql("slice(codes, 1, n_odd)"),
        prefix=F.slice(
            F.sort_array(F.transform("codes", sort_key)), 1, F.expr(prefix_length)
        ),
    )
    # A lambda cannot contain a subquery, but it can reference a column defined by one. Reference that column only once:
    # otherwise the optimizer stops inlining it and copies the array into every row.
    signatures = split_sets.withColumn(
        "levels", _frequency_levels(sets, bucket_mask).scalar()
    ).select("node", "copies", *columns)
    return signatures.selectExpr(
        "node",
        "size",
        "even_parity ^ odd_parity AS parity",
        "odd_parity",
        "prefix",
        "copies",
    )
