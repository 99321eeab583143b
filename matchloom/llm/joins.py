"""Join helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.operators.skew import fits_broadcast, lookup
from matchloom.session import stage

TILE_ROWS = 1_024


def enrich_with_lookup(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` on `key` and add `columns(match)`, where `match` is the lookup row as a struct, or null.

    The lookup table is broadcast if its measured size is small enough, to avoid shuffling the texts in `rows`.
    """
    tmp_col = f"finding_{uuid.uuid4().hex}"
    right = lookup_df.select(F.struct("*").alias(tmp_col))
    joined = rows.join(
        F.broadcast(right) if fits_broadcast(lookup_df) else right,
        key == F.col(f"{tmp_col}.key"),
        "left",
    )
    return joined.withColumns(dict(columns(F.col(tmp_col)))).drop(tmp_col)


def tiled_join(probes: DataFrame, postings: DataFrame, condition: str) -> DataFrame:
    """Join probes (`a`) to postings (`b`) on `list` and filter by `condition`. Both sides need a `node` column.

    The comparisons within a list are partitioned into tiles of about `TILE_ROWS` rows per side, so a skewed join key
    is spread across many tasks. Pairs that fail the condition are never materialized.
    """
    tagged = probes.selectExpr("list", "true AS probe").unionByName(
        postings.selectExpr("list", "false AS probe")
    )
    grids = tagged.groupBy("list").agg(
        *aliased(
            height=f"ceil(count_if(probe) / {TILE_ROWS})",
            width=f"ceil(count_if(NOT probe) / {TILE_ROWS})",
        )
    )
    grids = stage(grids.filter("height > 1 OR width > 1"))

    def add_grid_size(rows: DataFrame, alias: str) -> DataFrame:
        joined = lookup(
            rows.selectExpr("list", f"struct(* EXCEPT (list)) AS {alias}"),
            grids,
            "list",
        )
        return joined.fillna(1, ["height", "width"]).filter("height > 0 AND width > 0")

    left = add_grid_size(probes, "a").selectExpr(
        "a",
        "list",
        "pmod(xxhash64(a.node), height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    right = add_grid_size(postings, "b").selectExpr(
        "b",
        "list",
        "pmod(xxhash64(b.node), width) AS x",
        "explode(sequence(0, height - 1)) AS y",
    )
    return left.join(right, ["list", "x", "y"]).filter(condition).select("a", "b")
