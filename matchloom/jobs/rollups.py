"""User profile rollups computed from stored player rows, without reading match documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.periods import month_of
from matchloom.operators.feeds import build_player_records
from matchloom.operators.profiles import SPIDER_KEYS, explode_season_days, with_seasons
from matchloom.session import cached
from matchloom.sources.keyed import KeyedTable


def roll_up_stored(
    rows: DataFrame,
    players: DataFrame,
    seasons: DataFrame,
    output: str,
    periods: Sequence[str] = (),
) -> None:
    """Build users' Global and SpiderGraph `records` from the rows written by `store_player_stats`.

    `seasons` is a calendar table with `season`, `first_day` and `last_day` columns. If `periods` is given, only those
    months and seasons are rebuilt, from the months they overlap. Records for other periods are left unchanged.
    """
    table = KeyedTable(
        rows.sparkSession,
        f"{output}/records",
        ["kind", *SPIDER_KEYS],
        bucket_by=["period"],
    )
    period_filter = F.col("period").isin(*periods) if periods else F.lit(True)
    rebuilt = build_player_records(
        with_seasons(filter_by_periods(rows, seasons, periods), seasons), players
    ).filter(period_filter)
    with cached(rebuilt):
        table.sync(
            rebuilt.unionByName(table.read().filter(~period_filter))
            if table.batches()
            else rebuilt
        )


def filter_by_periods(
    rows: DataFrame, seasons: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Filter to the months overlapping `periods` to enable partition pruning. Return all rows if `periods` is empty."""
    if not periods:
        return rows
    season_months = (
        explode_season_days(seasons.filter(F.col("season").isin(*periods)))
        .select(month_of("day"))
        .distinct()
    )
    return rows.filter(
        F.col("month").isin(*periods, *(month for (month,) in season_months.collect()))
    )
