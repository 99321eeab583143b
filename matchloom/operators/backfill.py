"""Backfill planning: resolve requests to regions, accounts, month windows, match ids and two fetch tasks per match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import (
    ACCOUNT_QUEUE,
    DATA_TYPES,
    LISTING_QUEUE,
    MATCH_QUEUE,
    RANKED_MATCH_TYPE,
    RANKED_QUEUE_ID,
)
from matchloom.functions.columns import Expression, aliased
from matchloom.functions.identifiers import queue_of, region_of, split_player_tag
from matchloom.functions.periods import (
    DAY_S,
    day_start_epoch,
    month_of,
    month_start,
    parse_month,
    utc_date,
)
from matchloom.operators.accounts import build_account_lookup, get_registered_accounts
from matchloom.operators.documents import count_halves_per_match
from matchloom.operators.skew import filter_by_keys, lookup

# Lower bound for backfills, exclusive by default.
LOWER_MONTH = "202407"

_RANGE_JOIN_BIN_S = 30 * DAY_S


def route_requests(requests: DataFrame) -> DataFrame:
    """Add each request's `region` and account `queue`, and split `riot_id` into player name and tag."""
    parsed_tag = split_player_tag("riot_id")
    return requests.withColumn("region", region_of("server")).withColumns(
        {
            "queue": queue_of("region", ACCOUNT_QUEUE),
            "tag_valid": parsed_tag.isNotNull(),
            "game_name": parsed_tag["game_name"],
            "tag_line": parsed_tag["tag_line"],
        }
    )


def resolve_requests(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Resolve each request's `puuid`, and add its `region` and initial download status.

    A `puuid` supplied in the request is trusted; otherwise the name is looked up in the request's region.
    """
    routed_requests = requests.withColumn("region", region_of("server"))
    has_supplied_puuid = "region IS NOT NULL AND puuid != ''"
    resolved_requests = lookup(
        routed_requests, build_account_lookup(players), ["riot_id", "region"]
    ).selectExpr(
        "* EXCEPT (puuid, listed_puuid)",
        f"IF({has_supplied_puuid}, puuid, listed_puuid) AS puuid",
        f"CASE WHEN {has_supplied_puuid} THEN 'supplied' WHEN listed_puuid IS NOT NULL THEN 'lookup' END AS resolved_by",
    )
    return resolved_requests.selectExpr(
        "*",
        "IF(puuid IS NULL, 'FAILED', 'PROCESSING') AS status",
        "IF(puuid IS NULL, 'NOT_FOUND', NULL) AS failure_reason",
    )


def with_month_range(
    accounts: DataFrame,
    as_of: Expression,
    lower_month: str = LOWER_MONTH,
    include_lower_month: bool = False,
) -> DataFrame:
    """Add `first_month` and `last_month` for a backfill at `as_of`, dropping rows with no `puuid` or an empty range.

    The range runs from the month after `lower_month` through the current month. `lower_month` itself is included only
    if it is the current month or `include_lower_month` is set.
    """
    lower_bound = F.lit(parse_month(lower_month).isoformat()).cast("date")
    current_month = month_start(as_of)
    first_month = (
        lower_bound
        if include_lower_month
        else F.when(current_month == lower_bound, lower_bound).otherwise(
            F.add_months(lower_bound, 1)
        )
    )
    month_ranges = accounts.withColumns(
        {"first_month": first_month, "last_month": current_month}
    )
    return month_ranges.filter("puuid IS NOT NULL AND first_month <= last_month")


def with_time_window(month_ranges: DataFrame) -> DataFrame:
    """Replace `first_month` and `last_month` with the inclusive epoch-second bounds `start_ts` and `end_ts`."""
    bounds = {
        "start_ts": day_start_epoch("first_month"),
        "end_ts": day_start_epoch("add_months(last_month, 1)") - 1,
    }
    return month_ranges.withColumns(bounds).drop("first_month", "last_month")


def month_windows(month_ranges: DataFrame) -> DataFrame:
    """Explode each month range into one time window per `month`. The current month is not truncated."""
    # With a literal date the optimizer evaluates this before the filter, and a descending sequence would fail.
    month_sequence_sql = (
        "sequence(first_month, greatest(first_month, last_month), INTERVAL 1 MONTH)"
    )
    months = month_ranges.withColumn(
        "first_month", F.explode(F.expr(month_sequence_sql))
    )
    return with_time_window(
        months.withColumns(
            {"last_month": F.col("first_month"), "month": month_of("first_month")}
        )
    )


def filter_ranked_listings(listings: DataFrame) -> DataFrame:
    """Filter listings to ranked matches, the only ones that are downloaded."""
    is_ranked = f"queue_id = {RANKED_QUEUE_ID} AND match_type = '{RANKED_MATCH_TYPE}'"
    return listings.filter(is_ranked).select("puuid", "match_id", "game_start")


def list_matches(windows: DataFrame, listings: DataFrame) -> DataFrame:
    """For each distinct window, return the account's ranked matches from `start_ts` to `end_ts`, inclusive.

    Joining on the account alone would compare every window of a high-volume account with all its listings in one task.
    This uses a binned range join instead: each window is expanded to the 30-day bins in which its account played, then
    joined to the listings on account and bin. Only non-empty bins exist, so the cost depends mainly on the number of
    matches in a window rather than its width.
    """
    binned_listings = (
        filter_by_keys(
            filter_ranked_listings(listings),
            windows.select("puuid").distinct(),
            optional=True,
        )
        .filter("game_start IS NOT NULL")
        .distinct()
        .withColumn("stretch", F.expr(f"game_start div {_RANGE_JOIN_BIN_S}"))
    )
    binned_windows = lookup(
        windows, binned_listings.select("puuid", "stretch").distinct(), "puuid", "inner"
    ).filter(
        f"stretch BETWEEN start_ts div {_RANGE_JOIN_BIN_S} AND end_ts div {_RANGE_JOIN_BIN_S}"
    )
    return (
        binned_windows.join(binned_listings, ["puuid", "stretch"])
        .filter("game_start BETWEEN start_ts AND end_ts")
        .groupBy(*windows.columns, "match_id")
        .agg(F.min("game_start").alias("game_start"))
    )


def build_fetch_tasks(matches: DataFrame) -> DataFrame:
    """Explode each row into two fetch tasks, one per `data_type`."""
    return matches.withColumn("data_type", F.explode(F.lit(list(DATA_TYPES))))


def build_listing_tasks(request_ranges: DataFrame) -> DataFrame:
    """Build one listing task for each month in each request's range."""
    return month_windows(request_ranges).select(
        *aliased(request_offset="log_offset", queue=queue_of("region", LISTING_QUEUE)),
        "user_id",
        "puuid",
        "month",
        "start_ts",
        "end_ts",
        "region",
    )


def list_request_matches(request_ranges: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the ranked matches in each request's month range."""
    windows = with_time_window(request_ranges).select(
        "log_offset", "user_id", "puuid", "region", "start_ts", "end_ts"
    )
    return list_matches(windows, listings)


def build_request_fetch_tasks(matches: DataFrame) -> DataFrame:
    """Build fetch tasks from the output of `list_request_matches`."""
    return build_fetch_tasks(matches).select(
        *aliased(request_offset="log_offset"),
        "match_id",
        "data_type",
        "user_id",
        "puuid",
        *aliased(queue=queue_of("region", MATCH_QUEUE)),
        "region",
    )


def list_planned_matches(request_ranges: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct requested matches per user and account.

    The month ranges of an account's requests are always contiguous, so they are merged into one window.
    """
    range_bounds = aliased(first_month="min(first_month)", last_month="max(last_month)")
    merged_ranges = request_ranges.groupBy("user_id", "puuid").agg(*range_bounds)
    return list_matches(with_time_window(merged_ranges), listings).select(
        "user_id", "puuid", "match_id"
    )


def new_fetch_tasks(
    listings: DataFrame, players: DataFrame, match_status: DataFrame
) -> DataFrame:
    """Build fetch tasks for registered accounts' ranked matches that are not yet in the catalog."""
    ranked_listings = filter_ranked_listings(listings).select("puuid", "match_id")
    new_matches = lookup(
        lookup(ranked_listings, get_registered_accounts(players), "puuid", "inner"),
        match_status,
        "match_id",
        "left_anti",
    )
    return build_fetch_tasks(new_matches.distinct()).select(
        "puuid", "match_id", "data_type", "user_id"
    )


def backfill_coverage(
    listings: DataFrame, players: DataFrame, halves: DataFrame
) -> DataFrame:
    """Count ranked matches per user and month, and how many have both, one or neither of their documents."""
    expected_matches = (
        lookup(
            filter_ranked_listings(listings),
            get_registered_accounts(players),
            "puuid",
            "inner",
        )
        .filter("game_start IS NOT NULL")
        .select("user_id", month_of(utc_date("game_start")).alias("month"), "match_id")
        .distinct()
    )
    return (
        lookup(expected_matches, count_halves_per_match(halves), "match_id")
        .groupBy("user_id", "month")
        .agg(
            *aliased(
                listed="count(*)",
                paired="count_if(halves = 2)",
                half_done="count_if(halves = 1)",
                untouched="count_if(halves IS NULL)",
                coverage="count_if(halves = 2) / count(*)",
            )
        )
    )
