"""Task validation, depth metrics and request URLs for the regional work queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.domain import (
    ACCOUNT_QUEUE,
    DATA_TYPES,
    LISTING_QUEUE,
    MATCH_QUEUE,
    QUEUE_REGIONS,
    QUEUES,
    RANKED_MATCH_TYPE,
    RANKED_QUEUE_ID,
    RESULT,
    SERVERS_BY_REGION,
)
from matchloom.functions.columns import first_failed_rule, aliased, sql_list, union_all
from matchloom.functions.encodings import percent_encode
from matchloom.functions.identifiers import (
    is_match_id,
    is_uuid,
    queue_of,
    split_player_tag,
)
from matchloom.functions.periods import HOUR_S, MICROS, epoch_units
from matchloom.operators.fetching import (
    DELIVERY_KEYS,
    filter_match_tasks,
    schedule_retries,
)
from matchloom.operators.skew import lookup, with_row_number
from matchloom.session import materialize

# Game API routes. The default host is a placeholder that never resolves.
DEFAULT_HOST = "game.invalid"
_ACCOUNT_ROUTE = "riot/account/v1/accounts/by-riot-id/"
_LISTING_ROUTE = "lol/match/v5/matches/by-puuid/"
_MATCH_ROUTE = "lol/match/v5/matches/"
_FIRST_PAGE = f"&queue={RANKED_QUEUE_ID}&type={RANKED_MATCH_TYPE}&start=0&count=100"

_HAS_REGION = f"region IN {sql_list(QUEUE_REGIONS)}"
_HAS_QUEUE = f"queue_name IN {sql_list(QUEUES)}"


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Add each task's first failed validation rule as `reason`, or null if valid. Reversed windows are allowed."""
    reason = first_failed_rule(
        bad_region=_HAS_REGION,
        bad_queue=_HAS_QUEUE,
        bad_user=is_uuid("user_id"),
        no_account=f"queue_name = '{ACCOUNT_QUEUE}' OR puuid != ''",
        bad_window=f"queue_name != '{LISTING_QUEUE}' OR (start_ts >= 0 AND end_ts >= 0)",
        bad_match_id=(F.col("queue_name") != MATCH_QUEUE) | is_match_id("match_id"),
    )
    return tasks.withColumn("reason", reason)


def validate_manual_windows(tasks: DataFrame) -> DataFrame:
    """Select and validate the manually created listing tasks."""
    return validate_tasks(
        tasks.filter(f"origin = 'manual' AND queue_name = '{LISTING_QUEUE}'")
    )


def union_listing_tasks(
    planned_windows: DataFrame, manual_windows: DataFrame
) -> DataFrame:
    """Union planned request windows with accepted manual ones, without deduplicating."""
    window_cols = ["start_ts", "end_ts", "queue", "user_id", "puuid"]
    manual_tasks = manual_windows.withColumn("queue", queue_of("region", LISTING_QUEUE))
    return planned_windows.selectExpr(
        "'planner' AS origin", "request_offset AS source_id", *window_cols
    ).unionByName(
        manual_tasks.selectExpr("origin", "task_id AS source_id", *window_cols)
    )


def queue_depth(tasks: DataFrame) -> DataFrame:
    """Count the pending tasks in every regional queue, including empty queues."""
    queue_names = [f"{region}-{queue}" for region in QUEUE_REGIONS for queue in QUEUES]
    zero_counts = tasks.sparkSession.sql(
        f"SELECT explode(array{sql_list(queue_names)}) AS queue, 0 AS pending"
    )
    pending = tasks.filter(
        f"taken_at IS NULL AND {_HAS_REGION} AND {_HAS_QUEUE}"
    ).selectExpr("concat(region, '-', queue_name) AS queue", "1 AS pending")
    return (
        pending.unionByName(zero_counts)
        .groupBy("queue")
        .agg(F.sum("pending").alias("pending"))
    )


def queue_backlog(tasks: DataFrame) -> DataFrame:
    """Compute enqueue and dequeue counts, mean wait of dequeued tasks, and backlog per queue and day with traffic.

    The running total is computed over daily counts, so its window holds one row per queue per day.
    """
    wait_expr = "bigint(taken_at - pushed_at)"
    events_expr = f"stack(2, date(pushed_at), 1, bigint(NULL), date(taken_at), 0, {wait_expr}) AS (day, is_push, wait_s)"
    return (
        tasks.filter(f"{_HAS_REGION} AND {_HAS_QUEUE}")
        .selectExpr("concat(region, '-', queue_name) AS queue", events_expr)
        .filter("day IS NOT NULL")
        .groupBy("queue", "day")
        .agg(
            *aliased(
                pushed="sum(is_push)", taken="count(wait_s)", mean_wait_s="avg(wait_s)"
            )
        )
        .selectExpr(
            "queue",
            "string(day) AS day",
            "pushed",
            "taken",
            "mean_wait_s",
            "sum(pushed - taken) OVER (PARTITION BY queue ORDER BY day) AS backlog",
        )
    )


def find_redundant_tasks(tasks: DataFrame, documents: DataFrame) -> DataFrame:
    """Find pending match tasks that would waste request quota on a document that is already downloaded or queued.

    The `reason` is `downloaded` if a usable copy exists, with the first one's `log_offset`. Otherwise it is `queued`,
    with the `kept_task_id` of the earliest pending task for the same document. Deduplication is per user, since a
    download waits for documents fetched for that user. Invalid tasks are excluded from both comparison and output.
    """
    dedup_keys = DELIVERY_KEYS
    pending = validate_tasks(
        filter_match_tasks(tasks).filter(
            f"taken_at IS NULL AND data_type IN {sql_list(DATA_TYPES)}"
        )
    )
    pending = pending.filter("reason IS NULL").select("task_id", *dedup_keys)
    first_occurrences = (
        union_all(pending, documents.select(*dedup_keys, "log_offset"))
        .groupBy(*dedup_keys)
        .agg(*aliased(first_task="min(task_id)", log_offset="min(log_offset)"))
        .filter("first_task IS NOT NULL")
    )
    return (
        lookup(pending, first_occurrences, dedup_keys, "inner")
        .filter("log_offset IS NOT NULL OR task_id != first_task")
        .selectExpr(
            *pending.columns,
            "IF(log_offset IS NULL, 'queued', 'downloaded') AS reason",
            "log_offset",
            "IF(log_offset IS NULL, first_task, NULL) AS kept_task_id",
        )
    )


def build_request_urls(tasks: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Build the request `url` for every pending task, or null if a required field is missing.

    An unknown `region` is replaced with `unroutable`.
    """
    return tasks.filter("taken_at IS NULL").select(
        "task_id",
        *aliased(
            url=_task_url(host), region=f"IF({_HAS_REGION}, region, 'unroutable')"
        ),
    )


def build_fetch_worklist(
    tasks: DataFrame, attempts: DataFrame, host: str = DEFAULT_HOST
) -> DataFrame:
    """List the remaining tasks of each region that has servers, with their `url` and 1-based position (`place`).

    Tasks of `kind` `retry` come first, ordered by `due_at` and task id. The `new` tasks follow, ordered by queue
    (accounts, listings, then matches) and LIFO within each queue.
    """
    routable_tasks = tasks.filter(
        f"region IN {sql_list(SERVERS_BY_REGION)} AND {_HAS_QUEUE}"
    )
    is_new = F.col("taken_at").isNull()
    worklist = routable_tasks.join(
        schedule_retries(attempts).select("task_id", "due_at"), "task_id", "left"
    )
    worklist = worklist.filter(is_new | F.col("due_at").isNotNull()).select(
        "task_id",
        "region",
        "queue_name",
        *aliased(
            kind=F.when(is_new, "new").otherwise("retry"),
            due_at=F.when(~is_new, F.col("due_at")),
            url=_task_url(host),
            priority=F.when(
                is_new, F.array_position(F.lit(list(QUEUES)), F.col("queue_name"))
            ).otherwise(0),
            moment=F.when(is_new, -epoch_units("pushed_at", MICROS)).otherwise(
                F.col("due_at")
            ),
            tie=F.when(is_new, F.bitwise_not("task_id")).otherwise(F.col("task_id")),
        ),
    )
    sort_cols = ["priority", "moment", "tie"]
    hour_block = (
        f"struct(priority, moment div IF(priority = 0, {HOUR_S}, {HOUR_S * MICROS}))"
    )
    return with_row_number(
        materialize(worklist), ["region"], sort_cols, hour_block, "place"
    ).drop(*sort_cols)


def _task_url(host: str) -> Column:
    def encode_required(col_name: str) -> Column:
        return percent_encode(f"nullif({col_name}, '')")

    tag = split_player_tag("riot_id")
    account_path = F.concat(
        F.lit(_ACCOUNT_ROUTE),
        percent_encode(tag["game_name"]),
        F.lit("/"),
        percent_encode(tag["tag_line"]),
    )
    time_range_suffix = F.expr(
        "concat('/ids?startTime=', start_ts, '&endTime=', end_ts)"
    )
    listing_path = F.concat(
        F.lit(_LISTING_ROUTE),
        encode_required("puuid"),
        time_range_suffix,
        F.lit(_FIRST_PAGE),
    )
    data_type_suffix = F.expr(
        f"CASE WHEN data_type = '{RESULT}' THEN '' WHEN data_type != '' THEN '/timeline' END"
    )
    match_path = F.concat(
        F.lit(_MATCH_ROUTE), encode_required("match_id"), data_type_suffix
    )

    queue = F.col("queue_name")
    path = (
        F.when(queue == ACCOUNT_QUEUE, account_path)
        .when(queue == LISTING_QUEUE, listing_path)
        .when(queue == MATCH_QUEUE, match_path)
    )
    return F.when(
        F.expr(_HAS_REGION),
        F.concat(F.lit("https://"), "region", F.lit(f".{host}/"), path),
    )
