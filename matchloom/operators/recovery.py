"""Finding the work that the queues are missing: time that no listing covers, and fetches that a worker lost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import DATA_TYPES, LISTING_QUEUE, MATCH_QUEUE, SERVERS_BY_REGION
from matchloom.functions.columns import aliased
from matchloom.functions.periods import HOUR_S, epoch_units, timestamp_of, utc_date
from matchloom.operators.backfill import (
    LOWER_MONTH,
    with_month_range,
    with_time_window,
    month_windows,
)
from matchloom.operators.fetching import DELIVERY_KEYS, filter_match_tasks
from matchloom.operators.queues import validate_tasks
from matchloom.operators.skew import lookup


def get_coverage_windows(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """The time that each sound listing task accounts for, as `puuid`, `region`, `start_ts` and `end_ts`.

    A pending task will list its whole window. A taken one has, if its last attempt succeeded, but only up to the moment
    of that attempt, since later matches had not been played yet.
    """
    listed_at = F.when(F.col("http_status").between(200, 299), epoch_units("sent_at"))
    last = attempts.groupBy("task_id").agg(
        F.max_by(listed_at, "attempt_no").alias("listed_at")
    )
    return (
        validate_tasks(tasks.filter(F.col("queue_name") == LISTING_QUEUE))
        .join(last, "task_id", "left")
        .filter("reason IS NULL AND (taken_at IS NULL OR listed_at IS NOT NULL)")
        .selectExpr(
            "puuid",
            "region",
            "start_ts",
            "IF(taken_at IS NULL, end_ts, least(end_ts, listed_at)) AS end_ts",
        )
    )


def find_coverage_gaps(
    accounts: DataFrame,
    windows: DataFrame,
    now: datetime,
    lower_month: str = LOWER_MONTH,
) -> DataFrame:
    """The longest stretches within each due month that none of an account's windows covers, as listing tasks.

    `accounts` has `puuid`, `user_id` and `region`. A gap opens where a window starts beyond the reach of all earlier
    ones, and a mark just after each month closes the last. Windows are cut at the months' ends and merged by their
    first second, so one task sorts at most a month's seconds for an account, however many windows it has.
    """
    account = ["puuid", "user_id", "region"]
    due = with_month_range(accounts, timestamp_of(now), lower_month)
    needed = with_time_window(due).selectExpr(
        *account, "start_ts AS due_from", "end_ts AS due_to"
    )
    clipped = (
        lookup(windows, needed, ["puuid", "region"], "inner")
        .selectExpr(
            *account,
            "greatest(start_ts, due_from) AS first",
            "least(end_ts, due_to) AS last",
        )
        .filter("first <= last")
        .withColumns(
            {
                f"{end}_month": F.trunc(utc_date(end), "month")
                for end in ("first", "last")
            }
        )
    )
    parts = month_windows(clipped).selectExpr(
        *account, "month", "greatest(first, start_ts)", "least(last, end_ts)"
    )
    marks = month_windows(due).selectExpr(
        *account,
        "month",
        "stack(2, start_ts - 1, start_ts - 1, end_ts + 1, end_ts + 1) AS (first, last)",
    )
    earlier = "OVER (PARTITION BY puuid, month ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        marks.union(parts)
        .groupBy(*account, "month", "first")
        .agg(*aliased(last="max(last)"))
        .selectExpr(
            *account, f"max(last) {earlier} + 1 AS start_ts", "first - 1 AS end_ts"
        )
        .filter("start_ts <= end_ts")
        .withColumn("queue_name", F.lit(LISTING_QUEUE))
    )


def find_lost_fetches(
    tasks: DataFrame, attempts: DataFrame, now: datetime, grace_s: int = HOUR_S
) -> DataFrame:
    """The fetches whose tasks were all taken at least `grace_s` ago, without one attempt being logged for any.

    A fetch is a user, match and data type among the sound match tasks of the regions that have workers. It comes with
    its highest `source_task_id`, and that task's `region` and `puuid`.
    """
    served = F.col("data_type").isin(*DATA_TYPES) & F.col("region").isin(
        *SERVERS_BY_REGION
    )
    tried = attempts.select("task_id", F.lit(True).alias("tried")).distinct()
    is_overdue = F.col("taken_at") <= timestamp_of(now) - F.make_dt_interval(
        secs=F.lit(grace_s)
    )
    return (
        validate_tasks(filter_match_tasks(tasks).filter(served))
        .filter("reason IS NULL")
        .join(tried, "task_id", "left")
        .withColumn(
            "is_silent", F.coalesce(is_overdue, F.lit(False)) & F.isnull("tried")
        )
        .groupBy(*DELIVERY_KEYS)
        .agg(
            *aliased(
                is_silent="every(is_silent)",
                source="max(struct(task_id AS source_task_id, region, puuid))",
            )
        )
        .filter("is_silent")
        .select(*DELIVERY_KEYS, "source.*", F.lit(MATCH_QUEUE).alias("queue_name"))
    )
