"""Batch jobs that enqueue missing tasks. Each writes the full updated queue to `queue` and the new tasks to `added`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.functions.identifiers import region_of
from matchloom.functions.periods import HOUR_S, timestamp_of
from matchloom.operators.accounts import get_registered_accounts
from matchloom.operators.backfill import LOWER_MONTH
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.fetching import DELIVERY_KEYS
from matchloom.operators.recovery import (
    get_coverage_windows,
    find_lost_fetches,
    find_coverage_gaps,
)
from matchloom.operators.skew import filter_by_keys, with_row_number, offset_block
from matchloom.session import scratch, stage
from matchloom.sources.outputs import OutputTable

# Number of hash buckets used to assign row numbers to new windows in parallel.
_NUM_BUCKETS = 4_096


def plan_catch_up(
    players: DataFrame,
    tasks: DataFrame,
    attempts: DataFrame,
    output: str,
    now: datetime,
    lower_month: str = LOWER_MONTH,
) -> None:
    """Enqueue listing windows that fill the coverage gaps of registered accounts, through the current month.

    Accounts without a region are written to `unroutable`. Rerunning the job on its output queue adds no tasks.
    """
    spark = tasks.sparkSession
    accounts = get_registered_accounts(
        players, "server", region_of("server").alias("region")
    )
    OutputTable(spark, f"{output}/unroutable").replace(
        accounts.filter("region IS NULL").drop("region")
    )
    gaps = find_coverage_gaps(
        accounts.dropna(subset="region"),
        get_coverage_windows(tasks, attempts),
        now,
        lower_month,
    )
    # Tasks with a malformed user id fail queue validation and never close a gap, so avoid duplicates for the same `now`.
    just_enqueued = tasks.filter(
        F.isnull("taken_at") & (F.col("pushed_at") == timestamp_of(now))
    )
    with scratch(spark):
        new_windows = stage(
            gaps.join(just_enqueued.select(*gaps.columns), gaps.columns, "left_anti")
        )
        new_tasks = with_row_number(
            new_windows,
            [],
            ["puuid", "start_ts"],
            f"pmod(hash(puuid, start_ts), {_NUM_BUCKETS})",
            "place",
        )
        _enqueue_tasks(tasks, new_tasks, output, now)


def recover_lost_tasks(
    tasks: DataFrame,
    attempts: DataFrame,
    envelopes: DataFrame,
    output: str,
    now: datetime,
    grace_s: int = HOUR_S,
) -> None:
    """Re-enqueue fetches that a worker claimed but never attempted, unless the user already has the document.

    Only the envelopes for those fetches are parsed. Rerunning the job on its output queue adds no tasks.
    """
    with scratch(tasks.sparkSession):
        unattempted = stage(find_lost_fetches(tasks, attempts, now, grace_s))
        delivered = parse_usable_halves(
            filter_by_keys(envelopes, unattempted.select(*DELIVERY_KEYS))
        )
        undelivered = stage(
            unattempted.join(
                delivered.select(*DELIVERY_KEYS).distinct(), DELIVERY_KEYS, "left_anti"
            )
        )
        new_tasks = with_row_number(
            undelivered, [], ["source_task_id"], offset_block("source_task_id"), "place"
        )
        _enqueue_tasks(tasks, new_tasks, output, now)


def _enqueue_tasks(
    tasks: DataFrame, new_tasks: DataFrame, output: str, now: datetime
) -> None:
    """Enqueue rows as pending planner tasks. Each id is the queue's maximum id plus the 1-based row number `place`."""
    spark = tasks.sparkSession
    max_task_id = F.coalesce(tasks.agg(F.max("task_id")).scalar(), F.lit(0))
    task_columns = aliased(
        task_id=max_task_id + F.col("place"),
        pushed_at=timestamp_of(now),
        origin="'planner'",
    )
    added_table = OutputTable(spark, f"{output}/added")
    added_table.replace(new_tasks.select("*", *task_columns).drop("place"))
    OutputTable(spark, f"{output}/queue").replace(
        union_all(tasks, added_table.read()).select(*tasks.columns)
    )
