"""Streaming jobs for planning and tracking match downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.periods import DAY_S, HOUR_S, epoch_units, parse_month
from matchloom.operators import backfill
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.fetching import (
    DELIVERY_KEYS,
    filter_match_tasks,
    count_task_deliveries,
)
from matchloom.operators.messages import (
    REQUEST_COLUMNS,
    STATUS_COLUMNS,
    decode_messages,
)
from matchloom.operators.skew import filter_by_keys, lookup
from matchloom.operators.status import block_active_downloads
from matchloom.session import cached, run_concurrently
from matchloom.sources.keyed import KeyedTable
from matchloom.sources.outputs import OutputTable
from matchloom.streaming.runner import StreamRun

# Task IDs increase monotonically, so each batch updates only a few ID ranges.
_TASK_RANGE = "task_id >> 24"


def decode_topic(messages: DataFrame, run: StreamRun) -> None:
    """Decode framed messages into `requests` and `statuses`. Invalid ones go to `quarantine` with their raw bytes."""
    lineage_cols = ["record_id", "source_name", "schema_id"]

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        spark = batch_df.sparkSession
        with cached(decode_messages(batch_df)) as decoded:
            requests = decoded.filter("outcome = 'ok' AND kind = 'request'").select(
                *lineage_cols, *REQUEST_COLUMNS
            )
            statuses = decoded.filter("outcome = 'ok' AND kind = 'status'").select(
                *lineage_cols, *STATUS_COLUMNS
            )
            rejected = decoded.filter("outcome != 'ok'").selectExpr(
                *lineage_cols, "outcome AS reason", "record_key", "record_bytes"
            )
            run_concurrently(
                spark,
                lambda: OutputTable(spark, f"{run.output}/requests").append(
                    requests, batch
                ),
                lambda: OutputTable(spark, f"{run.output}/statuses").append(
                    statuses, batch
                ),
                lambda: OutputTable(spark, f"{run.output}/quarantine").append(
                    rejected, batch
                ),
            )

    run.process(messages, "decode", process_batch)


def plan_backfill(
    requests: DataFrame,
    players: DataFrame,
    listings: DataFrame,
    run: StreamRun,
    lower_month: str = backfill.LOWER_MONTH,
    include_lower_month: bool = False,
    status_log: DataFrame | None = None,
    match_status: DataFrame | None = None,
) -> None:
    """Turn requests into `statuses` keyed by user, plus monthly `windows` and fetch `tasks` partitioned by region.

    If `status_log` is given, requests made while the user had an active download are written only to `blocked`. If
    `match_status` is given, matches already in the catalog get no tasks and are written to `known`. All static tables
    are read as of job startup.
    """
    # Fail fast on an invalid month instead of waiting for the first batch.
    parse_month(lower_month)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if status_log is not None:
            blocked_table = OutputTable(batch_df.sparkSession, f"{run.output}/blocked")
            user_statuses = filter_by_keys(
                status_log, batch_df.select("user_id").distinct(), optional=True
            )
            blocked = block_active_downloads(batch_df, user_statuses).filter("blocked")
            blocked = blocked.selectExpr(
                "log_offset", "status_offset", "'download_in_progress' AS reason"
            )
            blocked_table.append(batch_df.join(blocked, "log_offset"), batch)
            batch_df = batch_df.join(
                blocked_table.read_batch(batch), "log_offset", "left_anti"
            )

        matching_players = filter_by_keys(
            players, batch_df.select("riot_id").distinct(), optional=True
        )
        resolved = backfill.resolve_requests(batch_df, matching_players)
        write_plan(
            resolved,
            listings,
            match_status,
            run.output,
            batch,
            lower_month,
            include_lower_month,
        )

    run.process(requests, "backfill", process_batch)


def write_plan(
    resolved: DataFrame,
    listings: DataFrame,
    match_status: DataFrame | None,
    output: str,
    batch: int,
    lower_month: str,
    include_lower_month: bool,
) -> None:
    """Write one batch of `plan_backfill`'s statuses, windows and tasks for requests with resolved accounts."""
    spark = resolved.sparkSession

    def get_regional_table(name: str) -> OutputTable:
        return OutputTable(spark, f"{output}/{name}", partition_by=["region"])

    status_table = OutputTable(spark, f"{output}/statuses")
    statuses = resolved.selectExpr(
        "binary(user_id) AS key",
        "log_offset AS request_offset",
        "* EXCEPT (log_offset)",
    )
    status_table.append(statuses, batch)
    # Plan from the committed statuses so that a replayed batch stays consistent with them, even if `players` changed.
    committed = status_table.read_batch(batch).withColumnRenamed(
        "request_offset", "log_offset"
    )
    request_ranges = backfill.with_month_range(
        committed, "requested_at", lower_month, include_lower_month
    )

    def write_tasks() -> None:
        matches = backfill.list_request_matches(request_ranges, listings)
        if match_status is None:
            get_regional_table("tasks").append(
                backfill.build_request_fetch_tasks(matches), batch
            )
            return
        with cached(
            lookup(
                matches,
                match_status.selectExpr("match_id", "true AS known"),
                "match_id",
            )
        ) as flagged:
            get_regional_table("tasks").append(
                backfill.build_request_fetch_tasks(flagged.filter("known IS NULL")),
                batch,
            )
            known_matches = flagged.filter("known").selectExpr(
                "log_offset AS request_offset", "match_id"
            )
            OutputTable(spark, f"{output}/known").append(known_matches, batch)

    run_concurrently(
        spark,
        lambda: get_regional_table("windows").append(
            backfill.build_listing_tasks(request_ranges), batch
        ),
        write_tasks,
    )


def plan_gated_backfill(
    requests: DataFrame,
    players: DataFrame,
    listings: DataFrame,
    status_log: DataFrame,
    match_status: DataFrame,
    run: StreamRun,
    lower_month: str = backfill.LOWER_MONTH,
    include_lower_month: bool = False,
) -> None:
    """Run `plan_backfill`, blocking requests made during the user's active download and skipping known matches."""
    plan_backfill(
        requests,
        players,
        listings,
        run,
        lower_month,
        include_lower_month,
        status_log,
        match_status,
    )


def track_deliveries(
    tasks: DataFrame, envelopes: DataFrame, run: StreamRun, within_s: int = HOUR_S
) -> None:
    """Join the task and envelope streams, and upsert each match task's on-time delivery results into `deliveries`.

    Either side may arrive first or arbitrarily late. IDs and timestamps from both are stored in `history`, partitioned
    by day. Each batch recomputes the tasks that it could affect, reading only the day partitions near its events.
    """
    task_events = filter_match_tasks(tasks).select(
        *DELIVERY_KEYS, epoch_units("pushed_at").alias("second"), "task_id"
    )
    delivery_events = parse_usable_halves(envelopes).selectExpr(
        *DELIVERY_KEYS, "bigint(obtained_at) AS second"
    )

    def process_batch(events: DataFrame, batch: int) -> None:
        spark = events.sparkSession
        history = OutputTable(spark, f"{run.output}/history", partition_by=["day"])
        day = F.floor(F.col("second") / DAY_S)
        with cached(events):
            history.append(
                events.withColumn("day", day).hint("rebalance", "day"), batch
            )
            batch_days = [
                batch_day for (batch_day,) in events.select(day).distinct().collect()
            ]
            day_offsets = range(-(-within_s // DAY_S) + 1)
            task_days = {
                batch_day - offset for batch_day in batch_days for offset in day_offsets
            }
            pruned_history = history.read().filter(
                F.col("day").isin(
                    {start + offset for start in task_days for offset in day_offsets}
                )
            )
            candidates = filter_by_keys(
                pruned_history.drop("day"), events.select(*DELIVERY_KEYS).distinct()
            )
            # A task with a null join key matches nothing, not even itself, and is immediately overdue.
            affected_tasks = (
                candidates.filter(day.isin(task_days))
                .unionByName(events)
                .filter("task_id IS NOT NULL")
                .distinct()
            )
            delivery_counts = count_task_deliveries(
                affected_tasks, candidates.filter("task_id IS NULL"), within_s
            )
            KeyedTable(
                spark, f"{run.output}/deliveries", ["task_id"], [_TASK_RANGE]
            ).upsert(delivery_counts, batch)

    run.process(
        task_events.unionByName(delivery_events, allowMissingColumns=True),
        "deliveries",
        process_batch,
    )
