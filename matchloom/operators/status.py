"""Track the status and progress of user downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import DOWNLOAD_STATUSES, MATCH_QUEUE
from matchloom.functions.columns import aliased, union_all
from matchloom.functions.periods import HOUR_S, epoch_units
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.fetching import (
    DELIVERY_KEYS,
    fetch_outcomes,
    filter_match_tasks,
)
from matchloom.operators.skew import lookup, offset_block, with_running_aggregates


def latest_status(statuses: DataFrame) -> DataFrame:
    """Return each user's latest status record by log offset, ignoring timestamps. Accepts batch or streaming input."""
    record = F.struct(
        "log_offset", "riot_id", "server", "puuid", "status", "failure_reason"
    )
    return (
        statuses.groupBy("user_id")
        .agg(F.max_by(record, "log_offset").alias("last"))
        .select("user_id", "last.*")
    )


def download_progress(tasks: DataFrame, documents: DataFrame) -> DataFrame:
    """Report how many of each user's planned documents were fetched for them, and whether the download is complete."""
    planned = (
        filter_match_tasks(tasks)
        .selectExpr(*DELIVERY_KEYS, "true AS planned", "false AS arrived")
        .dropna()
    )
    received = documents.selectExpr(
        *DELIVERY_KEYS, "false AS planned", "true AS arrived"
    )
    return (
        planned.unionByName(received)
        .groupBy(*DELIVERY_KEYS)
        .agg(*aliased(planned="any(planned)", arrived="any(arrived)"))
        .filter("planned")
        .groupBy("user_id")
        .agg(
            *aliased(
                expected="count(*)",
                received="count_if(arrived)",
                status="IF(every(arrived), 'COMPLETED', 'PROCESSING')",
            )
        )
    )


def summarize_open_downloads(
    statuses: DataFrame, tasks: DataFrame, attempts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each open download's `done`, `waiting` and `failed` tasks, and report the first failure reason.

    A download is open while its user's latest status is PROCESSING, and starts at the first of those consecutive
    records. It includes the planner tasks, in any queue, that had not been dequeued by then. A task is done once its
    last attempt succeeded (match tasks also need a usable document), or once its user received that document after the
    task was enqueued. Otherwise it is waiting until it gets a response that will not be retried. `last_activity` is
    the latest timestamp in the download's records.
    """
    boundary_offsets = statuses.groupBy("user_id").agg(
        *aliased(broken_at="max(IF(status = 'PROCESSING', NULL, log_offset))")
    )
    open_downloads = (
        lookup(statuses, boundary_offsets, "user_id", "inner")
        .filter("broken_at IS NULL OR log_offset > broken_at")
        .groupBy("user_id")
        .agg(
            *aliased(
                began="min_by(logged_at, log_offset)", last_logged="max(logged_at)"
            )
        )
    )
    download_tasks = lookup(
        tasks.filter("origin = 'planner'"), open_downloads, "user_id", "inner"
    ).filter("NOT (taken_at < began) <=> true")

    responses = attempts.groupBy("task_id").agg(
        *aliased(replied_at="max(sent_at)", payload="max_by(body, attempt_no)")
    )
    task_outcomes = download_tasks.join(responses, "task_id", "left").join(
        fetch_outcomes(attempts), "task_id", "left"
    )
    envelopes = filter_match_tasks(task_outcomes).selectExpr(
        "task_id AS log_offset", "match_id", "data_type", "payload"
    )
    usable_responses = parse_usable_halves(envelopes).selectExpr(
        "log_offset AS task_id", "true AS usable"
    )
    received = documents.groupBy(*DELIVERY_KEYS).agg(
        *aliased(received_at="max(obtained_at)")
    )

    succeeded = F.expr(
        f"last_status BETWEEN 200 AND 299 AND (usable OR NOT queue_name <=> '{MATCH_QUEUE}')"
    )
    state = (
        F.when(succeeded | (F.col("received_at") >= epoch_units("pushed_at")), "done")
        .when(F.expr("retry IS NOT FALSE"), "waiting")
        .otherwise("failed")
    )
    return (
        lookup(
            task_outcomes.join(usable_responses, "task_id", "left"),
            received,
            DELIVERY_KEYS,
        )
        .withColumn("state", state)
        .groupBy("user_id")
        .agg(
            *aliased(
                **{
                    name: f"count_if(state = '{name}')"
                    for name in ("done", "waiting", "failed")
                },
                failure_reason="min_by(nvl(failure_reason, 'UNKNOWN_ERROR'), IF(state = 'failed', task_id, NULL))",
                last_activity="max(greatest(last_logged, pushed_at, replied_at))",
            )
        )
    )


def build_terminal_statuses(statuses: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build the terminal status of each download with no waiting tasks: FAILED if any task failed, else COMPLETED.

    `downloads` comes from `summarize_open_downloads`. The user's new requests are blocked until the status is logged.
    """
    finished = downloads.filter("waiting = 0").withColumn(
        "status", F.expr("IF(failed > 0, 'FAILED', 'COMPLETED')")
    )
    accounts = latest_status(statuses).select("user_id", "riot_id", "server", "puuid")
    return accounts.join(finished, "user_id").select(
        *accounts.columns, "status", "failure_reason", "done", "failed", "last_activity"
    )


def block_active_downloads(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each request to its user's last status logged strictly before it, and flag it `blocked` if PROCESSING.

    This as-of join aggregates both logs to one row per user and timestamp, then takes a running max over earlier rows.
    """
    request_events = requests.selectExpr(
        "log_offset", "user_id", "requested_at AS time"
    )
    status_events = statuses.selectExpr(
        "user_id",
        "logged_at AS time",
        "struct(logged_at, log_offset, status) AS logged",
    )
    events = (
        union_all(request_events, status_events)
        .groupBy("user_id", "time")
        .agg(*aliased(logged="max(logged)"))
    )
    hour_block = F.floor(epoch_units("time") / HOUR_S)
    history = with_running_aggregates(
        events,
        ["user_id"],
        ["time"],
        hour_block,
        inclusive=False,
        last=(F.max, "logged"),
    )
    return lookup(request_events, history, ["user_id", "time"]).selectExpr(
        "log_offset",
        "user_id",
        "last.log_offset AS status_offset",
        "last.status AS last_status",
        "last.status <=> 'PROCESSING' AS blocked",
    )


def sessionize_downloads(statuses: DataFrame) -> DataFrame:
    """Return one row per download, from its first PROCESSING record to its terminal COMPLETED or FAILED one, if any.

    Records belong to the same session if they are preceded by the same number of terminal records.
    """
    records = with_running_aggregates(
        statuses.filter(F.col("status").isin(*DOWNLOAD_STATUSES)).withColumn(
            "ends", F.col("status") != "PROCESSING"
        ),
        ["user_id", "riot_id"],
        ["log_offset"],
        offset_block("log_offset"),
        ended=(F.sum, "bigint(ends)"),
    )
    sessions = (
        records.withColumn("logged_ms", epoch_units("logged_at", 1_000))
        .groupBy("user_id", "riot_id", F.expr("ended - bigint(ends)"))
        .agg(
            *aliased(
                opening="min(struct(log_offset, logged_ms))",
                updates="count_if(NOT ends)",
                closing="max(IF(ends, struct(log_offset, logged_ms, status, failure_reason), NULL))",
            )
        )
    )
    return sessions.filter("updates > 0").selectExpr(
        "opening.log_offset AS start_offset",
        "user_id",
        "riot_id",
        "updates",
        "closing.log_offset AS end_offset",
        "coalesce(closing.status, 'OPEN') AS outcome",
        "closing.failure_reason",
        "closing.logged_ms - opening.logged_ms AS duration_ms",
    )
