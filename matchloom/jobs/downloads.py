"""Batch jobs that plan, track and publish match downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.periods import HOUR_S, epoch_units
from matchloom.operators import backfill, queues
from matchloom.operators.backfill import LOWER_MONTH
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.fetching import join_latest_responses
from matchloom.operators.profiles import (
    RECORD_LAYOUT,
    aggregate_account_records,
    with_account_results,
)
from matchloom.operators.skew import with_row_number
from matchloom.operators.status import build_terminal_statuses, summarize_open_downloads
from matchloom.session import cached, materialize, run_concurrently
from matchloom.sources.outputs import OutputTable


def queue_windows(
    tasks: DataFrame,
    requests: DataFrame,
    players: DataFrame,
    output: str,
    lower_month: str = LOWER_MONTH,
) -> None:
    """Write planned and manual listing windows to `windows`, partitioned by queue.

    Invalid manual windows are written to `refused`.
    """
    spark = tasks.sparkSession
    month_ranges_df = backfill.with_month_range(
        backfill.resolve_requests(requests, players), "requested_at", lower_month
    )
    manual_df = queues.validate_manual_windows(tasks)
    windows_df = queues.union_listing_tasks(
        backfill.build_listing_tasks(month_ranges_df),
        manual_df.filter("reason IS NULL"),
    )
    run_concurrently(
        spark,
        lambda: OutputTable(spark, f"{output}/windows", partition_by=["queue"]).replace(
            windows_df
        ),
        lambda: OutputTable(spark, f"{output}/refused").replace(
            manual_df.filter("reason IS NOT NULL")
        ),
    )


def write_manifest(
    tasks: DataFrame, output: str, host: str = queues.DEFAULT_HOST
) -> None:
    """Write the URLs of all pending tasks to `manifest`, partitioned by region, for an external fetcher."""
    manifest_table = OutputTable(
        tasks.sparkSession, f"{output}/manifest", partition_by=["region"]
    )
    manifest_table.replace(queues.build_request_urls(tasks, host))


def write_worklist(
    tasks: DataFrame, attempts: DataFrame, output: str, host: str = queues.DEFAULT_HOST
) -> None:
    """Overwrite `worklist` with each region's retries and pending tasks in fetch order."""
    worklist_table = OutputTable(
        tasks.sparkSession, f"{output}/worklist", partition_by=["region"]
    )
    worklist_table.replace(queues.build_fetch_worklist(tasks, attempts, host))


def close_downloads(
    statuses: DataFrame,
    tasks: DataFrame,
    attempts: DataFrame,
    envelopes: DataFrame,
    output: str,
) -> None:
    """Write all open `downloads`, and the status `log` with a terminal status added for each finished download.

    New records are timestamped 1 ms after the download's last activity. Rerunning the job on its own output log adds
    no records.
    """
    spark = statuses.sparkSession
    downloads_table = OutputTable(spark, f"{output}/downloads")
    downloads_table.replace(
        summarize_open_downloads(
            statuses, tasks, attempts, parse_usable_halves(envelopes)
        )
    )
    logged_at = F.expr("last_activity + INTERVAL 1 MILLISECOND")
    terminal_df = build_terminal_statuses(statuses, downloads_table.read()).withColumns(
        {"logged_at": logged_at, "epoch_time": epoch_units(logged_at, 1_000)}
    )
    new_statuses_df = _assign_log_offsets(
        materialize(terminal_df), statuses, "logged_at", "user_id"
    )
    OutputTable(spark, f"{output}/log").replace(
        statuses.unionByName(new_statuses_df.select(*statuses.columns))
    )


def publish_fetched(tasks: DataFrame, attempts: DataFrame, output: str) -> None:
    """Append newly fetched documents to `envelopes` and `audit` (JSON lines), and write the other tasks to `misses`.

    Each task is published only once: later runs skip tasks already in `envelopes`. New `log_offset` values are greater
    than all existing ones and ordered by fetch time, so the pairing jobs can consume `envelopes` as a log.
    """
    spark = tasks.sparkSession
    envelopes_table = OutputTable(spark, f"{output}/envelopes")
    audit_table = OutputTable(spark, f"{output}/audit", file_format="json")
    published_df = envelopes_table.read() if envelopes_table.batches() else None
    if published_df is not None:
        tasks, attempts = (
            df.join(published_df, "task_id", "left_anti") for df in (tasks, attempts)
        )
    with cached(join_latest_responses(tasks, attempts)) as responses_df:
        valid_df = responses_df.filter("reason IS NULL").drop("reason")
        fetched_df = _assign_log_offsets(
            valid_df, published_df, "sent_at", "task_id"
        ).drop("sent_at")
        misses_df = responses_df.filter("reason IS NOT NULL").drop(
            "obtained_at", "sent_at", "payload"
        )
        run_concurrently(
            spark,
            lambda: envelopes_table.append(fetched_df),
            lambda: OutputTable(spark, f"{output}/misses").replace(misses_df),
        )
    # Copying from the published batches also backfills any audit batches missed by an interrupted run.
    for batch in sorted(set(envelopes_table.batches()) - set(audit_table.batches())):
        audit_table.append(envelopes_table.read_batch(batch), batch)


def requests_to_statistics(
    requests: DataFrame,
    players: DataFrame,
    listings: DataFrame,
    envelopes: DataFrame,
    output: str,
    lower_month: str = LOWER_MONTH,
) -> None:
    """Run planning, pairing and statistics end to end.

    Overwrites `statuses` (one row per request), `missing` (planned matches that still lack a document) and
    `statistics` (one row per user and requested account).
    """
    spark = requests.sparkSession
    with cached(backfill.resolve_requests(requests, players)) as resolved_df:
        planned_df = backfill.list_planned_matches(
            backfill.with_month_range(resolved_df, "requested_at", lower_month),
            listings,
        )
        with cached(
            with_account_results(
                planned_df, parse_usable_halves(envelopes, RECORD_LAYOUT)
            )
        ) as matches_df:
            missing_df = matches_df.filter("lacks_result OR lacks_timeline").drop(
                "own", "winning_team"
            )
            run_concurrently(
                spark,
                lambda: OutputTable(spark, f"{output}/statuses").replace(resolved_df),
                lambda: OutputTable(spark, f"{output}/missing").replace(missing_df),
                lambda: OutputTable(spark, f"{output}/statistics").replace(
                    aggregate_account_records(resolved_df, matches_df)
                ),
            )


def _assign_log_offsets(
    df: DataFrame, log_df: DataFrame | None, time_col: str, tiebreaker_col: str
) -> DataFrame:
    """Assign sequential `log_offset` values in time order, starting after the log's maximum offset."""
    hour = F.floor(epoch_units(time_col) / HOUR_S)
    numbered_df = with_row_number(
        df.withColumn("log", F.lit(0)),
        ["log"],
        [time_col, tiebreaker_col],
        hour,
        "log_offset",
    ).drop("log")
    max_offset = (
        F.lit(0)
        if log_df is None
        else F.coalesce(log_df.agg(F.max("log_offset")).scalar(), F.lit(0))
    )
    return numbered_df.withColumn("log_offset", F.col("log_offset") + max_offset)
