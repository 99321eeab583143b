"""Queries for the progress and status of user downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.jobs.downloads import close_downloads
from matchloom.operators import status
from matchloom.plans.common import fresh_run, read_halves
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table, read_tables, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.aggregates import keep_latest_status


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's download progress and whether the download is complete."""
    return status.download_progress(
        read_table(spark, data_dir, "queue_tasks"), read_halves(spark, data_dir)
    )


def closing_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal status (COMPLETED or FAILED) for each finished download still marked as PROCESSING."""
    statuses, *task_logs = read_tables(
        spark, data_dir, "download_statuses", "queue_tasks", "fetch_attempts"
    )
    downloads = status.summarize_open_downloads(
        statuses, *task_logs, read_halves(spark, data_dir)
    )
    return status.build_terminal_statuses(statuses, downloads).drop("last_activity")


def download_closing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append terminal statuses for finished downloads, then return each user's task counts and latest status."""
    output = new_scratch_path(spark, "closing")
    logs = read_tables(
        spark,
        data_dir,
        "download_statuses",
        "queue_tasks",
        "fetch_attempts",
        "match_envelopes",
    )
    close_downloads(*logs, output)
    counts = read_output(spark, f"{output}/downloads").select(
        "user_id", "done", "waiting", "failed"
    )
    latest = status.latest_status(read_output(spark, f"{output}/log"))
    return (
        latest.join(counts, "user_id", "left")
        .select(*counts.columns, "status", "failure_reason")
        .fillna(0)
    )


def block_active_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests, flagging those made while the same user had a download in progress."""
    return status.block_active_downloads(
        *read_tables(spark, data_dir, "download_requests", "download_statuses")
    )


def download_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the status log into downloads with their duration and outcome, including unfinished downloads."""
    return status.sessionize_downloads(read_table(spark, data_dir, "download_statuses"))


def latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status log into a table of each user's latest status and return that table."""
    run = fresh_run(spark, "latest-status")
    keep_latest_status(stream_table(spark, data_dir, "download_statuses"), run)
    return read_output(spark, f"{run.output}/latest")
