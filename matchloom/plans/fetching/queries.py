"""Queries on work queues, fetch attempts, task delivery and download cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchloom.jobs.downloads import publish_fetched, write_manifest, write_worklist
from matchloom.jobs.recovery import recover_lost_tasks
from matchloom.operators import fetching, pairing, queues
from matchloom.plans.common import NOW, fresh_run, read_halves
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table, read_tables, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.aggregates import watch_fetch_health
from matchloom.streaming.downloads import track_deliveries


def task_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid queued tasks, each with its first validation error."""
    validated = queues.validate_tasks(read_table(spark, data_dir, "queue_tasks"))
    return validated.filter("reason IS NOT NULL").select("task_id", "origin", "reason")


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending tasks per regional queue, including empty queues."""
    return queues.queue_depth(read_table(spark, data_dir, "queue_tasks"))


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily throughput, wait time and backlog per queue to show where workers are lagging."""
    return queues.queue_backlog(read_table(spark, data_dir, "queue_tasks"))


def redundant_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending tasks whose document is already downloaded or requested for the same user, to save API quota."""
    return queues.find_redundant_tasks(
        read_table(spark, data_dir, "queue_tasks"), read_halves(spark, data_dir)
    )


def lost_task_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue fetch tasks that were lost after a worker claimed them and return the newly added tasks."""
    output = new_scratch_path(spark, "lost-tasks")
    recover_lost_tasks(
        *read_tables(
            spark, data_dir, "queue_tasks", "fetch_attempts", "match_envelopes"
        ),
        output,
        NOW,
    )
    source_task_ids = read_output(spark, f"{output}/added").select(
        "task_id", "source_task_id"
    )
    requeued = read_output(spark, f"{output}/queue").join(source_task_ids, "task_id")
    return requeued.select(
        *fetching.DELIVERY_KEYS, "source_task_id", "region", "puuid", "task_id"
    )


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest of pending task URLs for an external fetcher."""
    output = new_scratch_path(spark, "manifest")
    write_manifest(read_table(spark, data_dir, "queue_tasks"), output)
    return read_output(spark, f"{output}/manifest").drop("region")


def fetch_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a worklist of each region's retries and pending tasks in fetch order."""
    output = new_scratch_path(spark, "worklist")
    write_worklist(
        *read_tables(spark, data_dir, "queue_tasks", "fetch_attempts"), output
    )
    return read_output(spark, f"{output}/worklist").drop("url")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempted task as succeeded, retryable or failed, with the reason."""
    return fetching.fetch_outcomes(read_table(spark, data_dir, "fetch_attempts"))


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each retryable task using the server-specified retry delay or exponential backoff."""
    return fetching.schedule_retries(read_table(spark, data_dir, "fetch_attempts"))


def rate_limit_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak two-minute request count and the rate-limit wait time per region and day."""
    return fetching.rate_limit_peaks(read_table(spark, data_dir, "fetch_attempts"))


def repeat_download_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of duplicate document downloads per user."""
    return pairing.compute_duplicate_download_cost(read_halves(spark, data_dir))


def match_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fetched documents as match envelopes and return the envelopes."""
    output = new_scratch_path(spark, "fetched")
    publish_fetched(
        *read_tables(spark, data_dir, "queue_tasks", "fetch_attempts"), output
    )
    return read_output(spark, f"{output}/envelopes").drop("log_offset")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return throttling, error and latency metrics per region and one-hour sliding window."""
    run = fresh_run(spark, "health")
    watch_fetch_health(stream_table(spark, data_dir, "fetch_attempts"), run)
    return read_output(spark, f"{run.output}/health")


def stream_task_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the task and envelope streams to report which match tasks were delivered within an hour."""
    run = fresh_run(spark, "deliveries")
    tasks = stream_table(spark, data_dir, "queue_tasks")
    envelopes = stream_table(spark, data_dir, "match_envelopes")
    track_deliveries(tasks, envelopes, run)
    return read_output(spark, f"{run.output}/deliveries")
