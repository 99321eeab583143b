"""Fetcher log analysis: task outcomes, responses, request rates, health metrics and task deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.domain import MATCH_QUEUE
from matchloom.functions.avro import schema_error
from matchloom.functions.columns import first_failed_rule, aliased, with_columns_once
from matchloom.functions.json_text import is_object
from matchloom.functions.periods import HOUR_S, MICROS, epoch_units
from matchloom.operators.skew import lookup
from matchloom.sources.registry import ENVELOPE_TOPIC, FEED_SCHEMAS, LOG_FIELDS

MAX_RETRIES = 3
DELIVERY_KEYS = ["user_id", "match_id", "data_type"]

_MAX_BACKOFF_S = 30
_SUCCEEDED = "http_status BETWEEN 200 AND 299"
# A null status indicates a transport error.
_SERVICE_ERROR = "(http_status IS NULL OR http_status = 408 OR http_status >= 500)"
_THROTTLED_WITH_RETRY_AFTER = (
    r"(http_status = 429 AND retry_after RLIKE r'\A[+-]?[0-9]{1,18}\z')"
)
_RETRYABLE = f"({_SERVICE_ERROR} OR {_THROTTLED_WITH_RETRY_AFTER}) IS TRUE"


def filter_match_tasks(tasks: DataFrame) -> DataFrame:
    """Return the tasks that fetch a match document."""
    return tasks.filter(F.col("queue_name") == MATCH_QUEUE)


def fetch_outcomes(attempts: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Derive each task's `retry` flag and, for permanent failures, its `failure_reason` from the latest attempt."""
    latest_attempts = attempts.groupBy("task_id").agg(
        *aliased(
            attempts="count(DISTINCT attempt_no)",
            attempt_no="max(attempt_no)",
            http_status="max_by(http_status, attempt_no)",
            retryable=f"max_by({_RETRYABLE}, attempt_no)",
        )
    )
    return latest_attempts.withColumn(
        "retry", F.expr(f"retryable AND attempt_no <= {max_retries}")
    ).selectExpr(
        "task_id",
        "attempts",
        "http_status AS last_status",
        "retry",
        f"""CASE WHEN {_SUCCEEDED} OR retry THEN NULL
                 WHEN http_status = 404 THEN 'NOT_FOUND'
                 WHEN http_status IS NULL THEN 'NETWORK_ERROR'
                 WHEN http_status = 408 THEN 'TIMEOUT'
                 WHEN retryable THEN 'RETRIES_EXCEEDED'
                 ELSE 'UNKNOWN_ERROR' END AS failure_reason""",
    )


def schedule_retries(attempts: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return the next attempt number, delay and due time (in epoch seconds) for each task that should be retried.

    Tasks that hit an application or method rate limit wait for `retry_after`; tasks throttled for any other reason
    retry immediately. All other retries use exponential backoff, starting at one second and doubling up to 30 seconds.
    The delay is measured from the end of the latest attempt.
    """
    attempt_struct = "struct(attempt_no, region, sent_at, duration_ms, http_status, retry_after, limit_type)"
    retry_after_s = "IF(limit_type IN ('application', 'method'), greatest(try_cast(retry_after AS bigint), 0), 0)"
    backoff_s = f"least(bigint(pow(2, least(attempt_no - 1, 5))), {_MAX_BACKOFF_S})"
    end_time_s = F.ceil(
        (epoch_units("sent_at", MICROS) + F.expr("1000L * coalesce(duration_ms, 0)"))
        / MICROS
    )
    return (
        attempts.groupBy("task_id")
        .agg(*aliased(last=f"max_by({attempt_struct}, attempt_no)"))
        .select("task_id", "last.*")
        .filter(f"{_RETRYABLE} AND attempt_no <= {max_retries}")
        .withColumn(
            "wait_s", F.expr(f"IF(http_status = 429, {retry_after_s}, {backoff_s})")
        )
        .withColumns(
            {
                "next_attempt": F.col("attempt_no") + 1,
                "due_at": end_time_s + F.col("wait_s"),
            }
        )
        .select("task_id", "region", "next_attempt", "wait_s", "due_at")
    )


def join_latest_responses(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build an envelope from each match task's latest response, with a rejection `reason` (null if publishable).

    Envelopes are validated against the feed schema, and error responses are never treated as valid documents.
    """
    latest_responses = attempts.groupBy("task_id").agg(
        *aliased(reply="max_by(struct(sent_at, http_status, body), attempt_no)")
    )
    task_responses = (
        filter_match_tasks(tasks)
        .join(latest_responses, "task_id", "left")
        .select(
            "task_id",
            "match_id",
            "data_type",
            "user_id",
            "puuid",
            "reply.http_status",
            "reply.sent_at",
            *aliased(obtained_at=epoch_units("reply.sent_at"), payload="reply.body"),
        )
    )
    fetch_error = first_failed_rule(
        not_attempted="obtained_at IS NOT NULL",
        transport_error="http_status IS NOT NULL",
        error_status=_SUCCEEDED,
        bad_body=is_object("payload"),
    )
    reason = F.coalesce(
        fetch_error, schema_error("envelope", FEED_SCHEMAS[ENVELOPE_TOPIC])
    )
    envelopes = task_responses.withColumn(
        "envelope", F.struct(*aliased(**LOG_FIELDS[ENVELOPE_TOPIC]))
    )
    return with_columns_once(envelopes, reason=reason).drop("http_status", "envelope")


def rate_limit_peaks(attempts: DataFrame, window_s: int = 120) -> DataFrame:
    """Aggregate attempts, throttling, rate limit waits and peak attempts in any `window_s` seconds by region and day.

    The sliding-window load is a running sum: attempts are added when sent and subtracted `window_s` seconds later.
    The sum is partitioned into short time buckets, and rows near the end of a bucket are replicated into the next.
    """

    def build_total_wait_sql(limit_type: str) -> str:
        condition = rf"http_status = 429 AND limit_type = '{limit_type}' AND retry_after RLIKE r'\A[0-9]{{1,9}}\z'"
        return f"sum(IF({condition}, try_cast(retry_after AS bigint), 0))"

    aggregations = {
        "attempts": "count(*)",
        "throttled": "count_if(http_status = 429)",
        "application_wait_s": build_total_wait_sql("application"),
        "method_wait_s": build_total_wait_sql("method"),
    }
    totals_by_timestamp = (
        attempts.select(
            "task_id",
            "attempt_no",
            "region",
            "sent_at",
            "http_status",
            "retry_after",
            "limit_type",
        )
        .distinct()
        .groupBy("region", "sent_at")
        .agg(*aliased(sent=epoch_units("sent_at", MICROS), **aggregations))
    )
    window_us = window_s * MICROS
    bucket_us = 10 * window_us
    load_deltas = totals_by_timestamp.withColumn(
        "stretch",
        F.expr(
            f"explode(sequence(sent div {bucket_us}, (sent + {window_us}) div {bucket_us}))"
        ),
    ).selectExpr(
        "*",
        f"stack(2, sent, attempts, sent + {window_us}, -attempts) AS (moment, change)",
    )
    bucket_window = Window.partitionBy("region", "stretch").orderBy("moment", "change")
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        load_deltas.withColumn("load", F.sum("change").over(cumulative_window))
        .filter(f"change > 0 AND stretch = sent div {bucket_us}")
        .groupBy("region", F.expr("string(date(sent_at)) AS day"))
        .agg(
            *aliased(
                **{name: f"sum({name})" for name in aggregations}, peak_load="max(load)"
            )
        )
    )


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Aggregate throttling, errors and response time per region over one-hour windows that slide every 15 minutes.

    Supports batch and streaming input. There is no watermark: a stream retains all state so that late and duplicate
    rows are counted correctly.
    """
    timestamped = attempts.withColumn(
        "sent", F.timestamp_micros(epoch_units("sent_at", MICROS))
    )
    timestamped = timestamped.select(
        "task_id", "attempt_no", "sent", "region", "http_status", "duration_ms"
    )
    return (
        timestamped.dropDuplicates(["task_id", "attempt_no", "sent"])
        .groupBy("region", F.window("sent", "1 hour", "15 minutes"))
        .agg(
            *aliased(
                attempts="count(*)",
                throttled="count_if(http_status = 429)",
                errors=f"count_if({_SERVICE_ERROR})",
                mean_duration_ms="avg(duration_ms)",
            )
        )
        .selectExpr(
            "region",
            "unix_seconds(window.start) AS window_start",
            "* EXCEPT (region, window)",
        )
    )


def count_task_deliveries(
    task_starts: DataFrame, arrivals: DataFrame, within_s: int = HOUR_S
) -> DataFrame:
    """Count the envelopes delivered within `within_s` seconds of each task's start, and report the delay to the first.

    Both inputs need the `DELIVERY_KEYS` and `second` columns; `task_starts` also needs `task_id`. Rather than joining
    tasks to individual envelopes, both are pre-aggregated to one row per key and second, so a window partition holds
    at most `2 * within_s` rows regardless of the number of duplicates.
    """
    period = f"floor(second / {within_s})"
    start_events = task_starts.selectExpr(
        *DELIVERY_KEYS,
        "second",
        f"{period} AS period",
        "0 AS arrivals",
        "true AS is_start",
    )
    arrival_events = arrivals.selectExpr(
        *DELIVERY_KEYS,
        "second",
        f"explode(array({period} - 1, {period})) AS period",
        "1 AS arrivals",
        "false AS is_start",
    )
    lookahead_window = (
        Window.partitionBy(*DELIVERY_KEYS, "period")
        .orderBy("second")
        .rangeBetween(0, within_s)
    )
    delivery_stats = (
        start_events.unionByName(arrival_events)
        .groupBy(*DELIVERY_KEYS, "period", "second")
        .agg(*aliased(arrivals="sum(arrivals)", is_start="max(is_start)"))
        .select(
            *DELIVERY_KEYS,
            "second",
            "is_start",
            F.sum("arrivals").over(lookahead_window).alias("arrivals"),
            F.min(F.expr("IF(arrivals > 0, second, NULL)"))
            .over(lookahead_window)
            .alias("first_arrival"),
        )
        .filter("is_start")
    )
    return lookup(task_starts, delivery_stats, [*DELIVERY_KEYS, "second"]).selectExpr(
        "task_id",
        "coalesce(arrivals, 0) AS deliveries",
        "first_arrival - second AS delay_s",
        "first_arrival IS NULL AS overdue",
    )
