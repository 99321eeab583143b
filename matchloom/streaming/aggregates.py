"""Materialize streaming aggregations as keyed tables.

Spark keeps the aggregates in its state store, after a map-side partial aggregation, and emits the full new value for
each updated key. Upserting these values is idempotent, so replayed batches need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from matchloom.analytics.sessions import HOURLY_KEYS, aggregate_hourly
from matchloom.functions.periods import DAY_S
from matchloom.operators.averages import (
    AVERAGE_KEYS,
    compute_monthly_average,
    route_by_month,
    validate_events,
)
from matchloom.operators.fetching import fetch_health
from matchloom.operators.status import latest_status
from matchloom.session import cached, run_concurrently
from matchloom.sources.keyed import KeyedTable
from matchloom.sources.outputs import OutputTable
from matchloom.streaming.runner import StreamRun, await_all

ROUTES = ("live", "history")


def keep_latest_status(statuses: DataFrame, run: StreamRun) -> None:
    """Upsert each user's latest download status into `latest`. An older record never replaces a newer one."""
    _upsert_aggregate(latest_status(statuses), run, "latest", ["user_id"])


def watch_fetch_health(attempts: DataFrame, run: StreamRun) -> None:
    """Upsert throttling, error and latency metrics per region and one-hour sliding window into `health`."""
    _upsert_aggregate(
        fetch_health(attempts),
        run,
        "health",
        ["region", "window_start"],
        f"window_start div {DAY_S}",
    )


def keep_play_slices(events: DataFrame, run: StreamRun) -> None:
    """Upsert each player's hourly game aggregates into `slices`, which `sessionize` uses to build sessions."""
    _upsert_aggregate(
        aggregate_hourly(events), run, "slices", HOURLY_KEYS, "hour div 24"
    )


def keep_monthly_averages(
    events: DataFrame, run: StreamRun, current_month: str
) -> None:
    """Write current-month player averages to `live`, other months to `history`, and invalid events to `quarantine`.

    If the job restarts with a different `current_month`, existing averages are first moved to the correct table.
    """
    spark = events.sparkSession
    route = route_by_month(current_month)
    tables = {
        name: KeyedTable(spark, f"{run.output}/{name}", AVERAGE_KEYS, ["month"])
        for name in ROUTES
    }
    _move_misrouted_averages(tables, route)

    def upsert_batch(updates: DataFrame, _batch: int) -> None:
        with cached(updates):
            run_concurrently(
                spark,
                *(
                    partial(tables[name].upsert, updates.filter(route == name))
                    for name in ROUTES
                ),
            )

    quarantine = OutputTable(spark, f"{run.output}/quarantine")
    await_all(
        run.start_batches(
            compute_monthly_average(events), "averages", upsert_batch, "update"
        ),
        run.start_batches(
            validate_events(events).filter("reason IS NOT NULL"),
            "quarantine",
            quarantine.append,
        ),
    )


def _upsert_aggregate(
    aggregate: DataFrame,
    run: StreamRun,
    name: str,
    keys: Sequence[str],
    *bucket_by: str,
) -> None:
    table = KeyedTable(aggregate.sparkSession, f"{run.output}/{name}", keys, bucket_by)
    run.process(
        aggregate, name, lambda updates, _batch: table.upsert(updates), "update"
    )


def _move_misrouted_averages(tables: dict[str, KeyedTable], route: Column) -> None:
    """Move misrouted averages to the other table, copying before deleting so that an interruption loses no data."""
    for source, target in (ROUTES, ROUTES[::-1]):
        if tables[source].batches():
            misrouted = tables[source].read().filter(route == target)
            if not misrouted.isEmpty():
                tables[target].upsert(misrouted)
                tables[source].sync(tables[source].read().filter(route == source))
