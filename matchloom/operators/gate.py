"""The rule that a user has one download at a time, applied to a whole stretch of requests and statuses at once.

Whether a request is admitted depends on the decisions before it, but no loop is needed. Closing statuses cut a user's
arrivals into spells. In each, the first request with an account opens a download, which blocks all later requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.functions.periods import MICROS, epoch_units
from matchloom.operators.skew import lookup, with_running_aggregates

GATE_ORDER = ("time", "closes", "log_offset")
"""At equal times requests come first, and then the lower offset."""
GATE_BLOCK = f"time div {60 * MICROS}"

_MIN_LONG = f"{-(2**63)}L"


def union_gate_events(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Requests and the statuses that end a download as one table or stream, with their `time` and which `closes`."""
    endings = statuses.filter("status IN ('COMPLETED', 'FAILED')")
    return union_all(
        requests.select(
            "*", *aliased(time=epoch_units("requested_at", MICROS), closes="false")
        ),
        endings.select(
            "log_offset",
            "user_id",
            *aliased(time=epoch_units("logged_at", MICROS), closes="true"),
        ),
    )


def apply_request_gate(
    arrivals: DataFrame, already_open: DataFrame | None = None
) -> DataFrame:
    """Add each arrival's `outcome`. A request's `puuid` must be its resolved account.

    A request is `planned`, `not_found`, or `blocked` with the offset that it is `blocked_by`. A status has `closed` the
    download that was `opened_by` some request, or is `idle`. `already_open` has the `user_id` and `opened_by` of the
    downloads that earlier arrivals left open. A busy user's arrivals are spread over many tasks.
    """
    rows = arrivals.withColumn("is_carried", F.lit(False))
    if already_open is not None:
        as_requests = aliased(
            log_offset="opened_by", time=_MIN_LONG, closes="false", is_carried="true"
        )
        rows = union_all(rows, already_open.select("user_id", *as_requests))
    counted = with_running_aggregates(
        rows, ["user_id"], GATE_ORDER, GATE_BLOCK, endings=(F.sum, "bigint(closes)")
    )
    placed = counted.select(
        "*", *aliased(spell="endings - bigint(closes)", place=F.struct(*GATE_ORDER))
    )
    could_open = placed.filter("NOT closes AND (is_carried OR puuid IS NOT NULL)")
    openings = could_open.groupBy("user_id", "spell").agg(
        *aliased(opening="min(place)")
    )

    outcome = """CASE WHEN closes THEN IF(opening IS NULL, 'idle', 'closed')
                      WHEN place > opening THEN 'blocked'
                      WHEN place = opening THEN 'planned'
                      ELSE 'not_found' END"""
    compared = lookup(placed.filter("NOT is_carried"), openings, ["user_id", "spell"])
    return compared.withColumn("outcome", F.expr(outcome)).select(
        *arrivals.columns,
        "outcome",
        *aliased(
            blocked_by="IF(outcome = 'blocked', opening.log_offset, NULL)",
            opened_by="IF(outcome = 'closed', opening.log_offset, NULL)",
        ),
    )
