"""Stream pairing of the two halves (result and timeline) of each match.

Spark's state store holds one entry per match: the pending half, with its reduced document, and the last offset seen.
Each micro-batch pairs its envelopes together with the pending halves of the same matches, using the `arrivals` rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchloom.functions.columns import aliased, with_columns_once
from matchloom.operators.arrivals import CROWD, settle_halves
from matchloom.operators.documents import (
    FULL_LAYOUT,
    Layout,
    filter_timeline_events,
    get_rejected_envelopes,
    validate_envelopes,
)
from matchloom.session import cached, run_concurrently
from matchloom.sources.outputs import OutputTable
from matchloom.sources.schemas import TABLE_SCHEMAS
from matchloom.streaming.runner import StreamRun
from matchloom.streaming.state import (
    StateReducer,
    StatefulBatch,
    read_states,
    start_stateful,
)

QUERY_NAME = "pairing"

# Spark's timeout timestamps must be after 1970, but `obtained_at` can be any 32-bit number of seconds.
_CLOCK_SHIFT_S = 2**31


@dataclass(frozen=True)
class PairingState(StateReducer):
    """Track the type and time of a match's `last` half, whether it is pending (`waits`), and if the match ever `paired`.

    A chain is a sequence of consecutive halves in which each can pair with the next. The last half is pending if its
    chain has odd length, so a summary only needs the chain's length and whether it extends back to the previously
    pending half.
    """

    max_wait_s: int | None = None
    evict_after_s: int | None = None

    key = "match_id"
    facts = "struct(data_type, obtained_at)"
    holds_records = True

    def summarise(self, facts: list[dict]) -> dict:
        can_pair = [self._could_pair(*adjacent) for adjacent in pairwise(facts)]
        chain_length = 1 + sum(takewhile(bool, reversed(can_pair)))
        return {
            "first": facts[0],
            "last": facts[-1],
            "chain": chain_length,
            "unbroken": all(can_pair),
            "pairs": any(can_pair),
        }

    def advance(self, state: dict, summary: dict) -> dict:
        completes_pair = state.get("waits", False) and self._could_pair(
            state["last"], summary["first"]
        )
        chain_length = summary["chain"] + (completes_pair and summary["unbroken"])
        paired = state.get("paired", False) or completes_pair or summary["pairs"]
        return {
            "last": summary["last"],
            "waits": chain_length % 2 == 1,
            "paired": paired,
        }

    def holds_last(self, state: dict) -> bool:
        return state.get("waits", False)

    def deadline_ms(self, state: dict) -> int | None:
        if self.evict_after_s is None:
            return None
        return (
            state["last"]["obtained_at"] + self.evict_after_s + _CLOCK_SHIFT_S
        ) * 1_000 + 999

    def _could_pair(self, first: dict, second: dict) -> bool:
        within_max_wait = (
            self.max_wait_s is None
            or second["obtained_at"] - first["obtained_at"] <= self.max_wait_s
        )
        return first["data_type"] != second["data_type"] and within_max_wait


@dataclass(frozen=True)
class PairedBatch:
    """The pairing results of one micro-batch."""

    number: int
    settled: DataFrame
    """The output of `settle_halves` for the batch's halves and the pending halves of the same matches."""
    expired: DataFrame
    """The pending halves that were evicted."""
    paired_before: DataFrame
    """The matches in this batch that were already paired in an earlier batch."""


def start_pairing(
    envelopes: DataFrame,
    run: StreamRun,
    publish: Callable[[PairedBatch], object],
    layout: Layout = FULL_LAYOUT,
    rule: PairingState = PairingState(),
    amendments: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that pairs envelopes in log order. Invalid envelopes go to `quarantine` with a rejection reason.

    An envelope is also quarantined, as `out_of_order`, if an earlier batch contained a higher offset for its match.
    `repair_late_halves` reprocesses those in offset order and corrects the state through `amendments`.

    With eviction enabled, each batch appends the latest `obtained_at` so far to `clock`, and the query reads those ticks
    back to advance its watermark. A query processing a backlog only sees them on its next start, so nothing expires
    mid-run.
    """
    clock_table = OutputTable(envelopes.sparkSession, f"{run.output}/clock")
    ticks = None if rule.evict_after_s is None else clock_table.stream("tick timestamp")

    def process_batch(batch: StatefulBatch) -> None:
        spark = batch.records.sparkSession
        validated = batch.refusing_late(rule)
        halves = validated.filter("reason IS NULL").drop("payload", "reason")
        candidates = (
            halves.unionByName(_select_buffered_halves(batch.before, halves.schema))
            if batch.n_before
            else halves
        )
        paired_before = batch.before.filter(
            "get_json_object(state, '$.paired') = 'true'"
        ).select("match_id")
        quarantine_payload = F.expr(
            "IF(reason = 'out_of_order', coalesce(to_json(result), to_json(timeline)), payload)"
        )
        rejected = get_rejected_envelopes(
            validated.withColumn("payload", quarantine_payload)
        )
        skew_threshold = CROWD if batch.n_records > CROWD else None
        with cached(
            settle_halves(candidates, rule.max_wait_s, skew_threshold), on_disk=True
        ) as settled:
            paired_batch = PairedBatch(
                batch.number,
                settled,
                _select_buffered_halves(batch.expired, halves.schema),
                paired_before,
            )
            run_concurrently(
                spark,
                lambda: publish(paired_batch),
                lambda: OutputTable(spark, f"{run.output}/quarantine").append(
                    rejected, batch.number
                ),
            )
        if ticks is not None and batch.n_records:
            clock_table.append(_advance_clock(halves, clock_table), batch.number)

    return start_stateful(
        run,
        QUERY_NAME,
        reduce_envelopes(envelopes, layout),
        rule,
        process_batch,
        ticks,
        amendments,
    )


def reduce_envelopes(envelopes: DataFrame, layout: Layout = FULL_LAYOUT) -> DataFrame:
    """Validate envelopes, replacing the raw payload of each valid one with its reduced document."""
    validated = filter_timeline_events(validate_envelopes(envelopes, layout))
    return validated.withColumn("payload", F.expr("IF(reason IS NULL, NULL, payload)"))


def read_pending_halves(
    spark: SparkSession, run: StreamRun, layout: Layout = FULL_LAYOUT
) -> DataFrame:
    """Read the pending halves and their documents from the checkpoint of a running or stopped pairing job."""
    empty_halves = reduce_envelopes(
        spark.createDataFrame([], TABLE_SCHEMAS["match_envelopes"]), layout
    )
    return _select_buffered_halves(
        read_states(spark, run, QUERY_NAME, PairingState()),
        empty_halves.drop("payload", "reason").schema,
    )


def read_max_offsets(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the highest processed offset (`reached`) of each match from a pairing job's checkpoint."""
    return read_states(spark, run, QUERY_NAME, PairingState()).selectExpr(
        "match_id", "reached[0] AS reached"
    )


def states_after(settled: DataFrame) -> DataFrame:
    """Compute each match's final state from its full log, in the format used for state amendments."""
    aggregations = aliased(
        last="max_by(struct(*), log_offset)", paired="any(outcome = 'paired')"
    )
    latest_per_match = settled.groupBy("match_id").agg(*aggregations)
    return latest_per_match.selectExpr(
        "last.*", "paired", "last.outcome = 'waiting' AS waits", "last"
    ).selectExpr(
        "match_id",
        f"{PairingState.position} AS reached",
        f"to_json(struct({PairingState.facts} AS last, waits, paired)) AS state",
        "IF(waits, to_json(last), NULL) AS held",
    )


def _select_buffered_halves(states: DataFrame, schema: StructType) -> DataFrame:
    buffered = with_columns_once(
        states.filter("held IS NOT NULL"), half=F.from_json("held", schema)
    )
    return buffered.select(
        *(name if name == "match_id" else f"half.{name}" for name in schema.names)
    )


def _advance_clock(halves: DataFrame, clock_table: OutputTable) -> DataFrame:
    """Return the latest event time so far, at least 1 ms past the last tick so that halves arriving overdue expire too."""
    ticks = halves.selectExpr(
        f"timestamp_seconds(obtained_at + {_CLOCK_SHIFT_S}L) AS tick"
    )
    if previous_batch_ids := clock_table.batches():
        ticks = ticks.union(
            clock_table.read_batch(previous_batch_ids[-1]).selectExpr(
                "timestamp_millis(unix_millis(tick) + 1)"
            )
        )
    return ticks.selectExpr("max(tick) AS tick")
