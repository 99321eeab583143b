"""Streaming admission control that limits each user to one download at a time.

The gate is stateful: Spark's state store holds the request that opened each user's download, so a duplicate request
is blocked even before the first has logged a status. A user's state is evicted when their download closes, so state
size scales with the number of active downloads rather than the total number of users seen.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.periods import parse_month
from matchloom.operators import backfill
from matchloom.operators.gate import (
    GATE_BLOCK,
    GATE_ORDER,
    apply_request_gate,
    union_gate_events,
)
from matchloom.operators.skew import filter_by_keys
from matchloom.session import cached, run_concurrently
from matchloom.sources.outputs import OutputTable
from matchloom.streaming.downloads import write_plan
from matchloom.streaming.runner import StreamRun
from matchloom.streaming.state import (
    StateReducer,
    StatefulBatch,
    read_states,
    start_stateful,
)

QUERY_NAME = "gate"


class OpenDownload(StateReducer):
    """Track each user's open download, storing the offset of the request that started it in `opened_by`.

    The state depends only on the last terminal status and the first subsequent request with a resolved account.
    """

    key = "user_id"
    takes_part = "closes OR puuid IS NOT NULL"
    position = f"array({', '.join(f'bigint({name})' for name in GATE_ORDER)})"
    block = GATE_BLOCK
    facts = "struct(closes, log_offset)"
    refuses_late = False

    def summarise(self, events: list[dict]) -> dict:
        open_idx = max(
            (idx + 1 for idx, event in enumerate(events) if event["closes"]), default=0
        )
        return {
            "closes": open_idx > 0,
            "opened_by": (
                events[open_idx]["log_offset"] if open_idx < len(events) else None
            ),
        }

    def advance(self, state: dict, summary: dict) -> dict:
        stays_open = state.get("opened_by") is not None and not summary["closes"]
        return state if stays_open else {"opened_by": summary["opened_by"]}

    def forgets(self, state: dict) -> bool:
        return state.get("opened_by") is None


def gate_downloads(
    requests: DataFrame,
    statuses: DataFrame,
    players: DataFrame,
    listings: DataFrame,
    match_status: DataFrame,
    run: StreamRun,
    lower_month: str = backfill.LOWER_MONTH,
    include_lower_month: bool = False,
) -> None:
    """Plan a request only if its user has no open download. A COMPLETED or FAILED status closes the download.

    Rejected requests go to `blocked`, with the blocking request in `blocked_by`, and finished downloads go to `closed`.
    Admitted requests are planned as in `plan_backfill`, skipping matches already in the catalog.

    The two streams are merged and processed in time order. Late records are applied on arrival and never change
    earlier decisions. An upstream query resolves accounts and appends to `arrivals`, so replaying a batch of the gate
    query is deterministic even if `players` has changed.
    """
    parse_month(lower_month)
    spark = requests.sparkSession
    events = union_gate_events(requests, statuses)
    arrivals_table = OutputTable(spark, f"{run.output}/arrivals")

    def resolve_accounts(batch_df: DataFrame, batch: int) -> None:
        matching_players = filter_by_keys(
            players, batch_df.select("riot_id").distinct(), optional=True
        )
        arrivals_table.append(
            backfill.resolve_requests(batch_df, matching_players), batch
        )

    def process_batch(batch: StatefulBatch) -> None:
        with cached(
            apply_request_gate(batch.records, _open_downloads(batch.before))
        ) as decisions:
            rejection_cols = ["blocked_by", "'download_in_progress' AS reason"]
            blocked = decisions.filter("outcome = 'blocked'").selectExpr(
                *requests.columns, *rejection_cols
            )
            closed = decisions.filter("outcome = 'closed'").selectExpr(
                "user_id", "opened_by", "log_offset AS closed_by"
            )
            admitted = decisions.filter("outcome IN ('planned', 'not_found')").select(
                *batch.records.columns
            )
            plan_args = (
                listings,
                match_status,
                run.output,
                batch.number,
                lower_month,
                include_lower_month,
            )
            run_concurrently(
                decisions.sparkSession,
                lambda: OutputTable(spark, f"{run.output}/blocked").append(
                    blocked, batch.number
                ),
                lambda: OutputTable(spark, f"{run.output}/closed").append(
                    closed, batch.number
                ),
                lambda: write_plan(admitted.drop("time", "closes"), *plan_args),
            )

    resolved = arrivals_table.stream(backfill.resolve_requests(events, players).schema)
    run.chain(
        partial(run.start_batches, events, "accounts", resolve_accounts),
        partial(
            start_stateful, run, QUERY_NAME, resolved, OpenDownload(), process_batch
        ),
    )


def read_open_downloads(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the `user_id` and `opened_by` request offset of each open download from the gate's checkpoint."""
    return _open_downloads(read_states(spark, run, QUERY_NAME, OpenDownload()))


def _open_downloads(states: DataFrame) -> DataFrame:
    return states.selectExpr(
        "user_id", "bigint(get_json_object(state, '$.opened_by')) AS opened_by"
    ).dropna()
