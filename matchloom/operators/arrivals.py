"""Pair match halves (result and timeline documents) in arrival order, as the live feeds do.

Each match has at most one pending half. A newer half of the same type replaces it, while one of the other type
completes the pair and clears the state, so a match can be paired again. Every half gets an `outcome`: `paired`,
`replaced`, `waiting`, or `unpaired` if the next half was obtained more than `max_wait_s` later.

Only adjacent records in a match's log can pair. A chain is a run of halves in which each could pair with the previous
one: its first and second pair, then its third and fourth, and so on. An outcome therefore depends only on the adjacent
records and the position in the chain, which window functions compute without a loop or a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.domain import MATCH_QUEUE, RESULT, TIMELINE
from matchloom.functions.columns import aliased
from matchloom.functions.identifiers import region_of, server_of
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.skew import (
    lookup,
    with_row_number,
    offset_block,
    with_running_aggregates,
)
from matchloom.session import materialize, stage

ARRIVAL_COLUMNS = ["match_id", "log_offset", "data_type", "obtained_at"]
MISSING_TYPE = f"IF(data_type = '{RESULT}', '{TIMELINE}', '{RESULT}')"
# Skew threshold: a match with more halves than this is split across tasks.
CROWD = 2_000

_DOCUMENTS = ("result", "timeline")
_PAIR_OFFSETS = (
    f"IF(data_type = '{RESULT}', log_offset, partner_offset) AS result_offset",
    f"IF(data_type = '{TIMELINE}', log_offset, partner_offset) AS timeline_offset",
)


@dataclass(frozen=True)
class _PairingRule:
    """SQL builder for the pairing rule, applied to a `half` struct and its adjacent records."""

    max_wait_s: int | None

    def in_time(self, first: str, second: str) -> str:
        if self.max_wait_s is None:
            return "true"
        return (
            f"bigint({second}.obtained_at) - {first}.obtained_at <= {self.max_wait_s}"
        )

    def could_pair(self, first: str, second: str) -> str:
        return f"({first}.data_type != {second}.data_type AND {self.in_time(first, second)})"

    def chain(self, halves: DataFrame, window: str) -> DataFrame:
        """Add each half's row number (`place`), the first and adjacent records, and the latest chain break position."""
        return halves.selectExpr(
            "*",
            f"row_number() {window} AS place",
            f"first(half) {window} AS head",
            f"lag(half) {window} AS previous",
            f"lead(half) {window} AS following",
        ).selectExpr(
            "*",
            f"max(IF(NOT {self.could_pair('previous', 'half')}, place, NULL)) {window} AS chain_start",
        )

    def verdict(self) -> tuple[str, str]:
        """Return SQL expressions for `outcome` and `partner_offset`, based on the columns added by `chain`."""
        pairs_with_previous = "(place - coalesce(chain_start, 1)) % 2 = 1"
        pairs_with_next = self.could_pair("half", "following")
        return (
            f"""CASE WHEN {pairs_with_previous} OR {pairs_with_next} THEN 'paired'
                     WHEN following IS NULL THEN 'waiting'
                     WHEN {self.in_time("half", "following")} THEN 'replaced'
                     ELSE 'unpaired' END AS outcome""",
            f"""CASE WHEN {pairs_with_previous} THEN previous.log_offset
                     WHEN {pairs_with_next} THEN following.log_offset END AS partner_offset""",
        )


def with_pairing_outcomes(
    halves: DataFrame, max_wait_s: int | None = None
) -> DataFrame:
    """Add each half's `outcome` and `partner_offset`. Pass narrow rows, as the windows shuffle every column.

    To handle skew, the windows are partitioned by offset block, so a match with many duplicates is spread across tasks.
    One summary row per block propagates adjacent records and chain starts across block boundaries.
    """
    rule = _PairingRule(max_wait_s)
    halves_with_block = halves.select(
        "match_id",
        "log_offset",
        *aliased(block=offset_block("log_offset"), half="struct(*)"),
    )
    chained_halves = rule.chain(
        halves_with_block, "OVER (PARTITION BY match_id, block ORDER BY log_offset)"
    )

    block_window = "PARTITION BY match_id ORDER BY block"
    block_boundaries = (
        chained_halves.filter("following IS NULL")
        .selectExpr(
            "*",
            f"sum(place) OVER ({block_window}) - place AS earlier",
            f"lag(half) OVER ({block_window}) AS before_block",
            f"lead(head) OVER ({block_window}) AS after_block",
        )
        .withColumn(
            "head_start",
            F.expr(f"IF({rule.could_pair('before_block', 'head')}, NULL, 1)"),
        )
        .selectExpr(
            "match_id",
            "block",
            "before_block",
            "after_block",
            # Row numbers are relative to this block, so a chain that began in an earlier block starts at 0 or below.
            f"max(earlier + head_start) OVER ({block_window}) - earlier AS last_head_start",
            f"""max(earlier + chain_start) OVER ({block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - earlier
                AS last_inner_start""",
        )
        .filter("before_block IS NOT NULL OR after_block IS NOT NULL")
    )

    merged_chains = chained_halves.join(
        block_boundaries, ["match_id", "block"], "left"
    ).selectExpr(
        "half",
        "place",
        "coalesce(previous, before_block) AS previous",
        "coalesce(following, after_block) AS following",
        "greatest(chain_start, last_head_start, last_inner_start) AS chain_start",
    )
    return merged_chains.selectExpr("half.*", *rule.verdict())


def settle_halves(
    halves: DataFrame, max_wait_s: int | None = None, crowd: int | None = CROWD
) -> DataFrame:
    """Add outcomes as in `with_pairing_outcomes` and merge each pair into its second half's row, with both documents.

    Most matches are paired in a single window, so their documents are shuffled once. Only skewed matches, those with
    more than `crowd` halves, are paired by block and then joined back to their documents. `halves` is scanned more than
    once unless `crowd` is None, which skips skew detection for inputs known to be small.
    """
    if crowd is None:
        return _pair_by_match(halves, max_wait_s)
    skewed_keys = (
        halves.groupBy("match_id")
        .count()
        .filter(F.col("count") > crowd)
        .select("match_id")
    )
    if skewed_keys.isEmpty():
        return _pair_by_match(halves, max_wait_s)
    skewed_keys = stage(skewed_keys)
    regular_halves, skewed_halves = (
        lookup(halves, skewed_keys, "match_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _pair_by_match(regular_halves, max_wait_s).unionByName(
        _pair_by_block(skewed_halves, max_wait_s)
    )


def _pair_by_match(halves: DataFrame, max_wait_s: int | None) -> DataFrame:
    rule = _PairingRule(max_wait_s)
    match_window = "OVER (PARTITION BY match_id ORDER BY log_offset)"
    chained_halves = rule.chain(
        halves.withColumn("half", F.struct(*ARRIVAL_COLUMNS)), match_window
    )
    return _merge_pairs(
        chained_halves.selectExpr(*halves.columns, *rule.verdict()), match_window
    )


def _pair_by_block(halves: DataFrame, max_wait_s: int | None) -> DataFrame:
    halves_with_outcomes = with_pairing_outcomes(
        halves.select(*ARRIVAL_COLUMNS), max_wait_s
    )
    pair_window = (
        "OVER (PARTITION BY greatest(log_offset, partner_offset) ORDER BY log_offset)"
    )
    # Force a sort-merge join: both sides grow with the skew, but duplicates compress in Parquet and look broadcastable.
    outcomes = halves_with_outcomes.select(
        "log_offset", "outcome", "partner_offset"
    ).hint("merge")
    return _merge_pairs(halves.join(outcomes, "log_offset"), pair_window)


def _merge_pairs(halves_with_outcomes: DataFrame, window: str) -> DataFrame:
    """Copy the document from each pair's first half to its second (the next row in the window) and drop the first."""
    document_columns = {
        name: F.expr(
            f"coalesce({name}, IF(partner_offset < log_offset, lag({name}) {window}, NULL))"
        )
        for name in _DOCUMENTS
    }
    return halves_with_outcomes.withColumns(document_columns).filter(
        "partner_offset IS NULL OR partner_offset < log_offset"
    )


def get_emitted_pairs(pairing_results: DataFrame) -> DataFrame:
    """Return the completed pairs from `settle_halves`. `pair_offset` and `obtained_at` come from the second half."""
    return pairing_results.filter("outcome = 'paired'").selectExpr(
        "match_id",
        "log_offset AS pair_offset",
        "obtained_at",
        *_PAIR_OFFSETS,
        *_DOCUMENTS,
    )


def build_refetch_tasks(halves: DataFrame) -> DataFrame:
    """Build a task to fetch each unpaired half's missing document. `source_offset` is the unpaired half's offset."""
    return halves.select(
        *aliased(
            source_offset="log_offset",
            region=region_of(server_of("match_id")),
            queue_name=F.lit(MATCH_QUEUE),
        ),
        "user_id",
        "puuid",
        "match_id",
        *aliased(data_type=MISSING_TYPE),
    )


def replay_pairs(halves: DataFrame) -> DataFrame:
    """Replay a full log and return the offsets of the emitted pairs, numbered per match."""
    outcomes = with_pairing_outcomes(
        halves.select("match_id", "log_offset", "data_type")
    )
    pairs = materialize(
        outcomes.filter("partner_offset < log_offset").selectExpr(
            "match_id", *_PAIR_OFFSETS
        )
    )
    numbered_pairs = with_row_number(
        pairs, ["match_id"], ["result_offset"], offset_block("result_offset"), "pair_no"
    )
    return numbered_pairs.select(
        "match_id", "pair_no", "result_offset", "timeline_offset"
    )


def pending_halves(envelopes: DataFrame) -> DataFrame:
    """Return each match's pending half at the end of the log, with its wait time as of the latest `obtained_at`."""
    pending_df = with_pairing_outcomes(
        parse_usable_halves(envelopes).select(*ARRIVAL_COLUMNS, "user_id")
    ).filter("outcome = 'waiting'")
    return report_pending_halves(pending_df, envelopes)


def report_pending_halves(pending_df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Report each pending half's missing data type and its wait time as of the latest `obtained_at` in `envelopes`."""
    latest_obtained_at = envelopes.agg(F.max("obtained_at").cast("bigint")).scalar()
    return pending_df.select(
        "match_id",
        *aliased(held_type="data_type", missing_type=MISSING_TYPE),
        "log_offset",
        "user_id",
        (latest_obtained_at - F.col("obtained_at")).alias("waiting_s"),
    )


def find_out_of_order_halves(halves: DataFrame) -> DataFrame:
    """Return the offsets of halves obtained later than a higher-offset half of the same match.

    These records arrive late when the log is delivered in fetch order.
    """
    reversed_halves = materialize(
        halves.selectExpr(
            "match_id", "log_offset", "obtained_at", "~log_offset AS from_end"
        )
    )
    min_obtained_at = (F.min, "obtained_at")
    running_min_df = with_running_aggregates(
        reversed_halves,
        ["match_id"],
        ["from_end"],
        offset_block("from_end"),
        soonest=min_obtained_at,
    )
    return running_min_df.filter("soonest < obtained_at").select("log_offset")
