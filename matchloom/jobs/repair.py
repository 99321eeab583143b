"""Corrections to the archive and feeds for envelopes that reached the pairing stream out of order.

A late half can change every subsequent pair of its match, so the stream only quarantines it. Published records are never
rewritten, since consumers have already read them. Instead, each feed has a corrections log that they can also consume.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.operators.arrivals import get_emitted_pairs, settle_halves
from matchloom.operators.documents import (
    FULL_LAYOUT,
    Layout,
    filter_timeline_events,
    parse_usable_halves,
)
from matchloom.operators.feeds import PAIR_KEY, build_pair_records
from matchloom.operators.match_stats import PLAYER_METRICS, enrich_participants
from matchloom.operators.skew import fits_broadcast, lookup
from matchloom.session import cached, run_concurrently, scratch, stage
from matchloom.sources.outputs import DOCUMENTS_PER_GROUP, OutputTable, read_output
from matchloom.streaming.halves import read_max_offsets, states_after
from matchloom.streaming.runner import StreamRun


def repair_late_halves(
    envelopes: DataFrame,
    run: StreamRun,
    game_key: str = "team",
    layout: Layout = FULL_LAYOUT,
    metrics: Mapping[str, str] = PLAYER_METRICS,
) -> None:
    """Replay pairing for matches with late envelopes and append fixes for `fan_out` output to `corrections/<feed>`.

    `envelopes` is the stored log; the other arguments are the same as for `fan_out`. A correction is a feed record with
    an `action` (`retracted` or `added`) and a `repair` sequence number. `read_feed` applies the corrections.

    Matches are replayed only up to the offsets in the stream's committed state, so the stream can keep running. Each
    feed is diffed against its current contents, so a repeated or interrupted repair never duplicates or loses records.
    Finally, each match's corrected state is written to `repaired`. The stream loads it from there, and later repairs
    skip the match until it receives another envelope.
    """
    spark = envelopes.sparkSession
    repaired_table = _repaired_table(envelopes.sparkSession, run.output)
    late = read_output(spark, f"{run.output}/quarantine").filter(
        "reason = 'out_of_order'"
    )
    affected_matches = read_max_offsets(spark, run).join(
        late.groupBy("match_id").agg(*aliased(n_late="count(*)")), "match_id"
    )
    if previous_batches := repaired_table.batches():
        already_repaired = repaired_table.read().selectExpr(
            "match_id", "reached[0] AS reached", "n_late"
        )
        affected_matches = affected_matches.join(
            already_repaired, already_repaired.columns, "left_anti"
        )

    with scratch(spark):
        affected_matches = stage(affected_matches)
        affected_matches = (
            F.broadcast(affected_matches)
            if fits_broadcast(affected_matches)
            else affected_matches
        )

        def filter_affected(
            rows: DataFrame, join_key: str, offset_column: str
        ) -> DataFrame:
            joined = lookup(
                rows,
                affected_matches.withColumnRenamed("match_id", join_key),
                join_key,
                "inner",
            )
            return joined.filter(f"{offset_column} <= reached").select(*rows.columns)

        def append_corrections(feed: str, expected: DataFrame) -> None:
            current = filter_affected(
                read_feed(spark, run.output, feed), "matchId", "pair_offset"
            )
            retracted = current.join(expected, PAIR_KEY, "left_anti").withColumn(
                "action", F.lit("retracted")
            )
            added = expected.join(current, PAIR_KEY, "left_anti").withColumn(
                "action", F.lit("added")
            )
            corrections = corrections_table(spark, run.output, feed)
            repair_id = max(corrections.batches(), default=-1) + 1
            corrections.append(
                retracted.unionByName(added).withColumn("repair", F.lit(repair_id)),
                repair_id,
            )

        halves = filter_timeline_events(
            parse_usable_halves(
                filter_affected(envelopes, "match_id", "log_offset"), layout
            )
        ).drop("payload")
        settled = stage(settle_halves(stage(halves)))
        with cached(enrich_participants(get_emitted_pairs(settled), metrics)) as pairs:
            run_concurrently(
                spark,
                *(
                    partial(append_corrections, *feed)
                    for feed in build_pair_records(pairs, game_key).items()
                ),
            )
        states = states_after(settled).join(
            affected_matches.drop("reached"), "match_id"
        )
        repaired_table.append(
            states.withColumn("revision", F.lit(max(previous_batches, default=-1) + 1))
        )


def stream_repaired_states(spark: SparkSession, output: str) -> DataFrame:
    """Read repaired match states as a stream of state corrections for the pairing stream."""
    schema = "match_id string, revision int, reached array<bigint>, state string, held string"
    return _repaired_table(spark, output).stream(schema)


def corrections_table(spark: SparkSession, output: str, feed: str) -> OutputTable:
    """Return the table that stores a feed's corrections log."""
    return OutputTable(
        spark, f"{output}/corrections/{feed}", rows_per_group=DOCUMENTS_PER_GROUP
    )


def read_feed(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """Read the `archive`, `player`, `team` or `game` feed with the latest correction for each pair applied."""
    published = read_output(spark, f"{output}/{feed}")
    corrections = corrections_table(spark, output, feed)
    if not corrections.batches():
        return published
    latest = (
        corrections.read()
        .groupBy(*PAIR_KEY)
        .agg(*aliased(last="max_by(struct(*), repair)"))
    )
    added = (
        latest.select("last.*").filter("action = 'added'").select(*published.columns)
    )
    return added.unionByName(
        published.join(latest.select(*PAIR_KEY), PAIR_KEY, "left_anti")
    )


def _repaired_table(spark: SparkSession, output: str) -> OutputTable:
    return OutputTable(spark, f"{output}/repaired", rows_per_group=DOCUMENTS_PER_GROUP)
