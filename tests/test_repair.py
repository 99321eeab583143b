"""Test repairing the archive and feeds after late-arriving envelopes."""

import json
from random import Random

import pytest

from matchloom.cli import main
from matchloom.jobs.repair import corrections_table, read_feed, repair_late_halves
from matchloom.operators.feeds import PAIR_KEY
from matchloom.plans.index import load_sql_statements
from matchloom.sources.inputs import read_table, stream_table
from matchloom.sources.outputs import read_output
from matchloom.streaming.halves import read_pending_halves, states_after
from matchloom.streaming.pairing import fan_out
from tests.builders import add_file, envelope, result, timeline
from tests.compare import assert_matches_sql
from tests.odd_tables import make_edge_case_tables

FEEDS = ("archive", "player", "team", "game")


@pytest.fixture
def deliver(spark, run, inbox):
    def ingest_envelopes(*envelopes):
        add_file(inbox, "match_envelopes", envelopes)
        fan_out(stream_table(spark, inbox, "match_envelopes"), run)

    return ingest_envelopes


@pytest.fixture
def repair(spark, run, inbox):
    return lambda: repair_late_halves(read_table(spark, inbox, "match_envelopes"), run)


def read_feed_pairs(spark, run, feed):
    return sorted(read_feed(spark, run.output, feed).select(*PAIR_KEY).collect())


def read_corrections(spark, run, feed):
    return sorted(
        corrections_table(spark, run.output, feed)
        .read()
        .select("repair", "action", *PAIR_KEY)
        .collect()
    )


def test_late_result_with_earlier_offset_replaces_paired_result(
    spark, run, deliver, repair, crash_after
):
    deliver(
        envelope(1, result()),
        envelope(3, timeline()),
        envelope(4, result(), "b"),
        envelope(5, timeline(), "b"),
    )
    deliver(envelope(2, result(lambda slot: {"kills": 7})))
    with crash_after(2):
        repair()
    repair()
    repair()
    for feed in FEEDS:
        assert read_feed_pairs(spark, run, feed) == [(2, 3), (4, 5)]
        assert [row[1:] for row in read_corrections(spark, run, feed)] == [
            ("added", 2, 3),
            ("retracted", 1, 3),
        ]
    game_corrections = corrections_table(spark, run.output, "game").read().collect()
    assert {
        row.action: json.loads(row.data)["team"]["kills"] for row in game_corrections
    } == {"retracted": 20, "added": 70}
    assert read_output(spark, f"{run.output}/repaired").count() == 1


def test_retracted_pair_can_be_restored(spark, run, deliver, repair):
    deliver(envelope(3, result()), envelope(4, timeline()))
    for late_envelope in (envelope(2, timeline()), envelope(1, result())):
        deliver(late_envelope)
        repair()
    assert read_corrections(spark, run, "team") == [
        (0, "added", 3, 2),
        (0, "retracted", 3, 4),
        (1, "added", 1, 2),
        (1, "added", 3, 4),
        (1, "retracted", 3, 2),
    ]
    assert read_feed_pairs(spark, run, "team") == [(1, 2), (3, 4)]


def test_repair_stops_at_last_processed_offset_and_updates_stream_state(
    spark, run, inbox, deliver
):
    deliver(
        envelope(2, timeline()),
        envelope(12, result(), "b"),
        envelope(13, timeline({9: [1] * 10}), "b"),
    )
    deliver(envelope(1, result()), envelope(11, timeline(), "b"))
    add_file(
        inbox, "match_envelopes", [envelope(23, result()), envelope(24, timeline())]
    )
    main(
        [
            "repair-feeds",
            "--data",
            inbox,
            "--output",
            run.output,
            "--checkpoint",
            run.checkpoint,
        ]
    )
    assert read_feed_pairs(spark, run, "archive") == [(1, 2), (12, 11)]
    deliver()
    assert read_feed_pairs(spark, run, "archive") == [(1, 2), (12, 11), (23, 24)]
    assert read_pending_halves(spark, run).select(
        "log_offset", "timeline.frames.t"
    ).collect() == [(13, [9])]


def test_next_repair_corrects_race_with_concurrent_stream(
    spark, run, deliver, repair, monkeypatch
):
    def advance_stream_and_get_states(settled_df):
        deliver(envelope(3, result()), envelope(4, timeline()))
        return states_after(settled_df)

    deliver(envelope(2, timeline()))
    deliver(envelope(1, result()))
    with monkeypatch.context() as patch:
        patch.setattr(
            "matchloom.jobs.repair.states_after", advance_stream_and_get_states
        )
        repair()
    deliver()
    assert read_feed_pairs(spark, run, "player") == [(1, 2), (3, 2)]
    assert [row.log_offset for row in read_pending_halves(spark, run).collect()] == [4]
    repair()
    assert read_feed_pairs(spark, run, "player") == [(1, 2), (3, 4)]


def test_out_of_order_log_matches_replay_after_repair(
    spark, run, inbox, deliver, repair
):
    envelopes = make_edge_case_tables(seed=6)["match_envelopes"]
    Random(2).shuffle(envelopes)
    for batch_index in range(3):
        deliver(*envelopes[batch_index::3])
        if batch_index:
            repair()
    replay_sql = f"SELECT result_offset, timeline_offset FROM ({load_sql_statements()['pair_replay']})"
    for feed in FEEDS:
        assert_matches_sql(
            read_feed(spark, run.output, feed).select(*PAIR_KEY), replay_sql, inbox
        )
