"""Test that streaming jobs produce the same result regardless of batch boundaries, restarts and crashes."""

import sys
from dataclasses import replace
from datetime import datetime

import pytest

from matchloom.plans.index import discover_queries, load_sql_statements
from matchloom.sources.inputs import read_tables, stream_table
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.streaming.aggregates import keep_monthly_averages, watch_fetch_health
from matchloom.streaming.downloads import plan_backfill
from matchloom.streaming.runner import StreamRun
from matchloom.streaming.topics import read_replica, replicate_topics
from tests.builders import add_file, read_rows, table
from tests.compare import assert_matches_sql, get_final_plan
from tests.odd_tables import make_edge_case_tables

IN_ORDER, OUT_OF_ORDER = (0, 1, 2), (2, 0, 1)

# For each streaming query: the arrival order of each log's three chunks, and the write after which it crashes.
REPLAY_SCENARIOS = {
    "backfill_plan_job": ({"download_requests": OUT_OF_ORDER}, 2),
    "match_fanout_job": ({"match_envelopes": IN_ORDER}, 4),
    "match_hourly_files_job": ({"match_envelopes": IN_ORDER}, 1),
    "stream_pair_expiry": ({"match_envelopes": IN_ORDER}, 2),
    "stream_player_month_stats": ({"match_envelopes": IN_ORDER}, 2),
    "live_pending_halves": ({"match_envelopes": IN_ORDER}, 3),
    "frame_schema_check_job": ({"wire_messages": OUT_OF_ORDER}, 2),
    "stream_task_delivery": (
        {"queue_tasks": OUT_OF_ORDER, "match_envelopes": IN_ORDER},
        1,
    ),
    "stream_fetch_health": ({"fetch_attempts": OUT_OF_ORDER}, 1),
    "stream_play_sessions": ({"player_events": OUT_OF_ORDER}, 1),
    "monthly_average_job": ({"player_events": OUT_OF_ORDER}, 2),
    "latest_status_job": ({"download_statuses": OUT_OF_ORDER}, 1),
}


@pytest.mark.parametrize("name", REPLAY_SCENARIOS)
def test_incremental_runs_with_crash_match_batch_result(
    spark, run, inbox, crash_after, monkeypatch, name
):
    arrival_orders, writes_before_crash = REPLAY_SCENARIOS[name]
    query = discover_queries()[name]
    tables = make_edge_case_tables(seed=2)
    monkeypatch.setattr(sys.modules[query.__module__], "fresh_run", lambda *_: run)
    for static_table in tables.keys() - arrival_orders.keys():
        add_file(inbox, static_table, tables[static_table])

    for step in range(3):
        for table_name, order in arrival_orders.items():
            row_count = len(tables[table_name])
            chunk_index = order[step]
            add_file(
                inbox,
                table_name,
                tables[table_name][
                    chunk_index * row_count // 3 : (chunk_index + 1) * row_count // 3
                ][::-1],
            )
        if step == 1:
            with crash_after(writes_before_crash):
                query(spark, inbox)
        result_df = query(spark, inbox)
    assert_matches_sql(result_df, load_sql_statements()[name], inbox)


def test_replica_is_independent_of_arrival_order(spark, run, inbox, crash_after):
    messages = make_edge_case_tables(seed=5)["wire_messages"]
    for chunk_index in OUT_OF_ORDER:
        add_file(
            inbox, "wire_messages", messages[70 * chunk_index : 70 * chunk_index + 70]
        )
        with crash_after(1):
            replicate_topics(stream_table(spark, inbox, "wire_messages"), run)
        replicate_topics(stream_table(spark, inbox, "wire_messages"), run)
    expected_sql = (
        f"SELECT message_id FROM ({load_sql_statements()['topic_replica_job']})"
    )
    assert_matches_sql(
        read_replica(spark, run.output).select("message_id"), expected_sql, inbox
    )


def test_planner_writes_status_and_windows_per_request(spark, run, odd_dir):
    players_df, listings_df = read_tables(spark, odd_dir, "players", "match_listings")
    plan_backfill(
        stream_table(spark, odd_dir, "download_requests"), players_df, listings_df, run
    )
    statuses_df = read_output(spark, f"{run.output}/statuses").select(
        "request_offset", "user_id", "status"
    )
    assert statuses_df.count() == len(read_rows(odd_dir, "download_requests"))
    statuses_sql = f"SELECT log_offset AS request_offset, user_id, status FROM ({load_sql_statements()['request_statuses']})"
    assert_matches_sql(statuses_df, statuses_sql, odd_dir)
    windows_df = read_output(spark, f"{run.output}/windows").selectExpr(
        "request_offset AS source_id", "start_ts", "queue"
    )
    windows_sql = f"""SELECT source_id, start_ts, queue FROM ({load_sql_statements()["manual_window_job"]})
                  WHERE origin = 'planner'"""
    assert_matches_sql(windows_df, windows_sql, odd_dir)


def test_replayed_plan_reuses_previously_written_statuses(
    spark, run, inbox, crash_after
):
    account_key = {"riot_id": "a#b", "server": "KR"}
    request = {
        **account_key,
        "log_offset": 1,
        "requested_at": datetime(2024, 8, 5),
        "user_id": "u",
    }
    add_file(inbox, "download_requests", [request])

    def run_planner(puuid):
        players_df = table(spark, "players", [{**account_key, "puuid": puuid}])
        listings_df = table(spark, "match_listings", [])
        plan_backfill(
            stream_table(spark, inbox, "download_requests"),
            players_df,
            listings_df,
            run,
        )

    with crash_after(1):
        run_planner("first owner")
    run_planner("next owner")
    for output_name in ("statuses", "windows"):
        assert [
            row.puuid
            for row in read_output(spark, f"{run.output}/{output_name}").collect()
        ] == ["first owner"]


def test_averages_move_between_live_and_history_on_month_rollover(spark, run, inbox):
    event = {"player": "p1", "team_position": "MID", "champion": "c", "metric": 1.0}
    event_times = [datetime(2025, 3, 1), datetime(2025, 4, 1), None]
    add_file(
        inbox,
        "player_events",
        [
            {**event, "log_offset": offset, "event_time": event_time}
            for offset, event_time in enumerate(event_times)
        ],
    )

    def read_months(output_name):
        return [
            row.month
            for row in read_output(spark, f"{run.output}/{output_name}").collect()
        ]

    for live_month, history_month in (("2025-03", "2025-04"), ("2025-04", "2025-03")):
        keep_monthly_averages(
            stream_table(spark, inbox, "player_events"), run, live_month
        )
        assert (read_months("live"), read_months("history")) == (
            [live_month],
            [history_month],
        )
    assert [
        row.reason for row in read_output(spark, f"{run.output}/quarantine").collect()
    ] == ["no_time"]


def test_new_checkpoint_cannot_write_to_existing_outputs(spark, run, odd_dir):
    players_df = stream_table(spark, odd_dir, "players")
    run.process(players_df, "copy", OutputTable(spark, f"{run.output}/players").append)
    with pytest.raises(Exception, match="another checkpoint"):
        StreamRun(run.output, f"{run.checkpoint}-new").process(
            players_df, "copy", lambda batch_df, batch_id: None
        )


def test_job_with_trigger_interval_processes_new_files_until_failure(spark, run, inbox):
    processed_puuids = []

    def process_batch(batch_df, batch_id):
        processed_puuids.append(batch_df.first().puuid)
        if batch_id == 1:
            raise OSError("seen enough")
        add_file(inbox, "players", [{"puuid": "later"}])

    add_file(inbox, "players", [{"puuid": "first"}])
    with pytest.raises(Exception, match="seen enough"):
        replace(run, interval="1 second").process(
            stream_table(spark, inbox, "players"), "watch", process_batch
        )
    assert processed_puuids == ["first", "later"]
    assert spark.streams.active == []


@pytest.mark.parametrize("stateful", [False, True])
def test_micro_batches_keep_aqe_enabled_for_skew_joins(spark, run, odd_dir, stateful):
    players_df = stream_table(spark, odd_dir, "players")
    plans = []
    players_df = players_df.dropDuplicates() if stateful else players_df
    run.process(
        players_df,
        "plan",
        lambda batch_df, _: plans.append(get_final_plan(batch_df.distinct())),
    )
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_fetch_health_includes_late_attempts(spark, run, inbox):
    for task_id, day in enumerate([20, 21, 1]):
        attempt = {
            "task_id": task_id,
            "attempt_no": 1,
            "sent_at": datetime(2025, 3, day),
            "region": "asia",
        }
        add_file(inbox, "fetch_attempts", [attempt])
        watch_fetch_health(stream_table(spark, inbox, "fetch_attempts"), run)
    assert read_output(spark, f"{run.output}/health").count() == 4 * 3
