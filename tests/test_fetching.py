"""Tests for queues, fetching and download statuses, using small synthetic cases with hand-computed results."""

import json
from datetime import datetime, timedelta

from matchloom.jobs.downloads import close_downloads, publish_fetched
from matchloom.operators import fetching, queues, status
from matchloom.operators.documents import parse_usable_halves
from matchloom.operators.pairing import compute_duplicate_download_cost
from matchloom.sources.outputs import read_output
from tests.builders import MATCH, USER, envelope, to_epoch_seconds, result, table
from tests.compare import assert_same_rows

START = to_epoch_seconds("2024-10-02T09:00")
OTHER_USER = USER[:-1] + "2"
DOCUMENT = json.dumps(result())


def at(seconds):
    return datetime(2024, 10, 2, 9) + timedelta(seconds=seconds)


def task(task_id, **columns):
    base_row = {
        "task_id": task_id,
        "pushed_at": at(0),
        "region": "asia",
        "queue_name": "match",
        "origin": "planner",
    }
    return {
        **base_row,
        "user_id": USER,
        "puuid": "p1",
        "match_id": MATCH,
        "data_type": "POSTMATCH",
        **columns,
    }


def attempt(task_id, http_status, attempt_no=1, second=0, **columns):
    base_row = {
        "task_id": task_id,
        "attempt_no": attempt_no,
        "sent_at": at(second),
        "region": "asia",
    }
    return {**base_row, "http_status": http_status, **columns}


def make_statuses_df(spark, records):
    rows = [
        {
            "log_offset": offset,
            "user_id": user,
            "status": state,
            "logged_at": at(second),
            "riot_id": "a#b",
        }
        for offset, (user, state, second) in enumerate(records)
    ]
    return table(spark, "download_statuses", rows)


def test_fetch_outcomes_use_latest_attempt(spark):
    attempts = [
        attempt(1, 500),
        attempt(1, 200, 2),
        attempt(1, 200, 2),
        attempt(2, 404),
        attempt(3, None, 3),
    ]
    attempts += [
        attempt(4, None, 4),
        attempt(5, 408, 4),
        attempt(6, 503, 4),
        attempt(7, 403),
    ]
    attempts += [attempt(8, 429, retry_after="7"), attempt(9, 429, retry_after="7.5")]
    expected = [
        (1, 2, 200, False, None),
        (2, 1, 404, False, "NOT_FOUND"),
        (3, 1, None, True, None),
    ]
    expected += [(4, 1, None, False, "NETWORK_ERROR"), (5, 1, 408, False, "TIMEOUT")]
    expected += [
        (6, 1, 503, False, "RETRIES_EXCEEDED"),
        (7, 1, 403, False, "UNKNOWN_ERROR"),
    ]
    expected += [(8, 1, 429, True, None), (9, 1, 429, False, "UNKNOWN_ERROR")]
    assert_same_rows(
        fetching.fetch_outcomes(table(spark, "fetch_attempts", attempts)).collect(),
        expected,
    )


def test_rate_limit_peak_uses_two_minute_window_with_exclusive_start(spark):
    attempts = [
        attempt(task_id, 200, second=second)
        for task_id, second in enumerate([0, 60, 119, 120, 500])
    ]
    attempts += [
        attempts[0],
        attempt(8, 429, second=900, retry_after="7", limit_type="method"),
    ]
    peaks_df = fetching.rate_limit_peaks(table(spark, "fetch_attempts", attempts))
    assert peaks_df.collect() == [("asia", "2024-10-02", 6, 1, 0, 7, 3)]


def test_builds_request_urls_for_pending_tasks(spark):
    tasks = [
        task(1),
        task(2, data_type="BYTIME"),
        task(3, queue_name="riotId", riot_id="é b#1"),
    ]
    tasks += [
        task(4, queue_name="matchIds", start_ts=5, end_ts=9),
        task(5, region="moon"),
        task(6, taken_at=at(1)),
    ]
    base = "https://asia.game.invalid/"
    assert {
        row.task_id: row.url
        for row in queues.build_request_urls(
            table(spark, "queue_tasks", tasks)
        ).collect()
    } == {
        1: f"{base}lol/match/v5/matches/{MATCH}",
        2: f"{base}lol/match/v5/matches/{MATCH}/timeline",
        3: f"{base}riot/account/v1/accounts/by-riot-id/%C3%A9%20b/1",
        4: f"{base}lol/match/v5/matches/by-puuid/p1/ids?startTime=5&endTime=9&queue=420&type=ranked&start=0&count=100",
        5: None,
    }


def test_worklist_orders_retries_first_then_newest_tasks_per_queue(spark):
    tasks = [
        task(1),
        task(2),
        task(3, pushed_at=at(-5)),
        task(4, queue_name="riotId", pushed_at=at(-9)),
    ]
    tasks += [task(task_id, taken_at=at(0)) for task_id in (5, 6, 7, 8)] + [
        task(9, region="esports")
    ]
    attempts = [
        attempt(task_id, 429, retry_after="30", limit_type=limit_type)
        for task_id, limit_type in ((5, "method"), (6, "service"))
    ]
    attempts += [attempt(7, 500, 3, duration_ms=1), attempt(8, 200), attempt(1, 500)]
    worklist_df = queues.build_fetch_worklist(
        table(spark, "queue_tasks", tasks), table(spark, "fetch_attempts", attempts)
    )
    expected = [
        (6, START),
        (7, START + 5),
        (5, START + 30),
        (4, None),
        (2, None),
        (1, None),
        (3, None),
    ]
    assert sorted(
        (row.place, (row.task_id, row.due_at)) for row in worklist_df.collect()
    ) == list(enumerate(expected, 1))


def test_task_is_redundant_only_if_same_user_has_valid_task_or_download(spark):
    tasks = [task(1, puuid=None), task(2), task(3), task(4, user_id=OTHER_USER)]
    tasks += [
        task(5, match_id="KR_0000000002"),
        task(6, match_id="KR_0000000002", user_id=OTHER_USER),
    ]
    halves_df = parse_usable_halves(
        table(spark, "match_envelopes", [envelope(70, result(), "KR_0000000002")])
    )
    redundant_df = queues.find_redundant_tasks(
        table(spark, "queue_tasks", tasks), halves_df
    ).drop("user_id", "match_id", "data_type")
    assert_same_rows(
        redundant_df.collect(), [(3, "queued", None, 2), (5, "downloaded", 70, None)]
    )


def test_duplicate_download_cost_is_attributed_to_fetching_user(spark):
    downloads = [(USER, DOCUMENT), (OTHER_USER, DOCUMENT), (OTHER_USER, DOCUMENT + " ")]
    downloads += [(USER, DOCUMENT + " "), (USER, "")]
    envelopes = [
        envelope(offset, payload, user_id=user)
        for offset, (user, payload) in enumerate(downloads)
    ]
    cost_df = compute_duplicate_download_cost(
        parse_usable_halves(table(spark, "match_envelopes", envelopes))
    )
    size = len(DOCUMENT)
    assert_same_rows(
        cost_df.collect(),
        [(USER, 2, 1, 0, 0, size + 1), (OTHER_USER, 2, 2, 2, 1, 2 * size + 1)],
    )


def test_envelope_offsets_are_ordered_by_fetch_time(spark, output):
    attempts = [
        attempt(task_id, 200, second=second, body=DOCUMENT)
        for task_id, second in ((1, 9_000), (2, 0.5), (3, 0.25))
    ]
    publish_fetched(
        table(spark, "queue_tasks", map(task, (1, 2, 3))),
        table(spark, "fetch_attempts", attempts),
        output,
    )
    published_df = read_output(spark, f"{output}/envelopes").orderBy("log_offset")
    assert [row.task_id for row in published_df.collect()] == [3, 2, 1]


def test_closes_only_finished_downloads_and_is_idempotent(spark, output):
    history = [
        ("second", "PROCESSING", -90),
        ("second", "COMPLETED", -50),
        ("ended", "PROCESSING", -90),
    ]
    users = (
        "second",
        "listing",
        "lookup",
        "bad body",
        "fetched",
        "delivered",
        "stale copy",
    )
    statuses_df = make_statuses_df(
        spark,
        [
            *history,
            ("ended", "FAILED", 5),
            *((user, "PROCESSING", 0) for user in users),
        ],
    )
    dequeued = {"taken_at": at(1)}
    tasks = [
        task(1, user_id="second", taken_at=at(-60)),
        task(2, user_id="ended", **dequeued),
    ]
    tasks += [
        task(3, user_id="listing", **dequeued),
        task(4, user_id="listing", queue_name="matchIds", match_id=None),
    ]
    tasks += [
        task(5, user_id="lookup", queue_name="riotId", **dequeued),
        task(6, user_id="bad body", **dequeued),
    ]
    tasks += [
        task(7, user_id="fetched", **dequeued),
        task(8, user_id="delivered"),
        task(9, user_id="stale copy"),
    ]
    attempts = [attempt(task_id, 200, body=DOCUMENT) for task_id in (1, 2, 3, 7)]
    attempts += [attempt(5, 404), attempt(6, 200, body=DOCUMENT[:-9])]
    envelopes = [envelope(1, result(), user_id="delivered")]
    envelopes.append(envelope(2, result(), user_id="stale copy", obtained_at=START - 1))
    rows_by_table = {
        "queue_tasks": tasks,
        "fetch_attempts": attempts,
        "match_envelopes": envelopes,
    }
    inputs = [table(spark, name, rows) for name, rows in rows_by_table.items()]

    close_downloads(statuses_df, *inputs, output)
    updated_df = read_output(spark, f"{output}/log")
    new_rows = updated_df.exceptAll(statuses_df).collect()
    assert {row.user_id: (row.status, row.failure_reason) for row in new_rows} == {
        "lookup": ("FAILED", "NOT_FOUND"),
        "bad body": ("FAILED", "UNKNOWN_ERROR"),
        "fetched": ("COMPLETED", None),
        "delivered": ("COMPLETED", None),
    }
    assert sorted(row.log_offset for row in updated_df.collect()) == list(
        range(statuses_df.count() + 4)
    )
    close_downloads(updated_df, *inputs, output)
    assert_same_rows(
        read_output(spark, f"{output}/log").collect(), updated_df.collect()
    )


def test_request_blocking_interval_excludes_start_and_includes_end(spark):
    statuses_df = make_statuses_df(
        spark, [(USER, "PROCESSING", 10), (USER, "COMPLETED", 20)]
    )
    requests = [
        {"log_offset": second, "user_id": USER, "requested_at": at(second)}
        for second in (10, 11, 20, 21)
    ]
    flagged_df = status.block_active_downloads(
        table(spark, "download_requests", requests), statuses_df
    )
    assert {row.log_offset: row.blocked for row in flagged_df.collect()} == {
        10: False,
        11: True,
        20: True,
        21: False,
    }


def test_sessions_span_first_processing_record_to_terminal_status(spark):
    states = [
        "FAILED",
        "PROCESSING",
        "PROCESSING",
        "unknown",
        "COMPLETED",
        "PROCESSING",
    ]
    sessions_df = status.sessionize_downloads(
        make_statuses_df(
            spark, [(USER, state, 2 * i) for i, state in enumerate(states)]
        )
    )
    expected = [(1, 2, 4, "COMPLETED", None, 6_000), (5, 1, None, "OPEN", None, None)]
    assert_same_rows(sessions_df.drop("user_id", "riot_id").collect(), expected)
