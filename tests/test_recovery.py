"""Test backfilling coverage gaps and requeuing lost fetches. All users and accounts are synthetic."""

from datetime import datetime, timedelta

from matchloom.jobs.recovery import plan_catch_up, recover_lost_tasks
from matchloom.sources.outputs import read_output
from tests.builders import USER, envelope, to_epoch_seconds, result, table

NOW = datetime(2024, 9, 20)
AUGUST, SEPTEMBER, OCTOBER = (
    to_epoch_seconds(f"2024-{month:02}-01") for month in (8, 9, 10)
)
TASK = {
    "pushed_at": datetime(2024, 9, 1),
    "region": "asia",
    "origin": "planner",
    "user_id": USER,
    "puuid": "p1",
}


def run_and_assert_idempotent(spark, output, job, tasks):
    """Assert that a job preserves existing tasks and adds none on a rerun. Return the tasks added by the first run."""
    input_df = table(
        spark,
        "queue_tasks",
        [{**TASK, "task_id": task_id, **task} for task_id, task in enumerate(tasks)],
    )
    job(input_df)
    added_df, queue_df = (
        read_output(spark, f"{output}/{name}") for name in ("added", "queue")
    )
    assert input_df.exceptAll(queue_df).isEmpty()
    assert sorted(row.task_id for row in queue_df.collect()) == list(
        range(len(tasks) + added_df.count())
    )
    assert {
        (row.taken_at, row.origin) for row in queue_df.exceptAll(input_df).collect()
    } == {(None, "planner")}
    job(queue_df)
    assert read_output(spark, f"{output}/added").isEmpty()
    return added_df


def test_catch_up_enqueues_only_coverage_gaps(spark, output):
    def make_window_task(start, end, **overrides):
        return {"queue_name": "matchIds", "start_ts": start, "end_ts": end, **overrides}

    tasks = [
        make_window_task(SEPTEMBER - 50, 2**62, taken_at=NOW),
        make_window_task(AUGUST, OCTOBER, taken_at=NOW),
        make_window_task(0, AUGUST + 9),
        make_window_task(AUGUST + 5, AUGUST + 6),
        make_window_task(AUGUST + 11, AUGUST + 20),
        make_window_task(AUGUST + 21, AUGUST + 30),
        make_window_task(AUGUST + 99, AUGUST + 40),
        make_window_task(AUGUST, OCTOBER, region="europe"),
        make_window_task(AUGUST, OCTOBER, user_id="not a uuid"),
        make_window_task(AUGUST, OCTOBER, taken_at=NOW),
    ]
    sent_at = datetime(2024, 9, 1, 0, 0, 7, 900_000)
    responses = [(0, 1, 500), (0, 2, 200), (1, 1, 200), (1, 2, 404)]
    attempts = [
        dict(zip(("task_id", "attempt_no", "http_status"), response), sent_at=sent_at)
        for response in responses
    ]
    accounts = [
        ("p1", USER, "KR"),
        ("p2", "not a uuid", "RU"),
        ("p3", USER, "nowhere"),
        ("p4", None, "KR"),
    ]
    players = [
        dict(zip(("puuid", "user_id", "server"), account), registered=True)
        for account in accounts
    ]

    def run_job(queue_df):
        plan_catch_up(
            table(spark, "players", players),
            queue_df,
            table(spark, "fetch_attempts", attempts),
            output,
            NOW,
        )

    added_df = run_and_assert_idempotent(spark, output, run_job, tasks).select(
        "puuid", "start_ts", "end_ts", "region"
    )
    assert sorted(added_df.collect()) == [
        ("p1", AUGUST + 10, AUGUST + 10, "asia"),
        ("p1", AUGUST + 31, SEPTEMBER - 51, "asia"),
        ("p1", SEPTEMBER + 8, OCTOBER - 1, "asia"),
        ("p2", AUGUST, SEPTEMBER - 1, "europe"),
        ("p2", SEPTEMBER, OCTOBER - 1, "europe"),
    ]
    assert [
        row.puuid for row in read_output(spark, f"{output}/unroutable").collect()
    ] == ["p3"]


def test_recovery_requeues_only_lost_fetches(spark, output):
    def make_fetch_task(match_number, age_s=3_600, **overrides):
        taken_at = None if age_s is None else NOW - timedelta(seconds=age_s)
        fetch_key = {"match_id": f"KR_{match_number:010}", "data_type": "POSTMATCH"}
        return {"queue_name": "match", **fetch_key, "taken_at": taken_at, **overrides}

    tasks = [
        make_fetch_task(0),
        make_fetch_task(1),
        make_fetch_task(1, 9_000, region="sea", puuid="p2"),
        make_fetch_task(2, 3_599),
        make_fetch_task(3),
        make_fetch_task(3, None),
    ]
    tasks += [
        make_fetch_task(4),
        make_fetch_task(5),
        make_fetch_task(6),
        make_fetch_task(7, region="esports"),
    ]
    attempts_df = table(
        spark, "fetch_attempts", [{"task_id": 0, "attempt_no": 1, "http_status": 500}]
    )
    envelopes = [
        envelope(1, result(), "KR_0000000004"),
        envelope(2, result(), "KR_0000000005", user_id="someone else"),
        envelope(3, "made-up, broken payload", "KR_0000000006"),
    ]

    def run_job(queue_df):
        recover_lost_tasks(
            queue_df,
            attempts_df,
            table(spark, "match_envelopes", envelopes),
            output,
            NOW,
        )

    added_df = run_and_assert_idempotent(spark, output, run_job, tasks).select(
        "match_id", "source_task_id", "region", "puuid"
    )
    assert sorted(added_df.collect()) == [
        ("KR_0000000001", 2, "sea", "p2"),
        ("KR_0000000005", 7, "asia", "p1"),
        ("KR_0000000006", 8, "asia", "p1"),
    ]
