"""Tests for the stateful pairing stream: pending halves, restarts, hot keys, eviction and the hourly file sink."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchloom.domain import DATA_TYPES, RESULT, TIMELINE
from matchloom.plans.index import load_sql_statements
from matchloom.sources.inputs import read_table, stream_table
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.streaming import halves, pairing, state
from matchloom.streaming.halves import (
    PairingState,
    read_max_offsets,
    read_pending_halves,
)
from matchloom.streaming.pairing import log_pairs, write_hourly_files
from matchloom.streaming.runner import await_all
from matchloom.streaming.state import StateReducer, read_states, start_stateful
from tests.builders import (
    MATCH,
    USER,
    add_file,
    envelope,
    to_epoch_seconds,
    result,
    timeline,
)
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan
from tests.odd_tables import make_edge_case_tables

REPLAYED_PAIRS = f"SELECT result_offset, timeline_offset FROM ({load_sql_statements()['pair_replay']})"
FACTS = st.fixed_dictionaries(
    {"data_type": st.sampled_from(DATA_TYPES), "obtained_at": st.integers(0, 3)}
)


@pytest.fixture
def deliver(spark, run, inbox):
    """Return a function that writes envelope files and runs `log_pairs`, in one micro-batch by default."""

    def write_and_process(*files, files_per_batch=None, **options):
        for envelopes in files:
            add_file(inbox, "match_envelopes", envelopes)
            # The file source orders files by modification time, so keep the timestamps distinct.
            time.sleep(0.02)
        log_pairs(
            stream_table(spark, inbox, "match_envelopes", files_per_batch),
            run,
            **options,
        )

    return write_and_process


@pytest.fixture
def written(spark, run):
    return lambda name, *columns: read_output(spark, f"{run.output}/{name}").select(
        *columns
    )


def offsets(df):
    return sorted(row.log_offset for row in df.collect())


@given(
    st.lists(st.lists(FACTS, min_size=1, max_size=6), min_size=1, max_size=5),
    st.sampled_from([None, 1]),
)
def test_state_matches_two_slot_reference_for_any_chunking(chunks, max_wait_s):
    slots, paired = {}, False
    for half in (half for chunk in chunks for half in chunk):
        slots = {
            data_type: ts
            for data_type, ts in slots.items()
            if max_wait_s is None or half["obtained_at"] - ts <= max_wait_s
        }
        slots[half["data_type"]] = half["obtained_at"]
        if len(slots) == 2:
            slots, paired = {}, True
    reducer = PairingState(max_wait_s)
    final_state = reduce(reducer.advance, map(reducer.summarise, chunks), {})
    assert final_state == {
        "last": chunks[-1][-1],
        "waits": bool(slots),
        "paired": paired,
    }


def test_state_store_retains_document_of_pending_half(spark, run, deliver, written):
    deliver([envelope(1, result(durationS=77)), envelope(2, "made-up, broken payload")])
    assert read_pending_halves(spark, run).select(
        "match_id", "result.durationS"
    ).collect() == [(MATCH, 77)]
    deliver([envelope(3, timeline())])
    assert written(
        "pairs", "result_offset", "timeline_offset", "result.durationS"
    ).collect() == [(1, 3, 77)]
    assert read_pending_halves(spark, run).isEmpty()
    assert written("quarantine", "payload", "reason").collect() == [
        ("made-up, broken payload", "bad_json")
    ]
    assert {path.name for path in Path(run.output).glob("*/")} == {
        "pairs",
        "released",
        "quarantine",
    }


def test_interleaved_files_pair_in_offset_order(deliver, written):
    second_file = [
        envelope(2, result()),
        envelope(3, timeline()),
        envelope(5, result()),
    ]
    deliver([envelope(1, result()), envelope(4, timeline())], second_file)
    assert_same_rows(
        written("pairs", "result_offset", "timeline_offset").collect(), [(2, 3), (5, 4)]
    )


@pytest.mark.parametrize("stretch_records", [0, 2])
def test_unordered_backlog_matches_batch_replay_after_crash(
    deliver, written, inbox, crash_after, monkeypatch, stretch_records
):
    monkeypatch.setattr(state, "STRETCH_RECORDS", stretch_records)
    monkeypatch.setattr(halves, "CROWD", 10)
    log = make_edge_case_tables(seed=4 + stretch_records)["match_envelopes"]
    first_batch, second_batch = (
        Random(1).sample(part, len(part)) for part in (log[:131], log[131:])
    )
    deliver(first_batch[::2], first_batch[1::2])
    with crash_after(2):
        deliver(second_batch[::2], second_batch[1::2])
    deliver()
    assert_matches_sql(
        written("pairs", "result_offset", "timeline_offset"), REPLAYED_PAIRS, inbox
    )


def test_hot_key_is_preaggregated_before_state_update_and_computed_once(
    spark, run, inbox
):
    class CountReducer(StateReducer):
        key, takes_part = "key", "true"

        def summarise(self, records):
            return len(records)

        def advance(self, prev_state, summary):
            return {
                "records": prev_state.get("records", 0) + summary,
                "summaries": prev_state.get("summaries", 0) + 1,
            }

    spark.range(10**8, 10**8 + 90_000, 1, 3).selectExpr(
        "'hot' AS key", "id AS log_offset"
    ).write.parquet(inbox)
    hot_key_df = spark.readStream.schema("key string, log_offset long").parquet(inbox)
    row_counts = []

    def count_rows_per_partition(batch):
        row_counts.extend(
            row["count"]
            for row in batch.records.groupBy(F.spark_partition_id()).count().collect()
        )

    await_all(
        query := start_stateful(
            run, "tally", hot_key_df, CountReducer(), count_rows_per_partition
        )
    )
    assert json.loads(
        read_states(spark, run, "tally", CountReducer()).first().state
    ) == {"records": 90_000, "summaries": 9}
    assert len(row_counts) == 3
    assert query.lastProgress.numInputRows == 90_000


def test_batch_recomputed_after_cache_loss_updates_state_once(
    spark, run, deliver, written
):
    def drop_cache_and_settle(halves_df, *args, original_settle=halves.settle_halves):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        return original_settle(halves_df, *args)

    deliver([envelope(1, result())])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(halves, "settle_halves", drop_cache_and_settle)
        deliver([envelope(2, timeline()), envelope(3, timeline())])
    assert written("pairs", "result_offset", "timeline_offset").collect() == [(1, 2)]
    assert written("quarantine", "reason").isEmpty()
    assert offsets(read_pending_halves(spark, run)) == [3]


def test_batch_lineage_excludes_state_store(spark, run, inbox):
    def record_lineage(batch):
        for df in (batch.records, batch.before, batch.expired):
            lineages.append(df._jdf.queryExecution().toRdd().toDebugString())

    lineages = []
    add_file(inbox, "match_envelopes", [envelope(1, result())])
    records_df = halves.reduce_envelopes(stream_table(spark, inbox, "match_envelopes"))
    await_all(
        start_stateful(run, "descent", records_df, PairingState(), record_lineage)
    )
    assert ["StateStoreRDD" in lineage for lineage in lineages] == [False] * 3


def test_hot_key_halves_join_outcomes_without_broadcast(spark, inbox):
    add_file(
        inbox,
        "match_envelopes",
        [envelope(n, timeline() if n % 2 else result()) for n in range(8)],
    )
    hot_key_df = halves.reduce_envelopes(
        read_table(spark, inbox, "match_envelopes")
    ).drop("payload", "reason")
    outcomes_df = halves.settle_halves(hot_key_df, crowd=4)
    assert offsets(outcomes_df) == [1, 3, 5, 7]
    assert "BroadcastHashJoin [log_offset" not in get_final_plan(outcomes_df)


def test_each_envelope_is_read_and_parsed_once(spark, run, inbox):
    add_file(inbox, "match_envelopes", [envelope(1, result()), envelope(2, timeline())])
    await_all(
        query := halves.start_pairing(
            stream_table(spark, inbox, "match_envelopes"), run, lambda batch: None
        )
    )
    assert query.lastProgress.numInputRows == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_envelope_out_of_order_within_its_match_is_quarantined(
    spark, run, deliver, written
):
    unpaired = [envelope(2, result(), "other"), envelope(8, result(), "b")]
    deliver([envelope(1, result()), envelope(5, timeline()), *unpaired])
    late = [envelope(3, timeline()), envelope(7, timeline(), "b")]
    deliver([*late, envelope(6, result()), envelope(4, timeline(), "other")])
    assert sorted(written("pairs", "pair_offset").collect()) == [(4,), (5,)]
    quarantined = sorted(
        written("quarantine", "log_offset", "reason", "payload").collect()
    )
    assert [(*row[:2], json.loads(row.payload)) for row in quarantined] == [
        (n, "out_of_order", timeline()) for n in (3, 7)
    ]
    assert offsets(read_pending_halves(spark, run)) == [6, 8]


@pytest.mark.parametrize("start", [-500, 1_700_000_000])
def test_expired_halves_are_evicted_from_state_at_end_of_run(
    spark, run, deliver, written, start
):
    def make_half(offset, document, match_id, elapsed_s):
        return envelope(offset, document, match_id, obtained_at=start + elapsed_s)

    unpaired = [
        make_half(1, result(), MATCH, 0),
        make_half(2, timeline(), "on the limit", 1),
        make_half(3, result(), "rescued", 0),
    ]
    watermark_batch = [
        make_half(4, result(), "newest", 101),
        envelope(5, "made-up, broken payload", obtained_at=start + 999),
    ]
    later_batches = [make_half(6, result(), "slow", 100)], [
        make_half(7, timeline(), "rescued", 0)
    ]
    deliver(
        unpaired, watermark_batch, *later_batches, files_per_batch=1, evict_after_s=100
    )
    assert written("pairs", "match_id").collect() == [("rescued",)]
    assert written("released", "log_offset", "outcome").collect() == [(1, "expired")]
    assert written("tasks", "*").collect() == [
        (1, "asia", "match", USER, "p1", MATCH, TIMELINE)
    ]
    assert offsets(read_pending_halves(spark, run)) == [2, 4, 6]
    assert read_max_offsets(spark, run).count() == 3

    # The matching half arrives too late to pair, and also expires even though the watermark has not advanced.
    deliver([make_half(8, timeline(), MATCH, 0)], evict_after_s=100)
    assert sorted(written("tasks", "source_offset", "data_type").collect()) == [
        (1, TIMELINE),
        (8, RESULT),
    ]
    assert offsets(read_pending_halves(spark, run)) == [2, 4, 6]


def test_matches_share_state_rows_and_in_order_batch_skips_join(spark, run, inbox):
    def start_query(num_groups):
        records_df = halves.reduce_envelopes(
            stream_table(spark, inbox, "match_envelopes")
        )
        return start_stateful(
            replace(run, state_groups=num_groups),
            halves.QUERY_NAME,
            records_df,
            PairingState(),
            record_batch,
        )

    def record_batch(batch):
        observed.append(
            (batch.n_before, batch.refusing_late(PairingState()) is batch.records)
        )

    observed = []
    for start_offset in (0, 50):
        add_file(
            inbox,
            "match_envelopes",
            [envelope(start_offset + n, result(), f"KR_{n:010}") for n in range(50)],
        )
        await_all(query := start_query(4))
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 4
    assert observed == [(0, True), (50, True)]
    assert offsets(read_pending_halves(spark, run)) == list(range(50, 100))
    with pytest.raises(ValueError, match="another number of state groups"):
        start_query(5)


def test_matches_in_same_state_group_expire_independently(spark, run, inbox, written):
    for timestamps, expired, pending in (
        ([0, 50, 120], [0], [50, 120]),
        ([1, 151], [0, 1, 50], [120, 151]),
    ):
        add_file(
            inbox,
            "match_envelopes",
            [
                envelope(ts, result(), f"KR_{ts:010}", obtained_at=ts)
                for ts in timestamps
            ],
        )
        log_pairs(
            stream_table(spark, inbox, "match_envelopes"),
            replace(run, state_groups=1),
            evict_after_s=100,
        )
        assert offsets(written("released", "log_offset")) == expired
        assert offsets(read_pending_halves(spark, run)) == pending


@pytest.mark.parametrize("fatal_write", [5, 7])
def test_eviction_writes_tasks_exactly_once_after_crash(
    spark, run, deliver, written, crash_after, fatal_write
):
    with crash_after(fatal_write):
        deliver(
            [
                envelope(1, result(), obtained_at=0),
                envelope(2, result(), "new", obtained_at=9),
            ],
            evict_after_s=5,
        )
    deliver(evict_after_s=5)
    assert written("tasks", "source_offset").collect() == [(1,)]
    assert offsets(read_pending_halves(spark, run)) == [2]


def test_hourly_sink_writes_no_duplicates_after_crash(
    spark, run, inbox, monkeypatch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    timestamps = {
        f"KR_{hour:010}": to_epoch_seconds(f"2024-10-02T{hour:02}:59:59")
        for hour in range(12)
    }
    documents = [
        (match_id, document)
        for match_id in timestamps
        for document in (result(), timeline())
    ]
    log = [
        envelope(n, document, match_id, obtained_at=timestamps[match_id])
        for n, (match_id, document) in enumerate(documents)
    ]
    add_file(inbox, "match_envelopes", log)

    def build_failing_lines(pairs_df, original_hourly_lines=pairing.hourly_lines):
        lines_df = original_hourly_lines(pairs_df).repartition(6, "hour")
        return lines_df.withColumn(
            "line",
            F.expr("IF(hour LIKE '%--07', raise_error('simulated crash'), line)"),
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(pairing, "hourly_lines", build_failing_lines)
        patch.setattr(type(spark.range(0)), "hint", lambda df, *_: df)
        write_hourly_files(stream_table(spark, inbox, "match_envelopes"), run)
    write_hourly_files(stream_table(spark, inbox, "match_envelopes"), run)
    lines = spark.read.json(f"{run.output}/hourly").select("matchId", "hour").collect()
    assert sorted(lines) == [
        (match_id, f"2024-10-02--{match_id[-2:]}") for match_id in timestamps
    ]


def run_job_until(spark, job, is_done):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        deadline = time.monotonic() + 120
        while not (is_done() or future.done()) and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()


def test_hourly_files_are_committed_while_job_is_running(spark, run, inbox):
    add_file(inbox, "match_envelopes", [envelope(1, result()), envelope(2, timeline())])
    envelopes_df = stream_table(spark, inbox, "match_envelopes")
    commit_file = Path(run.output, "hourly/_spark_metadata/0")
    run_job_until(
        spark,
        lambda: write_hourly_files(envelopes_df, replace(run, interval="1 second")),
        commit_file.exists,
    )
    (line,) = spark.read.text(f"{run.output}/hourly/hour=2024-10-02--09").collect()
    assert list(json.loads(line.value)) == ["matchId", "POSTMATCH", "BYTIME"]


def test_pending_halves_expire_while_job_is_running(spark, run, inbox, written):
    add_file(
        inbox,
        "match_envelopes",
        [envelope(1, result(), obtained_at=0), envelope(2, result(), "new")],
    )
    envelopes_df = stream_table(spark, inbox, "match_envelopes")
    tasks_table = OutputTable(spark, f"{run.output}/tasks")
    interval_run = replace(run, interval="1 second")
    run_job_until(
        spark,
        lambda: log_pairs(envelopes_df, interval_run, evict_after_s=5),
        lambda: len(tasks_table.batches()) == 2,
    )
    assert written("tasks", "source_offset").collect() == [(1,)]
