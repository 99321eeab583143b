"""Queries for envelope validation, batch and streaming pairing of match halves, and downstream outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.analytics.estimates import pairing_delay
from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.columns import ddl, aliased, union_all, with_columns_once
from matchloom.functions.metrics import array_sum, count_events
from matchloom.functions.periods import DAY_S
from matchloom.jobs.matches import quarantine_envelopes, rebuild_archive
from matchloom.jobs.repair import corrections_table, read_feed, repair_late_halves
from matchloom.operators import arrivals, documents
from matchloom.operators.documents import FULL_LAYOUT, Layout
from matchloom.operators.drift import detect_schema_drift, profile_payload_fields
from matchloom.operators.feeds import PAIR_KEY, decode_archive_records
from matchloom.operators.match_stats import IS_OBJECTIVE
from matchloom.plans.common import fresh_run, read_halves, read_pairs, stream_envelopes
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.streaming.halves import read_pending_halves
from matchloom.streaming.pairing import (
    fan_out,
    log_pairs,
    write_hourly_files,
    write_refetch_list,
)
from matchloom.streaming.replay import assign_offset_chunks, replay_log
from matchloom.streaming.runner import StreamRun

_TOTALS_SCHEMA = "struct<kills bigint, gold bigint>"
_TOTALS_LAYOUT = Layout.of(
    result="team100Id team200Id", participant="kills goldEarned", event="kind"
)


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid envelopes before pairing and return each with its rejection reason."""
    output = new_scratch_path(spark, "quarantine")
    quarantine_envelopes(read_table(spark, data_dir, "match_envelopes"), output)
    return read_output(spark, f"{output}/quarantine").select(
        "log_offset", "match_id", "data_type", "reason"
    )


def reduce_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each valid document to the fields and events needed for statistics."""
    return documents.reduce_documents(read_halves(spark, data_dir, FULL_LAYOUT))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload fields that were added, were removed or changed type, per data type and month."""
    return detect_schema_drift(
        profile_payload_fields(read_table(spark, data_dir, "match_envelopes"))
    )


def pair_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each match's latest result with its latest timeline, so that each match is counted once."""
    return read_pairs(spark, data_dir, Layout.of(event="kind")).selectExpr(
        "* EXCEPT (result, timeline)",
        "result.gameStart AS game_start",
        "coalesce(array_size(timeline.events), 0) AS event_count",
    )


def pair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the pairing stream's exact output in batch, including duplicates."""
    return arrivals.replay_pairs(read_halves(spark, data_dir))


def pending_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches still missing a result or timeline, so that it can be refetched."""
    return arrivals.pending_halves(read_table(spark, data_dir, "match_envelopes"))


def approx_pairing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of the delay between a match's first and second halves."""
    return pairing_delay(read_halves(spark, data_dir))


def archive_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the match archive and return its encoded bytes with selected decoded values."""
    output = new_scratch_path(spark, "archive")
    rebuild_archive(read_table(spark, data_dir, "match_envelopes"), output)
    return decode_archive_records(
        read_output(spark, f"{output}/archive"), _TOTALS_LAYOUT
    ).selectExpr(
        "match_id",
        f"{RESULT} AS result_bytes",
        f"{TIMELINE} AS timeline_bytes",
        f"hex(substring({RESULT}, 1, 4)) AS result_head",
        f"hex(substring({TIMELINE}, 1, 4)) AS timeline_head",
        "result.team100Id AS team100_id",
        "result.team200Id AS team200_id",
        f"{array_sum('result.participants.kills')} AS kills",
        "size(timeline.frames) AS frame_count",
    )


def match_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pairs to the archive and the three feeds and return the totals for each output record."""
    run = fresh_run(spark, "fanout")
    fan_out(stream_envelopes(spark, data_dir), run)

    archive = decode_archive_records(
        read_feed(spark, run.output, "archive"), _TOTALS_LAYOUT
    ).selectExpr(
        "pair_offset",
        "'archive' AS feed",
        "match_id",
        "string(NULL) AS stats_key",
        "int(result IS NOT NULL) + int(timeline IS NOT NULL) AS documents",
        "transform(result.participants, p -> struct(bigint(p.kills) AS kills, bigint(p.goldEarned) AS gold)) AS stats",
    )

    def read_feed_stats(
        feed: str, stats_schema: str, array_template: str = "{}"
    ) -> DataFrame:
        keys = ("player", "team", "game")
        parsed = F.from_json("data", ", ".join(f"{key} {stats_schema}" for key in keys))
        stats_expr = array_template.format(
            "coalesce(" + ", ".join(f"parsed.{key}" for key in keys) + ")"
        )
        return with_columns_once(
            read_feed(spark, run.output, feed), parsed=parsed
        ).selectExpr(
            "pair_offset",
            f"'{feed}' AS feed",
            "matchId AS match_id",
            "CASE "
            + " ".join(f"WHEN parsed.{key} IS NOT NULL THEN '{key}'" for key in keys)
            + " END AS stats_key",
            f"cast({stats_expr} AS array<{_TOTALS_SCHEMA}>) AS stats",
        )

    return union_all(
        archive,
        read_feed_stats("player", "array<struct<kills bigint, goldEarned bigint>>"),
        read_feed_stats("team", f"array<{_TOTALS_SCHEMA}>"),
        read_feed_stats("game", _TOTALS_SCHEMA, array_template="array({})"),
    ).selectExpr(
        "* EXCEPT (documents, stats)",
        "coalesce(documents, size(stats)) AS entries",
        f"{array_sum('stats.kills')} AS kills",
        f"{array_sum('stats.gold')} AS gold",
    )


def match_hourly_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pairs to JSON Lines files partitioned by hour and return totals per partition and match."""
    run = fresh_run(spark, "hourly")
    write_hourly_files(stream_envelopes(spark, data_dir), run)
    schema = f"""matchId string, {RESULT} struct<{ddl(_TOTALS_LAYOUT.result_fields)}>,
                 {TIMELINE} struct<{ddl(_TOTALS_LAYOUT.timeline_fields)}>"""
    return (
        spark.read.json(f"{run.output}/hourly", f"{schema}, hour string")
        .groupBy(*aliased(folder="hour", match_id="matchId"))
        .agg(
            *aliased(
                line_count="count(*)",
                kills=F.sum(F.expr(array_sum(f"{RESULT}.participants.kills"))),
                objective_events=F.sum(
                    F.expr(count_events(IS_OBJECTIVE, f"{TIMELINE}.events"))
                ),
            )
        )
    )


def match_pairing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the log across three runs of a restarted stream and return each pair with its run number."""
    read_with_run_no = _pair_in_three_runs(spark, data_dir, fresh_run(spark, "restart"))
    return read_with_run_no("pairs").select("match_id", *PAIR_KEY, "run_no")


def stream_pair_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pairing stream with a one-day timeout and return the outcome of each valid envelope."""
    run = fresh_run(spark, "expiry")
    log_pairs(stream_envelopes(spark, data_dir), run, max_wait_s=DAY_S)
    write_refetch_list(spark, run)
    outcomes = [
        _unpivot_pairs(read_output(spark, f"{run.output}/pairs")),
        read_output(spark, f"{run.output}/released").filter("outcome = 'replaced'"),
        read_output(spark, f"{run.output}/refetch").withColumn(
            "outcome", F.lit("unpaired")
        ),
    ]
    return union_all(*outcomes).select(
        "log_offset", "match_id", "data_type", "outcome", "partner_offset"
    )


def half_eviction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair in three runs, evicting halves older than one day after each run, and return each half's outcome."""
    run = fresh_run(spark, "eviction")
    read_with_run_no = _pair_in_three_runs(spark, data_dir, run, evict_after_s=DAY_S)
    tasks = read_with_run_no("tasks").selectExpr(
        "source_offset AS log_offset", "data_type AS refetch_type"
    )
    outcomes = [
        _unpivot_pairs(read_with_run_no("pairs")),
        read_with_run_no("released").join(tasks, "log_offset", "left"),
        read_pending_halves(spark, run).withColumn("outcome", F.lit("waiting")),
    ]
    return union_all(*outcomes).select(
        "log_offset", "match_id", "outcome", "run_no", "partner_offset", "refetch_type"
    )


def live_pending_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pairing stream and return the pending halves from its checkpoint."""
    run = fresh_run(spark, "pending")
    log_pairs(stream_envelopes(spark, data_dir), run)
    return arrivals.report_pending_halves(
        read_pending_halves(spark, run), read_table(spark, data_dir, "match_envelopes")
    )


def late_half_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the log in fetch order, correct for late-arriving halves, and return each pair's outcome."""
    run = fresh_run(spark, "repair")
    log = read_table(spark, data_dir, "match_envelopes")
    # Pairing only observes which envelopes arrived out of order, so two chunks are enough to replay the arrival order.
    late_halves = arrivals.find_out_of_order_halves(
        documents.parse_usable_halves(log)
    ).withColumn("instalment", F.lit(2))
    for envelopes in replay_log(
        log.join(late_halves, "log_offset", "left"), F.nvl("instalment", F.lit(1)), 2
    ):
        fan_out(envelopes, run)
    repair_late_halves(log, run)

    corrections = corrections_table(spark, run.output, "archive").read()
    current = read_feed(spark, run.output, "archive").join(
        corrections.select(*PAIR_KEY, "action"), PAIR_KEY, "left"
    )
    records = union_all(
        current.fillna("kept", "action"), corrections.filter("action = 'retracted'")
    )
    kills = array_sum("result.participants.kills")
    return decode_archive_records(records, _TOTALS_LAYOUT).selectExpr(
        "match_id", *PAIR_KEY, f"{kills} AS kills", "action"
    )


def _pair_in_three_runs(
    spark: SparkSession, data_dir: str, run: StreamRun, evict_after_s: int | None = None
) -> Callable[[str], DataFrame]:
    """Run `log_pairs` on the log in three chunks and return an output reader that tags each row with `run_no`."""
    log, run_no_by_batch = read_table(spark, data_dir, "match_envelopes"), {}
    for run_no, envelopes in enumerate(
        replay_log(log, assign_offset_chunks(log, 3), 3), start=1
    ):
        log_pairs(envelopes, run, evict_after_s=evict_after_s)
        run_no_by_batch = (
            dict.fromkeys(OutputTable(spark, f"{run.output}/pairs").batches(), run_no)
            | run_no_by_batch
        )

    def read_with_run_no(name: str) -> DataFrame:
        table = OutputTable(spark, f"{run.output}/{name}")
        return union_all(
            *(
                table.read_batch(batch_id).withColumn("run_no", F.lit(batch_run_no))
                for batch_id, batch_run_no in run_no_by_batch.items()
            )
        )

    return read_with_run_no


def _unpivot_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = f"stack(2, '{RESULT}', result_offset, timeline_offset, '{TIMELINE}', timeline_offset, result_offset)"
    return pairs.selectExpr(
        "*",
        "'paired' AS outcome",
        f"{stack_expr} AS (data_type, log_offset, partner_offset)",
    )
