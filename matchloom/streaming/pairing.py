"""Streaming jobs that consume match pairs from the envelope stream."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased, union_all
from matchloom.functions.metrics import kda
from matchloom.jobs.refresh import add_to_totals, monthly_totals
from matchloom.jobs.repair import stream_repaired_states
from matchloom.operators.accounts import get_registered_accounts
from matchloom.operators.arrivals import (
    ARRIVAL_COLUMNS,
    MISSING_TYPE,
    get_emitted_pairs,
    build_refetch_tasks,
    settle_halves,
)
from matchloom.operators.documents import FULL_LAYOUT, Layout
from matchloom.operators.feeds import hourly_lines, build_pair_records
from matchloom.operators.match_stats import (
    PLAYER_METRICS,
    enrich_participants,
    player_rows,
    with_contribution,
)
from matchloom.operators.profiles import GLOBAL_LAYOUT, RECORD_SUMS, roll_up_users
from matchloom.session import cached, run_concurrently
from matchloom.sources.outputs import DOCUMENTS_PER_GROUP, OutputTable, read_output
from matchloom.streaming.halves import (
    PairedBatch,
    PairingState,
    read_pending_halves,
    reduce_envelopes,
    start_pairing,
)
from matchloom.streaming.runner import StreamRun, await_all


def log_pairs(
    envelopes: DataFrame,
    run: StreamRun,
    max_wait_s: int | None = None,
    evict_after_s: int | None = None,
) -> None:
    """Append every emitted pair with its reduced documents to `pairs`, and discarded halves to `released`.

    With `max_wait_s`, a half is released as `unpaired` if the next half of its match was obtained more than that many
    seconds later.

    `evict_after_s` bounds the state size. At the end of a run, or after each batch of a long-running job, a match is
    evicted if its last half was obtained more than that many seconds before the latest half of any match. Its pending
    half, if any, is marked `expired`, and a fetch task for the missing half is written to `tasks`. Eviction cannot be
    enabled or disabled for an existing checkpoint.
    """

    def publish(batch: PairedBatch) -> None:
        spark = batch.settled.sparkSession
        discarded = batch.settled.filter("outcome IN ('replaced', 'unpaired')")
        released = union_all(
            discarded, batch.expired.withColumn("outcome", F.lit("expired"))
        )
        outputs = {"released": released.drop("result", "timeline", "partner_offset")}
        if evict_after_s is not None:
            outputs["tasks"] = build_refetch_tasks(batch.expired)
        tables = {
            OutputTable(spark, f"{run.output}/{name}"): df
            for name, df in outputs.items()
        }
        writes = (
            partial(table.append, df, batch.number) for table, df in tables.items()
        )
        run_concurrently(spark, partial(_append_pairs, run, batch), *writes)

    start_query = partial(
        start_pairing,
        envelopes,
        run,
        publish,
        FULL_LAYOUT,
        PairingState(max_wait_s, evict_after_s),
    )
    await_all(start_query())
    if evict_after_s is not None and not run.interval:
        # Restart the query so that it reads this run's ticks and triggers the state timeouts.
        await_all(start_query())


def write_refetch_list(spark: SparkSession, run: StreamRun) -> None:
    """Write the unpaired, expired and pending halves of `log_pairs` to `refetch`, each with its missing data type."""
    columns = [*ARRIVAL_COLUMNS, "user_id", "puuid", f"{MISSING_TYPE} AS missing_type"]
    released = (
        read_output(spark, f"{run.output}/released")
        .filter("outcome != 'replaced'")
        .selectExpr(*columns)
    )
    pending = read_pending_halves(spark, run).selectExpr(*columns)
    OutputTable(spark, f"{run.output}/refetch").replace(released.unionByName(pending))


def fan_out(
    envelopes: DataFrame,
    run: StreamRun,
    game_key: str = "team",
    layout: Layout = FULL_LAYOUT,
    metrics: Mapping[str, str] = PLAYER_METRICS,
) -> None:
    """Enrich every emitted pair and append it to the `archive` and to the `player`, `team` and `game` feeds.

    After running `repair_late_halves`, read these outputs with `read_feed`.
    """

    def publish(batch: PairedBatch) -> None:
        spark = batch.settled.sparkSession

        def append_to_feed(feed: str, records: DataFrame) -> None:
            OutputTable(
                spark, f"{run.output}/{feed}", rows_per_group=DOCUMENTS_PER_GROUP
            ).append(records, batch.number)

        with cached(
            enrich_participants(get_emitted_pairs(batch.settled), metrics), on_disk=True
        ) as pairs:
            run_concurrently(
                spark,
                *(
                    partial(append_to_feed, *feed)
                    for feed in build_pair_records(pairs, game_key).items()
                ),
            )

    amendments = stream_repaired_states(envelopes.sparkSession, run.output)
    await_all(start_pairing(envelopes, run, publish, layout, amendments=amendments))


def write_hourly_files(
    envelopes: DataFrame,
    run: StreamRun,
    layout: Layout = FULL_LAYOUT,
    metrics: Mapping[str, str] = PLAYER_METRICS,
) -> None:
    """Enrich every emitted pair and write it as a JSON line under `hourly/hour=<yyyy-MM-dd--HH>`.

    One query appends to `pairs`, and a second streams that table into Spark's file sink. Read `hourly` with Spark from
    its root directory, so that the sink's metadata log selects exactly the committed files.
    """
    spark = envelopes.sparkSession
    empty_halves = settle_halves(
        reduce_envelopes(spark.createDataFrame([], envelopes.schema), layout),
        crowd=None,
    )
    pairs = OutputTable(spark, f"{run.output}/pairs").stream(
        get_emitted_pairs(empty_halves).schema
    )
    # Rebalance by hour to avoid many small files; a very large hour is still split.
    lines = hourly_lines(enrich_participants(pairs, metrics)).hint("rebalance", "hour")
    writer = (
        lines.writeStream.format("text")
        .partitionBy("hour")
        .option("path", f"{run.output}/hourly")
    )
    run.chain(
        partial(start_pairing, envelopes, run, partial(_append_pairs, run), layout),
        partial(run.start, writer, "hourly"),
    )


def keep_monthly_user_stats(
    envelopes: DataFrame, players: DataFrame, run: StreamRun
) -> None:
    """Incrementally update users' monthly win rate, KDA and contribution in `stats`, from each match's first pair only."""
    sum_exprs = {
        **RECORD_SUMS,
        "share_total": "coalesce(team_contribution, 0)",
        "shares": "int(team_contribution IS NOT NULL)",
    }
    ratio_exprs = {
        "winrate": "wins / matches",
        "kda": kda(),
        "contribution": "try_divide(share_total, shares)",
    }

    def publish(batch: PairedBatch) -> None:
        first_pairs = (
            get_emitted_pairs(batch.settled)
            .groupBy("match_id")
            .agg(*aliased(result="min_by(result, pair_offset)"))
        )
        new_matches = first_pairs.join(batch.paired_before, "match_id", "left_anti")
        increments = roll_up_users(
            player_rows(with_contribution(new_matches)),
            get_registered_accounts(players),
            [],
            sum_exprs,
            periods=F.array,
        )
        stats_table = monthly_totals(batch.settled.sparkSession, f"{run.output}/stats")
        add_to_totals(
            stats_table,
            increments.withColumnRenamed("period", "month"),
            batch.number,
            **ratio_exprs,
        )

    await_all(start_pairing(envelopes, run, publish, GLOBAL_LAYOUT))


def _append_pairs(run: StreamRun, batch: PairedBatch) -> None:
    pairs_table = OutputTable(
        batch.settled.sparkSession,
        f"{run.output}/pairs",
        rows_per_group=DOCUMENTS_PER_GROUP,
    )
    pairs_table.append(get_emitted_pairs(batch.settled), batch.number)
