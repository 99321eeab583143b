"""Streaming jobs that publish feeds to topics, replicate topics and validate message frames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.functions.frames import frame_body
from matchloom.functions.periods import MICROS, epoch_units
from matchloom.operators.arrivals import get_emitted_pairs
from matchloom.operators.match_stats import enrich_participants
from matchloom.operators.messages import validate_statuses, with_status_record
from matchloom.operators.schema_check import IS_READABLE, classify_frames
from matchloom.operators.skew import with_row_number, offset_block
from matchloom.operators.wire import encode_feed, build_pair_feeds
from matchloom.session import cached, run_concurrently, staged
from matchloom.sources.keyed import KeyedTable
from matchloom.sources.outputs import (
    MESSAGES_PER_GROUP,
    OutputTable,
    pin_output_setting,
    read_output,
)
from matchloom.sources.registry import STANDARD_REGISTRY, STATUS_TOPIC, Registry
from matchloom.sources.topics import MAX_PARTITIONS, MESSAGE_COLUMNS
from matchloom.streaming.halves import PairedBatch, start_pairing
from matchloom.streaming.runner import StreamRun, await_all
from matchloom.streaming.state import StateReducer, StatefulBatch, start_stateful

_POSITION_COLUMNS = ("partition", "offset", "timestamp")
_COMPACTION_KEYS = ["topic", "partition_no", "record_key"]


class _LastSentState(StateReducer):
    """Track the highest published status offset for each user."""

    key = "user_id"


def publish_topics(
    statuses: DataFrame,
    envelopes: DataFrame,
    run: StreamRun,
    partitions: int = 8,
    registry: Registry = STANDARD_REGISTRY,
) -> None:
    """Publish statuses keyed by user, and each emitted pair's four records keyed by match, to file-based `topics`.

    Records with the same key go to the same partition, with offsets in log order; `read_topic` reads a topic as a log.
    Invalid envelopes go to `quarantine`. Statuses go to `refused` if they fail schema validation, or if a later status
    for the same user was already published, since the compacted topic keeps only the last.
    """
    if not 0 < partitions <= MAX_PARTITIONS:
        raise ValueError(f"a topic has from 1 to {MAX_PARTITIONS} partitions")
    if not pin_output_setting(
        statuses.sparkSession, run.output, "partitions", str(partitions)
    ):
        raise ValueError(
            "these topics have another number of partitions; changing it would part equal keys"
        )

    def publish_statuses(batch: StatefulBatch) -> None:
        spark = batch.records.sparkSession
        with cached(batch.refusing_late(_LastSentState())) as validated:
            valid_statuses = with_status_record(
                validated.filter("reason IS NULL")
            ).select(
                "log_offset",
                "record",
                *aliased(
                    key="user_id",
                    timestamp=F.timestamp_micros(epoch_units("logged_at", MICROS)),
                ),
            )
            with_offsets = _assign_partition_offsets(
                valid_statuses,
                "key",
                "log_offset",
                partitions,
                f"{run.output}/status_ends",
                batch.number,
            )
            rejected_table = OutputTable(spark, f"{run.output}/refused")
            run_concurrently(
                spark,
                lambda: _append_to_topic(
                    STATUS_TOPIC, with_offsets, run.output, batch.number, registry
                ),
                lambda: rejected_table.append(
                    validated.filter("reason IS NOT NULL"), batch.number
                ),
            )

    def publish_pairs(batch: PairedBatch) -> None:
        pairs = get_emitted_pairs(batch.settled).withColumn(
            "timestamp", F.timestamp_seconds("obtained_at")
        )
        with_offsets = _assign_partition_offsets(
            pairs,
            "match_id",
            "pair_offset",
            partitions,
            f"{run.output}/match_ends",
            batch.number,
        )
        with staged(enrich_participants(with_offsets)) as enriched:
            publish_feed = partial(
                _append_to_topic,
                output=run.output,
                batch=batch.number,
                registry=registry,
            )
            run_concurrently(
                pairs.sparkSession,
                *(
                    partial(publish_feed, *feed)
                    for feed in build_pair_feeds(enriched, *_POSITION_COLUMNS).items()
                ),
            )

    await_all(
        start_stateful(
            run,
            "statuses",
            validate_statuses(statuses),
            _LastSentState(),
            publish_statuses,
        ),
        start_pairing(envelopes, run, publish_pairs),
    )


def replicate_topics(
    messages: DataFrame,
    run: StreamRun,
    compacted: Sequence[str] = (STATUS_TOPIC,),
    run_no: int = 0,
) -> None:
    """Replicate partitioned topics, undecoded, for `read_replica`. Messages are never compared across partitions.

    The `compacted` topics retain only the message with the highest offset per key: Spark's state store holds it, and it
    is upserted into `latest`. Tombstones (messages with null bytes) are retained too, so that an older message cannot
    restore a deleted key. All other messages go to Spark's file sink in `log`. Each message is tagged with the `run_no`
    that copied it.
    """
    is_compacted = F.col("topic").isin(*compacted) & F.col("record_key").isNotNull()
    tagged = messages.withColumn("run_no", F.lit(run_no))
    latest_per_key = (
        tagged.filter(is_compacted)
        .groupBy(*_COMPACTION_KEYS)
        .agg(*aliased(last="max_by(struct(*), partition_offset)"))
    )
    latest_table = KeyedTable(
        messages.sparkSession, f"{run.output}/latest", _COMPACTION_KEYS
    )
    log_writer = (
        tagged.filter(~is_compacted)
        .writeStream.partitionBy("topic")
        .option("path", f"{run.output}/log")
    )
    run.chain(
        partial(
            run.start_batches,
            latest_per_key.select("last.*"),
            "latest",
            lambda batch_df, _: latest_table.upsert(batch_df),
            "update",
        ),
        partial(run.start, log_writer, "log"),
    )


def read_replica(spark: SparkSession, output: str) -> DataFrame:
    """Read a replica's current messages, excluding the tombstones of compacted topics."""
    live_messages = read_output(spark, f"{output}/latest").filter(
        "record_bytes IS NOT NULL"
    )
    return live_messages.unionByName(
        spark.read.schema(live_messages.schema).parquet(f"{output}/log")
    )


def check_frames(
    messages: DataFrame, read_registry: Callable[[], DataFrame], run: StreamRun
) -> None:
    """Route topic messages by the schema referenced in their frame, without decoding them.

    The registry is reloaded for every batch, so a schema takes effect as soon as it is registered. Messages that use a
    current or older schema of their topic go to `accepted` with their `body`, partitioned by topic. The others go to
    `quarantine` with their original bytes.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        spark = batch_df.sparkSession
        # Snapshot the registry first so that both outputs of a replayed batch use the same registry version.
        registry_snapshots = OutputTable(spark, f"{run.output}/registry")
        registry_snapshots.replace(read_registry(), batch)
        with cached(
            classify_frames(batch_df, registry_snapshots.read_batch(batch))
        ) as classified:
            accepted = (
                classified.filter(IS_READABLE)
                .withColumn("body", frame_body("record_bytes"))
                .drop("record_bytes")
            )
            rejected = classified.filter(f"NOT {IS_READABLE}").withColumnRenamed(
                "outcome", "reason"
            )
            run_concurrently(
                spark,
                lambda: OutputTable(
                    spark, f"{run.output}/accepted", partition_by=["topic"]
                ).append(accepted, batch),
                lambda: OutputTable(spark, f"{run.output}/quarantine").append(
                    rejected, batch
                ),
            )

    run.process(messages, "frames", process_batch)


def _assign_partition_offsets(
    df: DataFrame,
    key_col: str,
    order_col: str,
    partitions: int,
    end_offsets_path: str,
    batch: int,
) -> DataFrame:
    """Assign each row a `partition` by key hash and the next `offset` in it, and save the batch's end offsets."""
    spark = df.sparkSession
    with_partition = df.withColumn(
        "partition", F.pmod(F.hash(key_col), F.lit(partitions))
    )
    end_offsets_table = OutputTable(spark, end_offsets_path)
    start_offsets = spark.range(partitions, numPartitions=1).selectExpr(
        "int(id) AS `partition`", "0L AS n_sent"
    )
    if previous_batch_ids := [
        batch_id for batch_id in end_offsets_table.batches() if batch_id < batch
    ]:
        start_offsets = end_offsets_table.read_batch(previous_batch_ids[-1])
    sent_counts = start_offsets.union(with_partition.selectExpr("`partition`", "1L"))
    end_offsets_table.replace(
        sent_counts.groupBy("partition").agg(*aliased(n_sent="sum(n_sent)")), batch
    )
    numbered = with_row_number(
        with_partition, ["partition"], [order_col], offset_block(order_col), "place"
    )
    # Safe to broadcast: there is one start offset per partition, so at most `MAX_PARTITIONS` rows.
    joined = numbered.join(F.broadcast(start_offsets), "partition")
    return joined.withColumn("offset", F.expr("n_sent + place - 1")).drop(
        "n_sent", "place"
    )


def _append_to_topic(
    topic: str, records: DataFrame, output: str, batch: int, registry: Registry
) -> None:
    """Append records with assigned offsets to their topic, and any that do not match the registered schema to `unsent`.

    Encoded messages are many times larger than their records, so they are written directly and never cached.
    """

    def get_output_table(subdir: str) -> OutputTable:
        return OutputTable(
            records.sparkSession,
            f"{output}/{subdir}/{topic}",
            rows_per_group=MESSAGES_PER_GROUP,
        )

    messages = encode_feed(records, topic, registry)
    get_output_table("topics").append(
        messages.filter(F.col("topic") == topic).select(*MESSAGE_COLUMNS), batch
    )
    if (unsent := messages.filter(F.col("topic") != topic)).count():
        get_output_table("unsent").append(unsent, batch)
