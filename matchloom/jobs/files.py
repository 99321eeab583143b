"""Batch jobs that load, export and repair line-oriented files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchloom.domain import RESULT, TIMELINE
from matchloom.functions.avro_json import to_avro_json, with_json_record
from matchloom.functions.columns import aliased
from matchloom.functions.encodings import decode_utf8
from matchloom.operators.dumps import recover_records, classify_lines_by_marker
from matchloom.operators.messages import (
    REQUEST_COLUMNS,
    decode_roster_lines,
    number_lines,
)
from matchloom.operators.skew import filter_by_keys
from matchloom.operators.wire import decode_feed, encode_feed, undecodable
from matchloom.session import cached, run_concurrently, stage
from matchloom.sources.outputs import OutputTable
from matchloom.sources.registry import FEED_SCHEMAS, STANDARD_REGISTRY, Registry


def load_rosters(lines: DataFrame, output: str) -> None:
    """Write valid roster lines to `requests`, and invalid ones to `quarantine` with file, line number and reason."""
    spark = lines.sparkSession
    with cached(decode_roster_lines(lines)) as decoded_df:
        valid_df = decoded_df.filter("outcome = 'ok'").select(
            "file_name", "line_no", *REQUEST_COLUMNS
        )
        rejected_df = decoded_df.filter("outcome != 'ok'").selectExpr(
            "file_name", "line_no", "outcome AS reason", "record_bytes"
        )
        run_concurrently(
            spark,
            lambda: OutputTable(spark, f"{output}/requests").replace(valid_df),
            lambda: OutputTable(spark, f"{output}/quarantine").replace(rejected_df),
        )


def export_log(log: DataFrame, output: str) -> None:
    """Incrementally append a log to `export` as JSON lines that can be reloaded losslessly.

    Later runs append every record whose offset is not in `exported`, so late records from a lagging partition are not
    skipped.
    """
    spark = log.sparkSession
    export_table = OutputTable(spark, f"{output}/export", file_format="json")
    offsets_table = OutputTable(spark, f"{output}/exported")
    for batch in sorted(set(export_table.batches()) - set(offsets_table.batches())):
        offsets_table.append(export_table.read_batch(batch).select("log_offset"), batch)
    if offsets_table.batches():
        # Anti-join on the offsets alone to avoid shuffling records that were already exported.
        log = filter_by_keys(
            log,
            stage(
                log.select("log_offset").join(
                    offsets_table.read(), "log_offset", "left_anti"
                )
            ),
        )
    export_table.append(log)


def load_feed(
    lines: DataFrame, output: str, feed: str, registry: Registry = STANDARD_REGISTRY
) -> None:
    """Encode a feed's JSON lines as framed `messages`, and write lines that fail validation to `quarantine`."""
    spark = lines.sparkSession
    parsed_df = with_json_record(
        number_lines(lines), "record", decode_utf8("record_bytes"), FEED_SCHEMAS[feed]
    )
    with cached(parsed_df):
        valid_df = parsed_df.filter("record_fault IS NULL").selectExpr(
            "string(NULL) AS key", "record"
        )
        rejected_df = (
            parsed_df.filter("record_fault IS NOT NULL")
            .drop("record")
            .withColumnRenamed("record_fault", "reason")
        )
        run_concurrently(
            spark,
            lambda: OutputTable(spark, f"{output}/messages").replace(
                encode_feed(valid_df, feed, registry)
            ),
            lambda: OutputTable(spark, f"{output}/quarantine").replace(rejected_df),
        )


def export_feed(
    messages: DataFrame, output: str, feed: str, registry: Registry = STANDARD_REGISTRY
) -> None:
    """Export a feed's framed messages as JSON `lines`, and write undecodable messages to `quarantine`."""
    spark = messages.sparkSession
    with cached(
        decode_feed(messages.withColumnRenamed("record_bytes", "value"), feed, registry)
    ) as decoded_df:
        lines_df = decoded_df.filter("outcome = 'ok'").select(
            to_avro_json("record", FEED_SCHEMAS[feed]).alias("line")
        )
        rejected_df = undecodable(decoded_df)
        run_concurrently(
            spark,
            lambda: OutputTable(spark, f"{output}/lines", file_format="text").replace(
                lines_df
            ),
            lambda: OutputTable(spark, f"{output}/quarantine").replace(rejected_df),
        )


def split_dump(lines: DataFrame, output: str) -> None:
    """Write a dump's `lines` as text partitioned by kind, along with `counts` per source file and kind."""
    spark = lines.sparkSession
    classified_df = classify_lines_by_marker(lines)
    counts_df = classified_df.groupBy("source_name", "kind").agg(
        *aliased(
            line_count="count(*)",
            byte_count="sum(line_bytes)",
            invalid_lines="count_if(NOT is_valid)",
        )
    )
    lines_table = OutputTable(
        spark, f"{output}/lines", partition_by=["kind"], file_format="text"
    )
    run_concurrently(
        spark,
        lambda: lines_table.replace(classified_df.select("line", "kind")),
        lambda: OutputTable(spark, f"{output}/counts").replace(counts_df),
    )


def recover_dump(lines: DataFrame, output: str) -> None:
    """Write a dump's recovered records to `archive` as JSON lines, games to `games`, and the rest to `quarantine`."""
    spark = lines.sparkSession
    lineage_cols = ["record_id", "source_name"]
    with cached(recover_records(lines)) as records_df:
        archive_df = records_df.filter("outcome = 'recovered'").selectExpr(
            *lineage_cols,
            "match_id AS matchId",
            f"result_text AS {RESULT}",
            f"timeline_text AS {TIMELINE}",
        )
        games_df = records_df.filter("outcome = 'game'").selectExpr(
            *lineage_cols, "match_id", "string(record_bytes) AS record"
        )
        rejected_df = records_df.filter(
            "outcome IN ('skipped', 'undecodable')"
        ).selectExpr(*lineage_cols, "match_id", "outcome AS reason", "record_bytes")
        run_concurrently(
            spark,
            lambda: OutputTable(spark, f"{output}/archive", file_format="json").replace(
                archive_df
            ),
            lambda: OutputTable(spark, f"{output}/games").replace(games_df),
            lambda: OutputTable(spark, f"{output}/quarantine").replace(rejected_df),
        )
