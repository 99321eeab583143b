"""Chunked replay of a stored log into a streaming job, simulating its arrival over several runs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.session import SMALL_ROW_GROUPS, unsorted_writes, new_scratch_path
from matchloom.sources.filesystem import FileSystem


def replay_log(
    log_df: DataFrame, chunk_expr: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Add a log's chunks 1 to `num_chunks` to a new input directory, yielding a stream over that directory after each.

    The log is written once, partitioned by chunk, and each partition is then moved into the input directory.
    """
    spark = log_df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, scratch_dir)
    with unsorted_writes(spark, num_chunks):
        writer = log_df.withColumn("instalment", chunk_expr).write.options(
            **SMALL_ROW_GROUPS
        )
        writer.partitionBy("instalment").parquet(f"{scratch_dir}/coming")
    log_df = log_df.drop("instalment")
    # Write an empty file so that the first run creates its outputs even if the log is empty.
    log_df.limit(0).write.parquet(f"{scratch_dir}/inbox/0")
    for chunk_id in range(1, num_chunks + 1):
        if fs.exists(staged_path := f"{scratch_dir}/coming/instalment={chunk_id}"):
            fs.rename(staged_path, f"{scratch_dir}/inbox/{chunk_id}")
        yield spark.readStream.schema(log_df.schema).parquet(
            f"{scratch_dir}/inbox", recursiveFileLookup=True
        )


def assign_offset_chunks(log_df: DataFrame, num_chunks: int) -> Column:
    """Return each record's 1-based chunk number, splitting the log's offsets into `num_chunks` equal-width ranges."""
    min_offset, max_offset = log_df.selectExpr(
        "coalesce(min(log_offset), 0)", "coalesce(max(log_offset), 0)"
    ).first()
    return F.expr(
        f"1 + {num_chunks} * (CAST(log_offset AS decimal(20)) - {min_offset}) div {max_offset - min_offset + 1}"
    )
