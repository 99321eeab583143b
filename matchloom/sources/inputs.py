"""Readers for input tables and directories of text files.

A data directory stores each table as `<name>.parquet`, which may be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.domain import RANKED_SEASONS
from matchloom.functions.columns import sql_list
from matchloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, starting from its earliest file.

    By default, each micro-batch reads all new files. Set `files_per_batch` to process a backlog incrementally, except
    for jobs that depend on log order: those limit their own batches by offset.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, which the file source accepts for both single files and directories.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_seasons(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read `season`, `first_day` and `last_day` (both inclusive) from Parquet, defaulting to the ranked seasons."""
    default_query = f"SELECT * FROM VALUES {', '.join(map(sql_list, RANKED_SEASONS))} AS ranked(season, first_day, last_day)"
    seasons = spark.read.parquet(path) if path else spark.sql(default_query)
    return seasons.selectExpr(
        "season", "date(first_day) AS first_day", "date(last_day) AS last_day"
    )


def filter_raw_records(raw_records: DataFrame, source_kind: str) -> DataFrame:
    """Filter raw records by source kind: `topic`, `roster` or `dump`."""
    return raw_records.filter(F.col("source_kind") == source_kind).drop("source_kind")


def read_lines_as_raw_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each line of a directory's files as a raw record, preserving its bytes. Large files are read in parallel.

    `record_id` is unique and increasing within a file. It is the split's byte offset plus the line's position in the
    split, which cannot overlap the next split's IDs because every line takes at least one byte.
    """
    lines = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").cast("binary").alias("record_bytes"),
    )
    row_number = (
        "row_number() OVER (PARTITION BY source_name, split_start ORDER BY row_id)"
    )
    # The first split of a file starts at its first byte; the others start after a line feed.
    return lines.selectExpr(
        f"split_start + {row_number} - int(split_start = 0) AS record_id",
        "source_name",
        "record_bytes",
    )
