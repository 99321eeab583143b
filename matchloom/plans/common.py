"""Shared query helpers for reading the envelope log and allocating scratch directories for jobs."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators.documents import MINIMAL_LAYOUT, Layout, parse_usable_halves
from matchloom.operators.pairing import pair_matches
from matchloom.operators.skew import repartition_small_input
from matchloom.session import new_scratch_path
from matchloom.sources.inputs import read_table, stream_table
from matchloom.streaming.runner import StreamRun

# Built-in queries never read the system clock. These values fix the current date and the training cutoff.
AS_OF = date(2025, 3, 15)
NOW = datetime.combine(AS_OF, time())
HISTORY_END = date(2025, 1, 1)


def read_halves(
    spark: SparkSession, data_dir: str, layout: Layout = MINIMAL_LAYOUT
) -> DataFrame:
    """Read the valid match envelopes from `data_dir`, parsed with the given layout."""
    return parse_usable_halves(read_table(spark, data_dir, "match_envelopes"), layout)


def read_pairs(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the paired matches from `data_dir`, parsed with the given layout."""
    return pair_matches(read_table(spark, data_dir, "match_envelopes"), layout)


def stream_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream match envelopes from `data_dir`, repartitioning as needed to parallelize parsing across all cores."""
    table = "match_envelopes"
    return repartition_small_input(
        stream_table(spark, data_dir, table),
        "log_offset",
        backlog=read_table(spark, data_dir, table),
    )


def fresh_run(spark: SparkSession, name: str) -> StreamRun:
    """Allocate new output and checkpoint paths for a streaming job that processes its available input once."""
    run_dir = new_scratch_path(spark, name)
    return StreamRun(f"{run_dir}/output", f"{run_dir}/checkpoint")
