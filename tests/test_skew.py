"""Test that skew-resistant operators match their naive equivalents and split hot keys."""

import math
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchloom.operators import skew
from matchloom.operators.skew import (
    filter_by_keys,
    lookup,
    with_row_number,
    offset_block,
    with_running_aggregates,
    repartition_small_input,
    with_rolling_sums,
)
from matchloom.plans.index import discover_queries, load_sql_statements
from tests.compare import assert_matches_sql, assert_same_rows, get_final_plan

KEYED_VALUES = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), st.none() | st.integers(-9, 9)),
    max_size=30,
)


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(KEYED_VALUES, st.integers(1, 7), st.booleans(), st.sampled_from([0, 0, 100]))
def test_running_aggregates_match_sequential_scan_for_any_block_size(
    spark, values, block_size, inclusive, hot_key_threshold
):
    rows = [(key, position, value) for position, (key, value) in enumerate(values)]
    with patch.object(skew, "CROWD_ROWS", hot_key_threshold):
        actual_df = with_running_aggregates(
            spark.createDataFrame(rows, "key string, place int, value int"),
            ["key"],
            ["place"],
            f"place div {block_size}",
            inclusive=inclusive,
            total=(F.sum, "value"),
            lowest=(F.min, "value"),
            highest=(F.max, "value"),
        )

    def compute_expected(key, position):
        window_values = [
            value
            for row_key, value in values[: position + inclusive]
            if row_key == key and value is not None
        ]
        return (
            (sum(window_values), min(window_values), max(window_values))
            if window_values
            else (None, None, None)
        )

    assert_same_rows(
        actual_df.collect(), [(*row, *compute_expected(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize(
    "name",
    [
        "running_player_average",
        "catalog_call_outcomes",
        "block_active_downloads",
        "player_form",
        "fetch_worklist_job",
    ],
)
def test_queries_match_sql_when_all_keys_are_treated_as_hot(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "_crowded", lambda df, keys: F.lit(True))
    assert_matches_sql(
        discover_queries()[name](spark, odd_dir), load_sql_statements()[name], odd_dir
    )


def test_row_number_without_keys_partitions_by_block(spark):
    df = spark.range(20).selectExpr("id * 7 % 20 AS value")
    numbered_df = with_row_number(df, [], ["value"], "value div 3", "place")
    assert_same_rows(numbered_df.collect(), [(value, value + 1) for value in range(20)])
    assert "hashpartitioning(_block" in get_final_plan(numbered_df)


@pytest.mark.parametrize("block_rows", [3, 4, 100])
def test_rolling_sums_span_block_boundaries(spark, block_rows):
    df = spark.range(1, 21).selectExpr("'a' AS key", "id AS position")
    actual_df = with_rolling_sums(
        df, ["key"], "position", 3, block_rows, total="position"
    )
    assert_same_rows(
        actual_df.collect(),
        [("a", n, sum(range(max(n - 2, 1), n + 1))) for n in range(1, 21)],
    )


def test_offset_blocks_are_ordered_and_size_is_bounded_by_square_root(spark):
    blocks = [
        row[0] for row in spark.range(-100, 40_000).select(offset_block("id")).collect()
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) <= math.isqrt(40_000)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr("'hot' AS key", "id")
    totals_df = with_running_aggregates(
        df, ["key"], ["id"], offset_block("id"), total=(F.sum, "id")
    )
    partition_sizes = Counter(
        row[0] for row in totals_df.select(F.spark_partition_id(), "total").collect()
    )
    assert max(partition_sizes.values()) < 15_000


def test_lookup_enables_skew_join_against_aggregated_table(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id < 45000, 0, id) AS key", "id"
    )
    lookup_df = spark.range(100_000).groupBy(F.expr("id % 50000 AS key")).count()
    assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup(skewed_df, lookup_df, "key"))


@pytest.mark.parametrize(
    ("keys", "join"), [(10, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_below_size_threshold(
    spark, settings, monkeypatch, keys, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    filtered_df = filter_by_keys(spark.range(5_000), spark.range(keys))
    assert join in get_final_plan(filtered_df)
    assert filtered_df.count() == keys


def test_only_small_inputs_are_repartitioned(spark):
    large_df = spark.range(10**9)
    assert repartition_small_input(large_df, "id") is large_df
    assert (
        repartition_small_input(spark.range(0, 10, 1, 1), "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
