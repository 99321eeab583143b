"""Test that Spark's physical plans are suitable for large inputs."""

import re

import pytest

from matchloom.operators import skew
from matchloom.plans.index import discover_queries
from tests.compare import get_final_plan


@pytest.fixture
def plan_of(spark, sample_dir, settings, monkeypatch):
    """Return a function that gets a query's final physical plan with small-input optimisations disabled."""
    monkeypatch.setattr(skew, "_SMALLEST_SPLIT_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: get_final_plan(discover_queries()[name](spark, sample_dir))


def count_shuffles(plan):
    return len(re.findall(r"- Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("request_routing", 0),
        ("month_windows", 0),
        ("task_validation", 0),
        ("reduce_documents", 0),
        ("pair_latest", 1),
        ("running_player_average", 1),
        ("team_match_stats", 1),
        ("match_contribution", 1),
        ("gold_lead_swings", 1),
        ("monthly_kills_average", 2),
        ("lane_matchups", 2),
        ("pending_halves", 3),
    ],
)
def test_shuffle_count(plan_of, name, expected):
    assert count_shuffles(plan_of(name)) == expected


@pytest.mark.parametrize(
    "name",
    ["player_spider", "pending_halves", "backfill_coverage", "download_progress"],
)
def test_each_payload_is_parsed_once(plan_of, name):
    # One call for results and one for timelines.
    assert plan_of(name).count("from_json(") == 2


@pytest.mark.parametrize(
    "name",
    ["window_match_ids", "queue_depth", "block_active_downloads", "rate_limit_peaks"],
)
def test_no_cross_joins_forced_broadcasts_single_partitions_or_python_udfs(
    plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas", plan_of(name)
    )


def test_unused_columns_and_nested_fields_are_pruned(plan_of):
    assert "body" not in plan_of("fetch_outcomes") + plan_of("rate_limit_peaks")
    assert not re.search("itemIds|gold|events", plan_of("monthly_kills_average"))


def test_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of("window_match_ids")
    assert "EqualTo(queue_id,420)" in plan and "EqualTo(queue_name,matchIds)" in plan
    assert "LessThanOrEqual(log_offset" in plan_of("topic_head")


@pytest.mark.parametrize("name", ["season_leaderboard", "most_used_items"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))
