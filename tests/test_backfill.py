"""Tests for backfill month ranges and the matches listed in each window."""

import pytest

from matchloom.functions.periods import parse_month
from matchloom.operators.backfill import with_month_range, list_matches, month_windows
from tests.builders import to_epoch_seconds, table
from tests.compare import assert_same_rows


def windows(spark, as_of, lower_month="202407", **options):
    month_range_df = with_month_range(
        spark.sql("SELECT 'p1' AS puuid"), f"DATE '{as_of}'", lower_month, **options
    )
    return month_windows(month_range_df).orderBy("month").collect()


@pytest.mark.parametrize(
    ("as_of", "include_lower_month", "months"),
    [
        ("2024-10-15", False, ["2024-08", "2024-09", "2024-10"]),
        ("2024-10-15", True, ["2024-07", "2024-08", "2024-09", "2024-10"]),
        ("2024-07-15", False, ["2024-07"]),
        ("2024-06-15", False, []),
        ("2024-06-15", True, []),
    ],
)
def test_windows_cover_expected_months(spark, as_of, include_lower_month, months):
    assert [
        row.month
        for row in windows(spark, as_of, include_lower_month=include_lower_month)
    ] == months


def test_windows_are_contiguous_across_years(spark):
    rows = windows(spark, "2024-02-01", "200001")
    assert len(rows) == 24 * 12 + 1
    assert all(
        earlier.end_ts + 1 == later.start_ts for earlier, later in zip(rows, rows[1:])
    )
    assert rows[-1].end_ts == to_epoch_seconds("2024-02-29T23:59:59")


@pytest.mark.parametrize(
    "text", ["", "2024", "202413", "202400", "2024-7", "202407\n", "٢٠٢٤٠٧"]
)
def test_parse_month_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="not a month"):
        parse_month(text)


def test_list_matches_handles_extreme_timestamps_and_invalid_bounds(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    game_starts = [("a", min_long), ("b", -1), ("b", 1), ("c", max_long)]
    base_listing = {"puuid": "p1", "queue_id": 420, "match_type": "ranked"}
    listings_df = table(
        spark,
        "match_listings",
        [
            {**base_listing, "match_id": match_id, "game_start": ts}
            for match_id, ts in game_starts
        ],
    )
    bounds = [
        (1, "p1", min_long, max_long),
        (2, "p1", 0, 1),
        (3, "p1", 1, -1),
        (4, "p1", None, max_long),
    ]
    windows_df = spark.createDataFrame(
        bounds, "id int, puuid string, start_ts bigint, end_ts bigint"
    )
    matches_df = list_matches(windows_df, listings_df)
    expected = [(1, "a", min_long), (1, "b", -1), (1, "c", max_long), (2, "b", 1)]
    assert_same_rows(
        matches_df.select("id", "match_id", "game_start").collect(), expected
    )
