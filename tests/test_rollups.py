"""Test rollups of player rows, both stored and computed on the fly."""

from datetime import date

from matchloom.analytics.players import radar_chart_percentiles
from matchloom.jobs.matches import store_player_stats
from matchloom.jobs.publish import publish_player_stats
from matchloom.jobs.rollups import roll_up_stored, filter_by_periods
from matchloom.operators.match_stats import build_team_rows
from matchloom.operators.pairing import pair_matches
from matchloom.operators.profiles import build_club_profiles, with_seasons
from matchloom.sources.inputs import read_seasons
from matchloom.sources.outputs import read_output
from tests.builders import USER, make_envelopes, to_epoch_seconds, result, table
from tests.compare import get_final_plan

PLAYERS = [{"puuid": "p1", "user_id": USER, "registered": True}]


def make_envelopes_at(spark, *start_times):
    results = [
        result(gameStart=to_epoch_seconds(start_time), team100Id="club")
        for start_time in start_times
    ]
    return table(spark, "match_envelopes", make_envelopes(results))


def stored(spark, output, *start_times):
    store_player_stats(make_envelopes_at(spark, *start_times), output)
    return read_output(spark, f"{output}/player_match_stats")


def test_rollup_of_stored_rows_matches_rollup_of_raw_documents(spark, output):
    start_times = ("2024-09-01T00:00", "2024-12-31T23:59")
    players_df = table(spark, "players", PLAYERS)
    season = ("2024-S3", date(2024, 9, 1), date(2024, 12, 31))
    seasons_df = spark.createDataFrame([season], ["season", "first_day", "last_day"])
    roll_up_stored(stored(spark, output, *start_times), players_df, seasons_df, output)
    publish_player_stats(make_envelopes_at(spark, *start_times), players_df, output)
    output_dfs = (
        read_output(spark, f"{output}/{name}") for name in ("records", "feed")
    )
    rollup_records, published_records = (
        sorted(df.toJSON().collect()) for df in output_dfs
    )
    assert rollup_records == published_records and len(rollup_records) == 6


def test_selected_periods_are_rebuilt_from_their_month_partitions(spark, output):
    def roll_up_match_counts(stats_df, *periods):
        roll_up_stored(
            stats_df,
            table(spark, "players", PLAYERS),
            read_seasons(spark),
            output,
            periods,
        )
        global_df = read_output(spark, f"{output}/records").filter("kind = 'Global'")
        return dict(global_df.select("period", "matches").collect())

    initial_df = stored(
        spark, output, "2024-08-01T00:00", "2024-09-24T23:59", "2025-01-07T00:00"
    )
    assert roll_up_match_counts(initial_df) == {
        "2024-08": 1,
        "2024-09": 1,
        "2024-S2": 2,
        "2025-01": 1,
    }
    updated_df = stored(
        spark,
        output,
        "2024-09-24T23:59",
        "2024-09-25T00:00",
        "2025-01-06T23:59",
        "2025-02-01T00:00",
    )
    assert roll_up_match_counts(updated_df, "2024-08", "2024-S3") == {
        "2024-09": 1,
        "2024-S2": 2,
        "2024-S3": 2,
        "2025-01": 1,
    }
    assert "PartitionFilters: [month" in get_final_plan(
        filter_by_periods(updated_df, read_seasons(spark), ["2024-S3"])
    )


def test_club_profiles_support_season_calendar(spark):
    teams_df = build_team_rows(
        pair_matches(make_envelopes_at(spark, "2025-01-06T23:59", "2025-01-07T00:00"))
    )
    profiles_df = build_club_profiles(with_seasons(teams_df, read_seasons(spark)))
    assert dict(profiles_df.select("period", "matches").collect()) == {
        "2025-01": 2,
        "2024-S3": 1,
    }


def test_percentiles_count_lower_values_and_half_of_ties(spark):
    vision_scores = {1: 10, 2: 20, 3: 20, 4: 30, 5: None}
    match = result(
        lambda slot: {
            "position": "MID" if slot in vision_scores else None,
            "visionScore": vision_scores.get(slot),
        }
    )
    percentiles_df = radar_chart_percentiles(
        pair_matches(table(spark, "match_envelopes", make_envelopes([match])))
    )
    actual = {
        row.puuid: (row.peers, row.percentile)
        for row in percentiles_df.filter("axis = 'visionScore'").collect()
    }
    assert actual == {
        "p1": (4, 0.125),
        "p2": (4, 0.5),
        "p3": (4, 0.5),
        "p4": (4, 0.875),
    }
