"""Tests that approximate aggregates match the exact values within their error bounds."""

import math

import pytest

from matchloom.plans.events.queries import (
    approx_active_players,
    approx_metric_quantiles,
)
from matchloom.plans.index import load_sql_statements
from matchloom.plans.pairing.queries import approx_pairing_delay
from tests.compare import run_sql

RANK_ERROR = 0.005


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, sorted_values):
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - RANK_ERROR) * len(sorted_values)), 1)
        assert (
            estimate
            in sorted_values[
                min_rank
                - 1 : math.ceil((quantile + RANK_ERROR) * len(sorted_values))
                + 1
            ]
        )
    assert list(estimates.values()) == sorted(estimates.values())


def test_approx_active_players_within_relative_error(spark, data_dir):
    exact_sql = """
        SELECT champion, period, count(*), count(DISTINCT player)
        FROM (SELECT *, year(event_time) || '-S' || (month(event_time) + 3) // 4 AS season,
                     unnest([strftime(event_time, '%Y-%m'), season]) AS period
              FROM player_events)
        WHERE champion || period || player IS NOT NULL GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in run_sql(exact_sql, data_dir)[1]}
    rows = approx_active_players(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in rows} == {
        key: count for key, (count, _) in expected.items()
    }
    for row in rows:
        assert row.active_players == pytest.approx(expected[row[:2]][1], rel=0.05)


def test_approx_metric_quantiles_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT team_position, strftime(event_time, '%Y-%m') AS month, list(metric ORDER BY metric) FROM player_events
        WHERE month IS NOT NULL AND isfinite(metric) AND team_position IN ('TOP', 'JUNGLE', 'MID', 'BOT', 'UTILITY')
        GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in run_sql(exact_sql, data_dir)[1]}
    rows = approx_metric_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in rows} == {
        key: len(metrics) for key, metrics in expected.items()
    }
    for row in rows:
        assert_quantiles(
            {0.1: row.p10, 0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, expected[row[:2]]
        )


def test_approx_pairing_delay_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT strftime(epoch_ms(1000 * earlier), '%Y-%m'), list(delay ORDER BY delay)
        FROM (SELECT match_id, min(arrived) AS earlier, max(arrived) - min(arrived) AS delay
              FROM (SELECT match_id, data_type, min(obtained_at)::BIGINT AS arrived FROM match_envelopes
                    ANTI JOIN ({load_sql_statements()["envelope_quarantine"]}) USING (log_offset) GROUP BY ALL)
              GROUP BY ALL HAVING count(*) = 2)
        GROUP BY ALL"""
    expected = dict(run_sql(exact_sql, data_dir)[1])
    rows = approx_pairing_delay(spark, data_dir).collect()
    assert {row.month: (row.matches, row.max_s) for row in rows} == {
        key: (len(d), d[-1]) for key, d in expected.items()
    }
    for row in rows:
        assert_quantiles(
            {0.5: row.p50_s, 0.9: row.p90_s, 0.99: row.p99_s}, expected[row.month]
        )
