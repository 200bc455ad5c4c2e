"""Approximate queries stay within their allowed error of the exact answer."""

from __future__ import annotations

import math

import pytest

from faceoff.jobs import analytics
from faceoff.jobs import sales as sales_jobs
from tests.conftest import duck


def _rank_ok(values: list, got, q: float, slack: float = 0.01) -> bool:
    """``got`` is a value whose rank lies within ``slack * n`` of the exact rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    lo, hi = max(1, exact - math.floor(slack * n)), min(n, exact + math.floor(slack * n))
    return got in values[lo - 1:hi]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_shooters_within_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = {(r.season, r.teamCode): r.distinct_shooters for r in analytics.approx_distinct_shooters(spark, data_dir).collect()}
    exact = dict(((s, t), n) for s, t, n in duck(data_dir).sql("""
        SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END, count(DISTINCT shooterPlayerId)
        FROM shot_events WHERE team IN ('HOME', 'AWAY') AND shooterPlayerId IS NOT NULL GROUP BY ALL""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_goal_time_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = analytics.approx_goal_time_quantiles(spark, data_dir).collect()
    con = duck(data_dir)
    groups = {}
    for s, f, t in con.sql("SELECT season, isPlayOffGame, time FROM shot_events WHERE event = 'GOAL' AND time IS NOT NULL").fetchall():
        groups.setdefault((s, f), []).append(t)
    assert {(r.season, r.isPlayOffGame) for r in rows} == set(groups)
    for r in rows:
        vals = groups[(r.season, r.isPlayOffGame)]
        assert r.goals == len(vals)
        assert _rank_ok(vals, r.p50_time, 0.5) and _rank_ok(vals, r.p90_time, 0.9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_eu_sales_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = sales_jobs.approx_eu_sales_median_by_genre(spark, data_dir).collect()
    groups = {}
    for g, v in duck(data_dir).sql("SELECT Genre, EU_Sales FROM game_sales WHERE EU_Sales IS NOT NULL").fetchall():
        groups.setdefault(g, []).append(v)
    assert {r.Genre for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.Genre]
        assert r.records == len(vals)
        assert _rank_ok(vals, r.p50_eu, 0.5) and _rank_ok(vals, r.p75_eu, 0.75)
