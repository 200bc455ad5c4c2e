"""Physical plans: one scan and no join for standings, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from faceoff.jobs import analytics, feed, league, sales
from faceoff.plans.games import game_results

JOINS = ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_standings_scan_feed_once_without_join(spark, small_dir):
    plan = plan_text(league.regular_season_standings_documented(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert not any(j in plan for j in JOINS)


def test_playoff_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(league.playoff_records(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(isPlayOffGame,1\)", plan)


def test_game_results_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(league.game_results_documented(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"season", "game_id", "homeTeamCode", "awayTeamCode", "isPlayOffGame", "time", "team", "event"}


def test_as_of_cutoff_is_pushed(spark, small_dir):
    plan = plan_text(league.game_results_as_of(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(ingest_ts", plan)


@pytest.mark.parametrize("job", [
    league.regular_season_standings_documented, league.best_playoff_teams, league.season_awards,
    analytics.comeback_wins, analytics.top_goal_scorers, analytics.rebound_shots, feed.duplicate_shot_report,
    sales.publisher_share_by_year, sales.top_titles_per_platform, analytics.empty_net_goals,
    analytics.shooter_goal_streaks, analytics.late_goal_share, analytics.goalie_game_log,
    analytics.team_form_progression, analytics.longest_winning_streaks,
])
def test_relational_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(p in plan for p in PYTHON)
