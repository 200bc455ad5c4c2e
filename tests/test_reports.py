"""All league reports from one stored games table equal the per-query results."""

from __future__ import annotations

import tempfile

from faceoff.jobs import analytics, league, models
from faceoff.jobs.reports import REPORTS, SHOT_REPORTS, build_league_reports, build_shot_reports
from faceoff.plans.games import GAME_RESULTS_DOCUMENTED_SQL, documented_games, game_results
from faceoff.sources.shots import shots_in
from tests.conftest import assert_same_rows, duck

PER_QUERY = {
    "playoff_records": league.playoff_records,
    "playoff_records_documented": league.playoff_records_documented,
    "best_playoff_teams": league.best_playoff_teams,
    "playoff_series_results": league.playoff_series_results,
    "regular_season_standings": league.regular_season_standings,
    "regular_season_standings_documented": league.regular_season_standings_documented,
    "worst_regular_teams": league.worst_regular_teams,
    "best_regular_teams": league.best_regular_teams,
    "league_table_ranked": league.league_table_ranked,
    "standings_by_division": league.standings_by_division,
    "season_over_season_change": league.season_over_season_change,
    "strength_of_schedule": league.strength_of_schedule,
    "season_awards": league.season_awards,
    "home_away_records": analytics.home_away_records,
    "head_to_head_records": analytics.head_to_head_records,
    "season_scoring_summary": analytics.season_scoring_summary,
    "team_form_progression": analytics.team_form_progression,
    "longest_winning_streaks": analytics.longest_winning_streaks,
    "overtime_records": analytics.overtime_records,
    "bradley_terry_strength": models.bradley_terry_strength,
}


def test_documented_games_from_stored_games(spark, odd_dir):
    assert_same_rows(documented_games(game_results(shots_in(spark, odd_dir))), duck(odd_dir),
                     GAME_RESULTS_DOCUMENTED_SQL)


def test_reports_equal_per_query_results(spark, odd_dir):
    assert set(PER_QUERY) <= set(REPORTS)
    written = build_league_reports(spark, odd_dir, tempfile.mkdtemp(prefix="reports-"))
    assert set(written) == set(REPORTS) | {"games"}
    for name, job in PER_QUERY.items():
        stored = spark.read.parquet(written[name]).collect()
        assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, job(spark, odd_dir).collect()), key=str), name


SHOT_PER_QUERY = {
    "shot_type_conversion": analytics.shot_type_conversion,
    "team_shooting_efficiency": analytics.team_shooting_efficiency,
    "top_goal_scorers": analytics.top_goal_scorers,
    "goalie_save_percentage": analytics.goalie_save_percentage,
    "shot_location_grid": analytics.shot_location_grid,
    "rebound_shots": analytics.rebound_shots,
    "shooter_conversion": analytics.shooter_conversion,
    "goalie_game_log": analytics.goalie_game_log,
    "shooter_goal_streaks": analytics.shooter_goal_streaks,
    "empty_net_goals": analytics.empty_net_goals,
}


def test_shot_reports_equal_per_query_results(spark, odd_dir):
    assert set(SHOT_PER_QUERY) == set(SHOT_REPORTS)
    written = build_shot_reports(spark, odd_dir, tempfile.mkdtemp(prefix="shot-reports-"))
    for name, job in SHOT_PER_QUERY.items():
        stored = spark.read.parquet(written[name]).collect()
        assert sorted(map(tuple, stored), key=str) == sorted(map(tuple, job(spark, odd_dir).collect()), key=str), name
