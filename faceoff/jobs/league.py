"""League queries over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each function reads ``shot_events`` (and ``teams`` where needed) from
``data_dir``, derives the games table and runs one analysis.  Jobs whose result
is a table of record (games, standings) write it to a fresh run folder in the
session's shared folder and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.jobs.analytics import current_shots
from faceoff.plans import games as G
from faceoff.plans import playoffs as P
from faceoff.plans import shooting as SH
from faceoff.plans import standings as S
from faceoff.rules import AS_CODED, DOCUMENTED
from faceoff.sources.shots import shots_in
from faceoff.sources.tables import run_folder, write_and_reload
from faceoff.sources.teams import teams_in


def _games(spark: SparkSession, data_dir: str, rules=AS_CODED) -> DataFrame:
    return G.game_results(shots_in(spark, data_dir), rules)


def _points(spark: SparkSession, data_dir: str, rules=AS_CODED) -> DataFrame:
    return S.game_points(_games(spark, data_dir, rules), rules)


def _standings(spark: SparkSession, data_dir: str, rules=AS_CODED) -> DataFrame:
    return S.regular_season_standings(_games(spark, data_dir, rules), rules)


def _playoffs(spark: SparkSession, data_dir: str, rules=AS_CODED) -> DataFrame:
    return P.playoff_records(_games(spark, data_dir, rules), rules)


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the games table from the feed and store it, one folder per season."""
    games = _games(spark, data_dir)
    return write_and_reload(games, run_folder(spark, "games"), partition_by=["season"]).select(*G.GAME_COLUMNS)


def game_results_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games(spark, data_dir, DOCUMENTED)


def game_lookup(spark: SparkSession, data_dir: str, game_id: int = G.GAME_LOOKUP_ID,
                season: int | None = None) -> DataFrame:
    return G.game_lookup(_games(spark, data_dir), game_id, season)


def games_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.games_preview(_games(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_games(_games(spark, data_dir))


def game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def game_points_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir, DOCUMENTED)


def playoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _playoffs(spark, data_dir)


def playoff_records_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return _playoffs(spark, data_dir, DOCUMENTED)


def best_playoff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.best_playoff_teams(_playoffs(spark, data_dir))


def best_playoff_teams_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.best_playoff_teams(_playoffs(spark, data_dir, DOCUMENTED))


def best_playoff_team_of_season(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    return P.best_playoff_team_of_season(P.best_playoff_teams(_playoffs(spark, data_dir)), season)


def playoff_series_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.playoff_series_results(_games(spark, data_dir))


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.team_season_totals(_points(spark, data_dir))


def team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.team_wins(_points(spark, data_dir))


def team_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.team_losses(_points(spark, data_dir))


def regular_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings under the legacy rules and store them, one folder per season."""
    stored = write_and_reload(_standings(spark, data_dir), run_folder(spark, "standings"), partition_by=["season"])
    return stored.select(*S.STANDINGS_COLUMNS)


def regular_season_standings_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standings(spark, data_dir, DOCUMENTED)


def team_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    games = _games(spark, data_dir)
    shots = current_shots(spark, data_dir, ["season", "team", "event", "homeTeamCode", "awayTeamCode"])
    return S.team_season_profile(S.regular_season_standings(games), P.playoff_records(games),
                                 SH.team_shooting_efficiency(shots), teams_in(spark, data_dir))


def worst_regular_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.worst_regular_teams(_standings(spark, data_dir))


def worst_regular_teams_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.worst_regular_teams(_standings(spark, data_dir, DOCUMENTED))


def worst_regular_team_of_season(spark: SparkSession, data_dir: str, season: int = 2022) -> DataFrame:
    return S.worst_regular_team_of_season(S.worst_regular_teams(_standings(spark, data_dir)), season)


def best_regular_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.best_regular_teams(_standings(spark, data_dir))


def games_without_regulation_winner(spark: SparkSession, data_dir: str, team: str = S.LOOKUP_TEAM,
                                    season: int = S.LOOKUP_SEASON) -> DataFrame:
    return S.games_without_regulation_winner(_points(spark, data_dir), team, season)


def league_table_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.league_table_ranked(_standings(spark, data_dir, DOCUMENTED))


def standings_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.standings_by_division(_standings(spark, data_dir, DOCUMENTED), teams_in(spark, data_dir))


def season_over_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.season_over_season_change(_standings(spark, data_dir, DOCUMENTED))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    games = _games(spark, data_dir, DOCUMENTED)
    return S.strength_of_schedule(games, S.regular_season_standings(games, DOCUMENTED))


def season_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    games = _games(spark, data_dir)
    best = P.best_playoff_teams(P.playoff_records(games))
    worst = S.worst_regular_teams(S.regular_season_standings(games))
    return S.season_awards(best, worst)


def game_results_as_of(spark: SparkSession, data_dir: str, cutoff=G.AS_OF_CUTOFF) -> DataFrame:
    return G.game_results_as_of(shots_in(spark, data_dir, extra=["ingest_ts"]), cutoff)
