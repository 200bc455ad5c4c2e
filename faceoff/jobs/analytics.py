"""League and shot analytics over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.plans import feed as FQ
from faceoff.plans import forecasts as FC
from faceoff.plans import game_flow as GF
from faceoff.plans import game_history as GH
from faceoff.plans import games as G
from faceoff.plans import players as PL
from faceoff.plans import shooting as SH
from faceoff.rules import AS_CODED, DOCUMENTED, Rules
from faceoff.sources.shots import read_full_feed, shots_in
from faceoff.sources.tables import run_folder, table_path, write_and_reload


def _games(spark: SparkSession, data_dir: str, rules: Rules = AS_CODED) -> DataFrame:
    return G.game_results(shots_in(spark, data_dir), rules)


def current_shots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of the latest version of every shot.

    Only the named columns (with the shot id and load time) are read and carried
    through the dedup shuffle.
    """
    feed = read_full_feed(spark, table_path(data_dir, "shot_events"))
    keep = ["shotID", "ingest_ts"] + [c for c in columns if c not in ("shotID", "ingest_ts")]
    return FQ.shot_feed_dedup(feed.select(*keep))


def home_away_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.home_away_records(_games(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.head_to_head_records(_games(spark, data_dir))


def season_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.season_scoring_summary(_games(spark, data_dir))


def period_goal_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.period_goal_splits(shots_in(spark, data_dir))


def team_form_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.team_form_progression(_games(spark, data_dir, DOCUMENTED))


def longest_winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.longest_winning_streaks(_games(spark, data_dir))


def first_goal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.first_goal_outcomes(shots_in(spark, data_dir))


def overtime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.overtime_records(_games(spark, data_dir))


def late_goal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.late_goal_share(shots_in(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return GF.comeback_wins(shots_in(spark, data_dir))


def shot_type_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shot_type_conversion(current_shots(spark, data_dir, ["event", "shotType"]))


def team_shooting_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "homeTeamCode", "awayTeamCode", "team", "event"]
    return SH.team_shooting_efficiency(current_shots(spark, data_dir, cols))


def top_goal_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "event", "shooterPlayerId", "shooterName"]
    return SH.top_goal_scorers(current_shots(spark, data_dir, cols))


def goalie_save_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.goalie_save_percentage(current_shots(spark, data_dir, ["season", "event", "goalieIdForShot"]))


def shot_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shot_location_grid(current_shots(spark, data_dir, ["event", "xCord", "yCord"]))


def rebound_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "game_id", "homeTeamCode", "awayTeamCode", "team", "time", "event"]
    return SH.rebound_shots(current_shots(spark, data_dir, cols))


def shooter_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shooter_conversion(current_shots(spark, data_dir, ["season", "event", "shooterPlayerId"]))


def goalie_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "game_id", "event", "goalieIdForShot"]
    return SH.goalie_game_log(current_shots(spark, data_dir, cols))


def shooter_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shooter_goal_streaks(current_shots(spark, data_dir, ["season", "game_id", "event", "shooterPlayerId"]))


def empty_net_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "event", "team", "homeTeamCode", "awayTeamCode", "goalieIdForShot"]
    return SH.empty_net_goals(current_shots(spark, data_dir, cols))


def approx_distinct_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.approx_distinct_shooters(shots_in(spark, data_dir, extra=["shooterPlayerId"]))


def approx_goal_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.approx_goal_time_quantiles(shots_in(spark, data_dir))


def goalie_shot_location_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.goalie_shot_location_save_rates(
        current_shots(spark, data_dir, ["season", "event", "goalieIdForShot", "xCord", "yCord"]))


def special_teams_records(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = current_shots(spark, data_dir, ["season", "event", "team", "homeTeamCode", "awayTeamCode"])
    return SH.special_teams_records(shots, spark.read.parquet(table_path(data_dir, "shot_manpower")))


def game_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return GH.game_score_history(shots_in(spark, data_dir, extra=["ingest_ts"]))


def missing_goal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [*FC.GAME, "isPlayOffGame", "event", "team", "homeTeamGoals", "awayTeamGoals", "homeTeamWon"]
    return GH.missing_goal_recovery(current_shots(spark, data_dir, cols))


def similar_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = PL.shooter_profiles(current_shots(spark, data_dir, ["event", "shooterPlayerId", "xCord", "yCord"]))
    profiles = write_and_reload(profiles, run_folder(spark, "shooter_profiles"))
    return PL.similar_shooters(profiles, profiles.select("player").distinct().count())


def final_standings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.final_standings_forecast(FC.games_in_halves(_games(spark, data_dir)))


def season_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    halves = write_and_reload(FC.games_in_halves(_games(spark, data_dir)), run_folder(spark, "season_halves"))
    return FC.season_title_odds(halves)


def win_rate_by_minute_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.win_rate_by_minute_and_lead(current_shots(spark, data_dir, [*FC.GAME, "isPlayOffGame", "event", "team", "time"]))


def goal_win_value(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = current_shots(spark, data_dir, [*FC.GAME, "isPlayOffGame", "event", "team", "time", "shooterPlayerId"])
    return FC.goal_win_value(shots, win_rate_by_minute_and_lead(spark, data_dir))


def score_adjusted_shot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["season", "event", "team", "homeTeamCode", "awayTeamCode", "homeTeamGoals", "awayTeamGoals"]
    return PL.score_adjusted_shot_share(current_shots(spark, data_dir, cols))


def rink_adjusted_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.rink_adjusted_distances(current_shots(spark, data_dir, ["season", "event", "homeTeamCode", "shotDistance"]))
