"""Model queries over a folder of tables: expected goals, game outcomes, team strengths.

The model jobs save what they train and write what they score to a fresh run
folder in the session's shared folder, then return the stored scores.  The
deduplicated training attempts are stored first, so fitting the feature
stages, the regression and scoring each read a plain table instead of
recomputing the dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.jobs.analytics import current_shots
from faceoff.plans import games as G
from faceoff.plans import models as M
from faceoff.plans import player_effects as PE
from faceoff.sources.shots import shots_in
from faceoff.sources.tables import run_folder, write_and_reload, write_table

XG_COLUMNS = ["season", "event", "shotType", "shotDistance", "shotAngle", "team", "homeTeamCode", "awayTeamCode"]
FIRST_SCORED_SEASON = 2021


def _train_and_score_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "expected_goals")
    attempts = write_and_reload(M.xg_attempts(current_shots(spark, data_dir, XG_COLUMNS)), f"{folder}/attempts")
    model = M.train_xg_model(attempts, FIRST_SCORED_SEASON - 1)
    model.write().save(f"{folder}/model")
    recent = attempts.where(attempts["season"] >= FIRST_SCORED_SEASON)
    scored = M.score_xg(model, recent, keep=["team", "homeTeamCode", "awayTeamCode", "event"])
    return write_and_reload(scored, f"{folder}/scored")


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on seasons up to 2020, save the model, score 2021 onward and store the scores."""
    return _train_and_score_xg(spark, data_dir).select("shotID", "season", "xg")


def team_expected_goals(spark: SparkSession, data_dir: str, scored: str | None = None) -> DataFrame:
    """Expected and scored goals per team; ``scored`` names stored scores of an earlier run to use instead of training."""
    return M.team_expected_goals(spark.read.parquet(scored) if scored else _train_and_score_xg(spark, data_dir))


def shot_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shooting zones, store every attempt with its zone and report how often each zone scores."""
    folder = run_folder(spark, "shot_zones")
    attempts = write_and_reload(M.placed_attempts(current_shots(spark, data_dir, ["event", "xCord", "yCord"])), f"{folder}/attempts")
    labelled = M.label_zones(attempts)
    zones = write_and_reload(M.zone_report(labelled), f"{folder}/zones")
    write_table(labelled.join(F.broadcast(zones.select("cluster", "zone")), "cluster").drop("cluster"), f"{folder}/labelled")
    return zones.drop("cluster")


def game_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability of every regular game from 2021 on, learned from earlier seasons."""
    folder = run_folder(spark, "game_outcome")
    features = write_and_reload(M.game_outcome_features(G.game_results(shots_in(spark, data_dir))), f"{folder}/features")
    model = M.train_game_outcome_model(features, FIRST_SCORED_SEASON - 1)
    model.write().save(f"{folder}/model")
    scored = M.score_game_outcomes(model, features.where(features["season"] >= FIRST_SCORED_SEASON))
    return write_and_reload(scored, f"{folder}/scored")


def bradley_terry_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bradley_terry_strength(G.game_results(shots_in(spark, data_dir)))


def shooter_goalie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shooter's and goalie's own effect on the odds of a goal, all seasons together."""
    faced = PE.faced_shots(current_shots(spark, data_dir, ["event", "shooterPlayerId", "goalieIdForShot", "shotDistance"]))
    return PE.shooter_goalie_effects(write_and_reload(faced, run_folder(spark, "faced_shots")))
