"""Learned and fitted models: expected goals, game outcomes and team strengths.

Training runs on Spark ML, whose optimisers aggregate gradients across tasks,
and scoring is a plain projection, so both scale with the feed.  Bradley-Terry
strengths are fitted per season on the season's win matrix: the games are first
reduced to one row per winner, loser and season, so each season's fit sees at
most one row per pair of teams however many games were played.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import is_attempt, is_goal, regular_flag
from faceoff.operators.running import running_totals
from faceoff.operators.sides import team_sides
from faceoff.plans.shooting import attack_position, located

# ---------------------------------------------------------------- expected goals

XG_FEATURES = ["dist", "log_dist", "abs_angle", "angle"]


def xg_attempts(shots: DataFrame) -> DataFrame:
    """Attempts with a distance and angle, their label and model features."""
    rows = shots.where(is_attempt() & F.col("shotDistance").isNotNull() & F.col("shotAngle").isNotNull())
    return rows.select(
        "*",
        is_goal().cast("double").alias("label"),
        F.col("shotDistance").alias("dist"),
        F.log1p(F.greatest(F.col("shotDistance"), F.lit(0.0))).alias("log_dist"),
        F.abs(F.col("shotAngle")).alias("abs_angle"),
        F.col("shotAngle").alias("angle"),
        F.coalesce(F.col("shotType"), F.lit("(none)")).alias("shot_type_key"),
    )


def xg_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="shot_type_key", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=XG_FEATURES + ["type_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4),
    ])


def train_xg_model(attempts: DataFrame, last_training_season: int = 2020) -> PipelineModel:
    return xg_pipeline().fit(attempts.where(F.col("season") <= last_training_season))


def score_xg(model: PipelineModel, attempts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``shotID, season, xg`` (plus ``keep`` columns) for every attempt given."""
    scored = model.transform(attempts)
    return scored.select("shotID", "season", *(keep or []), vector_to_array("probability")[1].alias("xg"))


def team_expected_goals(scored: DataFrame) -> DataFrame:
    """Attempts, goals and summed expected goals per shooting team and season.

    ``scored`` carries the side, team codes and event of each attempt, so no
    join back to the feed is needed.
    """
    team = F.when(F.col("team") == "HOME", F.col("homeTeamCode")).when(F.col("team") == "AWAY", F.col("awayTeamCode"))
    rows = scored.withColumn("teamCode", team).where(F.col("teamCode").isNotNull())
    return rows.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(is_goal()).alias("goals"), F.sum("xg").alias("xg_sum")
    )


# ---------------------------------------------------------------- game outcomes

def _pregame_form(games: DataFrame, block_size: int = 1024) -> DataFrame:
    """Per team side of each regular game: its record in the season before that game.

    Running totals are carried across blocks of game ids, so no task holds a
    whole team-season; the record before a game is the running total less the
    game itself.
    """
    sides = team_sides(games.where(regular_flag()), keep=["season", "game_id"], with_opponent=True)
    sides = sides.select(
        "*",
        (F.col("goalsFor") > F.col("goalsAgainst")).cast("double").alias("won"),
        (F.col("goalsFor") - F.col("goalsAgainst")).cast("double").alias("diff"),
        F.floor(F.col("game_id") / block_size).alias("_block"),
    )
    totals = running_totals(sides, ["season", "teamCode"], "_block", ["game_id", "opponentCode"], ["won", "diff"])
    played = (F.col("row_index") - 1).cast("double")
    return totals.select(
        "season", "game_id", "teamCode", "opponentCode", played.alias("played"),
        F.when(played > 0, (F.col("cum_won") - F.col("won")) / played).otherwise(0.5).alias("win_rate"),
        F.when(played > 0, (F.col("cum_diff") - F.col("diff")) / played).otherwise(0.0).alias("goal_diff"),
    )


OUTCOME_FEATURES = ["home_win_rate", "away_win_rate", "home_goal_diff", "away_goal_diff",
                    "home_prev_win_rate", "away_prev_win_rate", "home_played", "away_played"]


def game_outcome_features(games: DataFrame) -> DataFrame:
    """Regular games with both teams' form before the game and last season's win rate."""
    form = _pregame_form(games)
    last_season = (
        team_sides(games.where(regular_flag()), keep=["season"])
        .groupBy("season", "teamCode")
        .agg(F.avg((F.col("goalsFor") > F.col("goalsAgainst")).cast("double")).alias("prev_win_rate"))
        .withColumn("season", F.col("season") + 1)
    )
    g = games.where(regular_flag()).select(
        "season", "game_id", "homeTeamCode", "awayTeamCode",
        (F.col("homeGoals") > F.col("awayGoals")).cast("double").alias("label"),
    )

    def side(prefix: str, code: str) -> DataFrame:
        return form.select(
            "season", "game_id", F.col("teamCode").alias(code), F.col("opponentCode").alias("_opp"),
            F.col("win_rate").alias(f"{prefix}_win_rate"), F.col("goal_diff").alias(f"{prefix}_goal_diff"),
            F.col("played").alias(f"{prefix}_played"),
        )

    home = side("home", "homeTeamCode").withColumnRenamed("_opp", "awayTeamCode")
    away = side("away", "awayTeamCode").withColumnRenamed("_opp", "homeTeamCode")
    key = ["season", "game_id", "homeTeamCode", "awayTeamCode"]
    out = g.join(home, key, "left").join(away, key, "left")
    for prefix, code in (("home", "homeTeamCode"), ("away", "awayTeamCode")):
        ls = last_season.select(
            "season", F.col("teamCode").alias(code), F.col("prev_win_rate").alias(f"{prefix}_prev_win_rate")
        )
        out = out.join(ls, ["season", code], "left")
    return out.fillna(0.5, [f"{p}_prev_win_rate" for p in ("home", "away")]).fillna(
        0.0, [c for c in OUTCOME_FEATURES if c.endswith(("played", "goal_diff"))]
    ).fillna(0.5, ["home_win_rate", "away_win_rate"])


def train_game_outcome_model(features: DataFrame, last_training_season: int = 2020) -> PipelineModel:
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=OUTCOME_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
    ])
    return pipe.fit(features.where(F.col("season") <= last_training_season))


def score_game_outcomes(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "season", "game_id", "homeTeamCode", "awayTeamCode",
        vector_to_array("probability")[1].alias("home_win_prob"), F.col("label").cast("int").alias("home_won"),
    )


# ---------------------------------------------------------------- Bradley-Terry

BT_SCHEMA = "season int, teamCode string, games long, wins long, strength double"


def win_matrix(games: DataFrame) -> DataFrame:
    """``season, winner, loser, n``: decided regular games per ordered pair of teams."""
    decided = games.where(regular_flag() & (F.col("homeGoals") != F.col("awayGoals")))
    home_won = F.col("homeGoals") > F.col("awayGoals")
    pairs = decided.select(
        "season",
        F.when(home_won, F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("winner"),
        F.when(home_won, F.col("awayTeamCode")).otherwise(F.col("homeTeamCode")).alias("loser"),
    )
    return pairs.groupBy("season", "winner", "loser").agg(F.count(F.lit(1)).alias("n"))


def _strongly_connected(wins: np.ndarray) -> bool:
    """Whether every team can reach every other along 'beat' edges, both ways."""
    k = wins.shape[0]
    adj = wins > 0
    for graph in (adj, adj.T):
        seen = np.zeros(k, dtype=bool)
        seen[0] = True
        frontier = [0]
        while frontier:
            nxt = np.where(graph[frontier].any(axis=0) & ~seen)[0]
            seen[nxt] = True
            frontier = list(nxt)
        if not seen.all():
            return False
    return True


def fit_bradley_terry(pairs: pd.DataFrame, tol: float = 1e-12, max_iter: int = 100000) -> pd.DataFrame:
    """Maximum-likelihood strengths of one season from its win matrix (MM iterations).

    Strengths are scaled to geometric mean 1.  When the maximum does not exist
    (the 'beat' graph is not strongly connected) every strength is null.
    """
    season = pairs["season"].iloc[0]
    teams = sorted(set(pairs["winner"]) | set(pairs["loser"]))
    index = {t: i for i, t in enumerate(teams)}
    k = len(teams)
    wins = np.zeros((k, k))
    np.add.at(wins, (pairs["winner"].map(index).to_numpy(), pairs["loser"].map(index).to_numpy()), pairs["n"].to_numpy())
    meetings = wins + wins.T
    w = wins.sum(axis=1)
    games = meetings.sum(axis=1)
    strength = np.full(k, np.nan)
    if k >= 2 and _strongly_connected(wins):
        s = np.ones(k)
        for _ in range(max_iter):
            denom = (meetings / (s[:, None] + s[None, :])).sum(axis=1)
            new = w / denom
            new = new / np.exp(np.log(new).mean())
            done = np.max(np.abs(new - s) / new) < tol
            s = new
            if done:
                break
        else:
            raise RuntimeError(f"the strengths of season {season} did not settle in {max_iter} steps")
        strength = s
    return pd.DataFrame({
        "season": season, "teamCode": teams, "games": games.astype("int64"), "wins": w.astype("int64"),
        "strength": strength,
    })


def bradley_terry_strength(games: DataFrame) -> DataFrame:
    """Per season, each team's Bradley-Terry strength from decided regular-season games."""
    def fit(pairs: pd.DataFrame) -> pd.DataFrame:
        return fit_bradley_terry(pairs)

    return win_matrix(games).groupBy("season").applyInPandas(fit, BT_SCHEMA)


# ---------------------------------------------------------------- shooting zones

ZONES = 8
ZONE_STARTS = 5


def placed_attempts(shots: DataFrame) -> DataFrame:
    """Attempts with known coordinates as ``shotID``, ``x``, ``y`` (every attack mirrored to one end) and ``goal``."""
    x, y = attack_position()
    return located(shots.where(is_attempt())).select("shotID", x.alias("x"), y.alias("y"), is_goal().alias("goal"))


def label_zones(attempts: DataFrame, zones: int = ZONES, starts: int = ZONE_STARTS) -> DataFrame:
    """``attempts`` with the ``cluster`` of their position and its centre, by the best of several K-Means runs.

    Runs work on distinct positions weighted by their attempts.  With no more
    positions than ``zones``, each position is its own cluster.
    """
    spots = attempts.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("n"))
    if spots.limit(zones + 1).count() <= zones:
        alone = spots.select("x", "y", (F.row_number().over(Window.orderBy("x", "y")) - 1).alias("cluster"),  # few rows
                             F.col("x").alias("center_x"), F.col("y").alias("center_y"))
        return attempts.join(F.broadcast(alone), ["x", "y"])
    place = VectorAssembler(inputCols=["x", "y"], outputCol="place")
    spots = place.transform(spots).cache()
    runs = [KMeans(k=zones, seed=seed, maxIter=100, tol=0.01, featuresCol="place", predictionCol="cluster", weightCol="n").fit(spots)
            for seed in range(starts)]
    spots.unpersist()
    best = min(runs, key=lambda model: model.summary.trainingCost)
    centres = F.array(*[F.struct(F.lit(float(x)).alias("center_x"), F.lit(float(y)).alias("center_y")) for x, y in best.clusterCenters()])
    return best.transform(place.transform(attempts)).drop("place").select("*", F.get(centres, F.col("cluster")).alias("c")).select(
        *attempts.columns, "cluster", "c.center_x", "c.center_y")


def zone_report(labelled: DataFrame) -> DataFrame:
    """Attempts and goals per cluster; ``zone`` numbers the clusters from 0 by falling goal rate."""
    out = labelled.groupBy("cluster", "center_x", "center_y").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("goal").alias("goals")).withColumn("goal_rate", F.col("goals") / F.col("attempts"))
    by_rate = Window.orderBy(F.col("goal_rate").desc(), "cluster")  # one row per cluster
    return out.select("cluster", (F.row_number().over(by_rate) - 1).alias("zone"), "center_x", "center_y", "attempts", "goals", "goal_rate")
