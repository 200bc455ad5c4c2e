"""Shooters' finishing and goalies' saving, each freed from whom they met.

The log-odds of a goal are an intercept, a slope times the shot's distance, and one
effect per shooter and per goalie.  Newton's method finds the effects; every step is one
aggregate over the shots, to one row per shooter and goalie who met.  The driver only
solves for the players' effects, whose number does not grow with the shots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.events import is_goal, on_goal

PENALTY = 5.0
TOLERANCE = 1e-9
MOST_STEPS = 50


def faced_shots(shots: DataFrame) -> DataFrame:
    """Shots on goal with a known shooter, goalie and distance."""
    return shots.where(on_goal()).select(
        F.col("shooterPlayerId").alias("shooter"), F.col("goalieIdForShot").alias("goalie"),
        F.col("shotDistance").alias("distance"), is_goal().cast("int").alias("goal")).dropna()


def _has_maximum(faced: DataFrame) -> bool:
    """Whether both outcomes occur and distance alone does not tell them apart."""
    ends = {r["goal"]: r for r in faced.groupBy("goal").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).collect()}
    if len(ends) < 2:
        return False
    miss, goal = ends[0], ends[1]
    same = miss["low"] == miss["high"] == goal["low"] == goal["high"]
    return same or (goal["high"] > miss["low"] and miss["high"] > goal["low"])


def _fit(faced: DataFrame, shooters: np.ndarray, goalies: np.ndarray, penalty: float) -> np.ndarray:
    """The effects of all shooters, then all goalies."""
    spark, n = faced.sparkSession, len(shooters) + len(goalies)
    solution = np.zeros(n + 2)  # effects, intercept, slope
    ridge = np.append(np.full(n, 2 * penalty), [0.0, 0.0])
    for _ in range(MOST_STEPS):
        effects = [F.broadcast(spark.createDataFrame(pd.DataFrame({role: ids, f"{role}_effect": values})))  # one row per player
                   for role, ids, values in (("shooter", shooters, solution[:len(shooters)]), ("goalie", goalies, solution[len(shooters):n]))]
        odds = F.lit(float(solution[n])) + F.lit(float(solution[n + 1])) * F.col("distance") + F.col("shooter_effect") + F.col("goalie_effect")
        chance = 1 / (1 + F.exp(-odds))
        rows = faced.join(effects[0], "shooter").join(effects[1], "goalie").withColumn("p", chance)
        weight, rest, d = F.col("p") * (1 - F.col("p")), F.col("goal") - F.col("p"), F.col("distance")
        sums = rows.groupBy("shooter", "goalie").agg(*[F.sum(v).alias(name) for name, v in (
            ("r", rest), ("rd", rest * d), ("w", weight), ("wd", weight * d), ("wdd", weight * d * d))]).toPandas()
        i, j = np.searchsorted(shooters, sums["shooter"]), len(shooters) + np.searchsorted(goalies, sums["goalie"])
        slope, curve = np.zeros(n + 2), np.zeros((n + 2, n + 2))
        for at in (i, j):
            np.add.at(slope, at, sums["r"])
            np.add.at(curve, (at, at), sums["w"])
            np.add.at(curve, (at, n), sums["w"])
            np.add.at(curve, (at, n + 1), sums["wd"])
        np.add.at(curve, (i, j), sums["w"])
        curve = np.triu(curve) + np.triu(curve, 1).T
        slope[n:] = sums["r"].sum(), sums["rd"].sum()
        curve[n:, n:] = [[sums["w"].sum(), sums["wd"].sum()], [sums["wd"].sum(), sums["wdd"].sum()]]
        step = np.linalg.lstsq(curve + np.diag(ridge), slope - ridge * solution, rcond=None)[0]
        solution += step
        if np.abs(step[:n]).max() < TOLERANCE:
            return solution[:n]
    raise ArithmeticError(f"the effects did not settle within {MOST_STEPS} steps")


def shooter_goalie_effects(faced: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per role and player: shots, goals and the factor by which the player changes the odds of a goal.

    ``faced`` is a stored table from ``faced_shots``.  The effects maximise the
    log-likelihood less ``penalty`` times their squares; without a maximum they are null.
    """
    totals = [faced.groupBy(F.lit(role).alias("role"), F.col(role).alias("playerId")).agg(F.count("*").alias("shots"), F.sum("goal").alias("goals"))
              for role in ("shooter", "goalie")]
    players = totals[0].unionByName(totals[1])
    if not _has_maximum(faced):
        return players.withColumn("odds_factor", F.lit(None).cast("double"))
    ids = [np.sort(faced.select(role).distinct().toPandas()[role].to_numpy()) for role in ("shooter", "goalie")]
    fitted = pd.DataFrame({"role": np.repeat(["shooter", "goalie"], list(map(len, ids))), "playerId": np.concatenate(ids),
                           "odds_factor": np.exp(_fit(faced, *ids, penalty))})
    return players.join(F.broadcast(faced.sparkSession.createDataFrame(fitted)), ["role", "playerId"])
