"""Models meet their quality laws on held-out seasons; fitted strengths satisfy their equations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from faceoff.jobs import models as model_jobs
from faceoff.plans.models import bradley_terry_strength, fit_bradley_terry


def test_expected_goals_quality(spark, odd_dir):
    scored = model_jobs._train_and_score_xg(spark, odd_dir)
    labelled = scored.withColumn("label", (F.col("event") == "GOAL").cast("double"))
    stats = labelled.agg(F.avg("xg").alias("xg"), F.avg("label").alias("rate"), F.sum("label").alias("goals"),
                         F.min("season").alias("first"), F.min("xg").alias("lo"), F.max("xg").alias("hi")).first()
    assert stats["goals"] >= 100 and stats["first"] >= 2021
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    auc = BinaryClassificationEvaluator(rawPredictionCol="xg", labelCol="label").evaluate(labelled)
    assert auc >= 0.70
    assert abs(stats["xg"] - stats["rate"]) <= 0.15 * stats["rate"]
    teams = model_jobs.team_expected_goals(spark, odd_dir).agg(F.sum("xg_sum"), F.sum("goals")).first()
    assert abs(teams[0] - teams[1]) <= 0.15 * teams[1]


def test_game_outcome_model_beats_a_coin(spark, large_dir):
    scored = model_jobs.game_outcome_model(spark, large_dir).collect()
    assert scored and all(0.0 <= r.home_win_prob <= 1.0 for r in scored)
    assert min(r.season for r in scored) >= 2021
    eps = 1e-12
    loss = -np.mean([r.home_won * math.log(r.home_win_prob + eps) + (1 - r.home_won) * math.log(1 - r.home_win_prob + eps)
                     for r in scored])
    assert loss <= math.log(2) + 0.01


def test_bradley_terry_on_made_up_season():
    # Made-up results: A, B and C all beat each other at least once, D never wins.
    pairs = pd.DataFrame({"season": 2020, "winner": ["A", "B", "C", "A", "B"],
                          "loser": ["B", "C", "A", "C", "A"], "n": [3, 2, 1, 1, 2]})
    fit = fit_bradley_terry(pairs).set_index("teamCode")
    s = fit["strength"]
    assert abs(np.exp(np.log(s).mean()) - 1) < 1e-9
    for i in s.index:
        expected = 0.0
        for _, r in pairs.iterrows():
            if i in (r.winner, r.loser):
                j = r.loser if r.winner == i else r.winner
                expected += r.n * s[i] / (s[i] + s[j])
        assert abs(expected - fit.loc[i, "wins"]) < 1e-6
    never_lost = pd.concat([pairs, pd.DataFrame({"season": [2020], "winner": ["A"], "loser": ["D"], "n": [1]})])
    assert fit_bradley_terry(never_lost)["strength"].isna().all()


def test_bradley_terry_score_equations(spark, large_dir):
    from faceoff.plans.games import game_results
    from faceoff.plans.models import win_matrix
    from faceoff.sources.shots import shots_in

    games = game_results(shots_in(spark, large_dir))
    fitted = bradley_terry_strength(games).toPandas()
    pairs = win_matrix(games).toPandas()
    for season, grp in fitted.dropna(subset=["strength"]).groupby("season"):
        s = dict(zip(grp.teamCode, grp.strength))
        p = pairs[pairs.season == season]
        for team, wins in zip(grp.teamCode, grp.wins):
            mine = p[(p.winner == team) | (p.loser == team)]
            other = np.where(mine.winner == team, mine.loser, mine.winner)
            expected = sum(n * s[team] / (s[team] + s[o]) for n, o in zip(mine.n, other))
            assert abs(expected - wins) < 1e-6


def test_shooting_zones(spark):
    from faceoff.plans.models import label_zones, zone_report

    # Made-up attempts: eight tight groups, then only three positions.
    rng = np.random.default_rng(1)
    rows = [(i, float(i % 8 * 50 + rng.normal()), float(rng.normal()), i % 8 < 2) for i in range(400)]
    attempts = spark.createDataFrame(rows, "shotID long, x double, y double, goal boolean")
    zones = zone_report(label_zones(attempts)).orderBy("zone").collect()
    assert [z.zone for z in zones] == list(range(8)) and [z.attempts for z in zones] == [50] * 8
    assert [z.goal_rate for z in zones] == [1.0] * 2 + [0.0] * 6
    few = spark.createDataFrame([(i, float(i % 3), 0.0, i % 3 == 2) for i in range(9)], attempts.schema)
    assert sorted((z.center_x, z.attempts, z.goals) for z in zone_report(label_zones(few)).collect()) == [(0, 3, 0), (1, 3, 0), (2, 3, 3)]
    assert zone_report(label_zones(attempts.limit(0))).count() == 0
