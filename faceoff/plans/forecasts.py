"""Forecasts at the halfway point of a season, and the chance of winning during a game.

A season's regular games are put in order and the first half counts as played.
Forecasts use nothing but the results of played games, of earlier seasons too, and
the list of games to come.

The chance of winning comes from all games: how often the home side won from each
minute and lead.  Games change their lead only a few times, so each game contributes
one row per change, and the counts of all minutes are running totals of those.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import goal_time, has_side, is_goal, regular_flag
from faceoff.functions.points import away_points, home_points
from faceoff.operators.joins import bounded_broadcast
from faceoff.operators.running import running_totals
from faceoff.plans.shooting import DEDUP_CTE
from faceoff.rules import AS_CODED, Rules

GAME = ["season", "game_id", "homeTeamCode", "awayTeamCode"]
MINUTES = 60


def games_in_halves(games: DataFrame, rules: Rules = AS_CODED, block_size: int = 1024) -> DataFrame:
    """Regular-season games with both sides' points and whether they lie in the ``played`` half of their season."""
    pointed = games.where(regular_flag()).select(*GAME, home_points(rules).alias("home_points"), away_points(rules).alias("away_points"),
                                                 F.floor(F.col("game_id") / block_size).alias("_block"))
    ordered = running_totals(pointed, ["season"], "_block", GAME[1:], [])
    counts = pointed.groupBy(F.col("season").alias("_season")).agg(F.count("*").alias("_games"))
    return (ordered.join(F.broadcast(counts), F.col("season").eqNullSafe(F.col("_season")))  # one row per season
            .select(*GAME, "home_points", "away_points", (F.col("row_index") <= F.floor(F.col("_games") / 2)).alias("played")))


def final_standings_forecast(halves: DataFrame) -> DataFrame:
    """The points every team is expected to finish with, from ``games_in_halves``.

    A game to come is worth the season's average of home or away sides so far, plus
    the team's own lead on that average.  The lead is shrunk by how much of the
    spread between teams is more than chance, as seen in this and earlier seasons.
    """
    side = lambda code, points, home: F.struct(F.col(code).alias("teamCode"), F.col(points).alias("points"), F.lit(home).alias("home"))
    sides = halves.select("season", "played", F.inline(F.array(
        side("homeTeamCode", "home_points", True), side("awayTeamCode", "away_points", False))))
    played, home, points = F.col("played"), F.col("home"), F.col("points")
    teams = sides.groupBy("season", "teamCode").agg(
        F.sum("points").alias("actual_points"), F.count_if(~played).alias("games_left"), F.count_if(~played & home).alias("home_left"),
        F.count_if(played).alias("n"), F.count_if(played & home).alias("n_home"),
        *[F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).alias(name) for name, condition, value in (
            ("points_so_far", played, points), ("home_points", played & home, points), ("squares", played, points * points))])

    # What is known at this point: one row per season, with running totals over the seasons before.
    seasons = teams.groupBy("season").agg(*[F.sum(c).alias(c) for c in ("n", "n_home", "home_points", "points_so_far", "squares")],
                                          F.count_if(F.col("n") > 0).alias("teams"))
    so_far = Window.orderBy("season")
    average = lambda total, n: F.coalesce(F.try_divide(total, n), F.try_divide(F.sum(total).over(so_far), F.sum(n).over(so_far)), F.lit(1.5))
    seasons = seasons.select(
        F.col("season").alias("_season"), "n", "teams", average(F.col("home_points"), F.col("n_home")).alias("home_mean"),
        average(F.col("points_so_far") - F.col("home_points"), F.col("n") - F.col("n_home")).alias("away_mean"),
        F.try_divide("squares", "n").alias("square_mean"), F.col("n_home").alias("all_home"))
    seasons = seasons.withColumn("noise", F.col("square_mean") - F.try_divide(
        F.col("all_home") * F.col("home_mean") ** 2 + (F.col("n") - F.col("all_home")) * F.col("away_mean") ** 2, F.col("n")))
    lead = F.col("points_so_far") - F.col("n_home") * F.col("home_mean") - (F.col("n") - F.col("n_home")) * F.col("away_mean")
    teams = teams.join(F.broadcast(seasons.drop("n")), F.col("season").eqNullSafe(F.col("_season"))).withColumn("lead", F.try_divide(lead, F.col("n")))
    spread = teams.groupBy("_season").agg(F.sum(F.col("n") * F.col("lead") ** 2 - F.col("noise")).alias("excess"), F.sum("n").alias("games"))
    spread = spread.select(F.col("_season").alias("_s"), F.greatest(F.lit(0.0), F.coalesce(F.try_divide(
        F.sum("excess").over(Window.orderBy("_season")), F.sum("games").over(Window.orderBy("_season"))), F.lit(0.0))).alias("talent"))
    teams = teams.join(F.broadcast(spread), F.col("season").eqNullSafe(F.col("_s")))

    trust = F.coalesce(F.try_divide(F.col("talent"), F.col("talent") + F.try_divide("noise", "n")), F.lit(0.0))
    to_come = (F.col("home_left") * F.col("home_mean") + (F.col("games_left") - F.col("home_left")) * F.col("away_mean")
               + F.col("games_left") * trust * F.coalesce("lead", F.lit(0.0)))
    bounded = F.least(F.greatest(to_come, F.lit(0.0)), 3.0 * F.col("games_left"))
    return teams.select("season", "teamCode", F.col("points_so_far").cast("long").alias("points_so_far"), "games_left",
                        (F.col("points_so_far") + bounded).alias("expected_points"), F.col("actual_points").cast("long").alias("actual_points"))


def _title_draws(rounds: int, seed: int):
    def draw(pairs: pd.DataFrame) -> pd.DataFrame:
        """Play the games to come of one season ``rounds`` times and share out the first places."""
        season = int(pairs["season"].iloc[0])
        rng = np.random.default_rng([seed, season, int(pairs["part"].iloc[0])])
        pairs = pairs.sort_values(["homeTeamCode", "awayTeamCode"])
        teams, numbers = np.unique(pairs[["homeTeamCode", "awayTeamCode"]].to_numpy(str), return_inverse=True)
        home, away = numbers.reshape(-1, 2).T
        outcomes = sorted({(r["home_points"], r["away_points"]) for results in pairs["results"] for r in results})
        seen = np.zeros((len(pairs), len(outcomes)), np.int64)
        for row, results in enumerate(pairs["results"]):
            for r in results:
                seen[row, outcomes.index((r["home_points"], r["away_points"]))] += r["n"]
        values = np.array(outcomes)
        at_home, on_the_road = (np.zeros((len(teams), len(outcomes)), np.int64) for _ in range(2))
        np.add.at(at_home, home, seen)
        np.add.at(on_the_road, away, seen)
        points = np.zeros((len(teams), rounds), np.int64)
        for row, left in enumerate(pairs["games_left"]):
            pool = at_home[home[row]] + on_the_road[away[row]] - seen[row]  # games of this very pair are in both
            pool = pool if pool.any() else seen.sum(axis=0)
            drawn = rng.multinomial(left, pool / pool.sum(), rounds) + seen[row]
            points[home[row]] += drawn @ values[:, 0]
            points[away[row]] += drawn @ values[:, 1]
        first = points == points.max(axis=0)
        return pd.DataFrame({"season": season, "teamCode": teams, "share": (first / first.sum(axis=0)).sum(axis=1)})
    return draw


def season_title_odds(halves: DataFrame, rounds: int = 1000, parts: int = 20, seed: int = 7) -> DataFrame:
    """Every team's chance of finishing a season first, by playing the games to come ``rounds * parts`` times.

    ``halves`` comes from ``games_in_halves``.  A game to come ends like a random one of
    the played games of its home team at home or its away team away.  Games of the same
    two teams are alike, so a season is one row per such pair, however many games it has.
    With 20,000 rounds a chance is off by 0.0035 on average at most.
    """
    pair = ["season", "homeTeamCode", "awayTeamCode"]
    results = halves.groupBy(*pair, "played", "home_points", "away_points").agg(F.count("*").alias("n"))
    result = F.when(F.col("played"), F.struct("home_points", "away_points", "n"))
    pairs = results.groupBy(*pair).agg(F.sum(F.when(F.col("played"), 0).otherwise(F.col("n"))).alias("games_left"), F.collect_list(result).alias("results"))
    started = results.where("played").select("season").distinct()
    shares = (pairs.join(started, "season", "left_semi").withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts))))
              .groupBy("season", "part").applyInPandas(_title_draws(rounds, seed), "season int, teamCode string, share double"))
    chances = shares.groupBy("season", "teamCode").agg((F.sum("share") / (rounds * parts)).alias("title_chance"))
    points = results.select("season", F.inline(F.array(*[
        F.struct(F.col(team).alias("teamCode"), F.when(F.col("played"), F.col(p) * F.col("n")).otherwise(0).alias("points"))
        for team, p in (("homeTeamCode", "home_points"), ("awayTeamCode", "away_points"))])))
    return points.groupBy("season", "teamCode").agg(F.sum("points").alias("points_so_far")).join(chances, ["season", "teamCode"])


def win_rate_by_minute_and_lead(shots: DataFrame) -> DataFrame:
    """How often the home side won from each minute and lead; ``shots`` holds one current version per shot."""
    scored = is_goal() & has_side()
    minute = F.when(scored, F.greatest(F.ceil(goal_time() / 60), F.lit(0)).cast("int"))
    steps = shots.where(regular_flag()).groupBy(*GAME, minute.alias("minute")).agg(
        F.sum(F.when(~scored, 0).when(F.col("team") == "HOME", 1).otherwise(-1)).alias("step"))
    game = Window.partitionBy(*GAME)
    in_order = game.orderBy("minute")
    after, final = F.sum("step").over(in_order), F.sum("step").over(game)
    moves = steps.select("minute", "step", after.alias("after"), final.alias("final"), (F.row_number().over(in_order) == 1).alias("first"))
    changed = (F.col("step") != 0) & (F.col("minute") <= MINUTES)
    count = lambda when, minute, lead, n: F.when(when, F.struct(minute.alias("minute"), lead.cast("int").alias("home_lead"), F.lit(n).alias("n")))
    moves = moves.select("final", F.inline(F.array_compact(F.array(
        count(F.col("first"), F.lit(0), F.lit(0), 1),
        count(changed, F.col("minute"), F.col("after") - F.col("step"), -1), count(changed, F.col("minute"), F.col("after"), 1)))))
    measures = {"games": F.col("n"), "home_wins": F.when(F.col("final") > 0, F.col("n")), "away_wins": F.when(F.col("final") < 0, F.col("n"))}
    changes = moves.groupBy("minute", "home_lead").agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    grid = changes.select("home_lead").distinct().withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(MINUTES))))
    until_now = Window.partitionBy("home_lead").orderBy("minute")
    counts = grid.join(changes, ["minute", "home_lead"], "left").select(
        "minute", "home_lead", *[F.coalesce(F.sum(name).over(until_now), F.lit(0)).alias(name) for name in measures])
    return counts.where("games > 0").withColumn("home_win_rate", F.col("home_wins") / F.col("games"))


def goal_win_value(shots: DataFrame, win_rates: DataFrame) -> DataFrame:
    """How much each player's goals raised their side's chance of winning, per season.

    ``win_rates`` comes from ``win_rate_by_minute_and_lead``.
    """
    goals = shots.where(regular_flag() & is_goal() & has_side()).select(
        *GAME, "shotID", "shooterPlayerId", goal_time().alias("time"), F.when(F.col("team") == "HOME", 1).otherwise(-1).alias("side"))
    after = F.sum("side").over(Window.partitionBy(*GAME).orderBy("time", "shotID").rowsBetween(Window.unboundedPreceding, 0))
    minute = F.least(F.greatest(F.ceil(F.col("time") / 60), F.lit(0)), F.lit(MINUTES)).cast("int")
    goals = goals.select("season", "shooterPlayerId", "side", minute.alias("minute"), after.cast("int").alias("after")).where("shooterPlayerId is not null")
    # Goals alike in minute, lead and side are worth the same, so they are counted before the rates are looked up.
    goals = goals.groupBy("season", "shooterPlayerId", "side", "minute", "after").agg(F.count("*").alias("n"))
    for name, lead in (("chance_after", F.col("after")), ("chance_before", F.col("after") - F.col("side"))):
        rates = bounded_broadcast(win_rates.select(F.col("minute").alias("_minute"), F.col("home_lead").alias("_lead"), "games", "home_wins", "away_wins"))
        known = F.when(F.col("side") == 1, F.col("home_wins")).otherwise(F.col("away_wins")) / F.col("games")
        own_lead = lead * F.col("side")
        goals = goals.join(rates, (F.col("minute") == F.col("_minute")) & (lead == F.col("_lead")), "left").withColumn(
            name, F.coalesce(known, F.when(own_lead > 0, 1.0).when(own_lead < 0, 0.0).otherwise(0.5))).drop(*rates.columns)
    return goals.groupBy("season", "shooterPlayerId").agg(
        F.sum("n").alias("goals"), F.round(F.sum(F.col("n") * (F.col("chance_after") - F.col("chance_before"))), 6).alias("win_value"))


# Reference SQL (DuckDB).

WIN_RATE_BY_MINUTE_AND_LEAD_CTE = DEDUP_CTE + """, regular AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, shotID, shooterPlayerId, coalesce(time, 0) AS t,
         CASE WHEN event = 'GOAL' AND team = 'HOME' THEN 1 WHEN event = 'GOAL' AND team = 'AWAY' THEN -1 ELSE 0 END AS side
  FROM dedup WHERE isPlayOffGame = 0
), finals AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, sum(side) AS final FROM regular GROUP BY ALL
), leads AS (
  SELECT m.minute, f.final, (SELECT coalesce(sum(side), 0) FROM regular r WHERE r.season = f.season AND r.game_id = f.game_id
    AND r.homeTeamCode = f.homeTeamCode AND r.awayTeamCode = f.awayTeamCode AND r.t <= 60 * m.minute) AS home_lead
  FROM finals f, (SELECT unnest(range(61)) AS minute) m
), rates AS (
  SELECT CAST(minute AS INTEGER) AS minute, CAST(home_lead AS INTEGER) AS home_lead, count(*) AS games,
         count(*) FILTER (WHERE final > 0) AS home_wins, count(*) FILTER (WHERE final < 0) AS away_wins
  FROM leads GROUP BY ALL
)"""

WIN_RATE_BY_MINUTE_AND_LEAD_SQL = WIN_RATE_BY_MINUTE_AND_LEAD_CTE + "SELECT *, home_wins / games AS home_win_rate FROM rates"

GOAL_WIN_VALUE_SQL = WIN_RATE_BY_MINUTE_AND_LEAD_CTE + """, goals AS (
  SELECT season, shooterPlayerId, side, least(greatest(ceil(t / 60), 0), 60) AS minute,
         sum(side) OVER (PARTITION BY season, game_id, homeTeamCode, awayTeamCode ORDER BY t, shotID ROWS UNBOUNDED PRECEDING) AS after
  FROM regular WHERE side <> 0
), valued AS (
  SELECT g.*, coalesce(CASE WHEN side = 1 THEN a.home_wins ELSE a.away_wins END / a.games, 0.5 + 0.5 * sign(after * side))
    - coalesce(CASE WHEN side = 1 THEN b.home_wins ELSE b.away_wins END / b.games, 0.5 + 0.5 * sign((after - side) * side)) AS value
  FROM goals g LEFT JOIN rates a ON a.minute = g.minute AND a.home_lead = after
  LEFT JOIN rates b ON b.minute = g.minute AND b.home_lead = after - side
)
SELECT season, shooterPlayerId, count(*) AS goals, round(sum(value), 6) AS win_value
FROM valued WHERE shooterPlayerId IS NOT NULL GROUP BY season, shooterPlayerId"""
