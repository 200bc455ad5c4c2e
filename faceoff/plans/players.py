"""Players compared by where they shoot from, and shots put on equal terms.

Profiles, weights and distance tables are counts per group: the feed is reduced to
them before anything is joined or compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import defending_team, has_side, is_attempt, shooting_team
from faceoff.operators.running import running_totals
from faceoff.plans.shooting import DEDUP_CTE, grid_cell, located


def shooter_profiles(shots: DataFrame, cell_feet: int = 10) -> DataFrame:
    """The number of attempts of each player from each cell of the location grid."""
    attempts = located(shots.where(is_attempt() & F.col("shooterPlayerId").isNotNull()))
    return attempts.groupBy(F.col("shooterPlayerId").alias("player"), *grid_cell(cell_feet)).agg(F.count("*").alias("attempts"))


def _most_similar(k: int):
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` players of ``right`` most similar to each player of ``left``."""
        if left.empty or right.empty:
            return pd.DataFrame({"player": [], "similar": [], "similarity": []})
        cells = pd.concat([left, right]).groupby(["cell_x", "cell_y"]).ngroup().to_numpy()

        def counts(part: pd.DataFrame, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            players, rows = np.unique(part["player"], return_inverse=True)
            table = np.zeros((len(players), cells.max() + 1))
            table[rows, columns] = part["attempts"]
            return players, table

        (a, a_counts), (b, b_counts) = counts(left, cells[:len(left)]), counts(right, cells[len(left):])
        common = a_counts @ b_counts.T
        cosine = common / np.sqrt(np.outer((a_counts ** 2).sum(axis=1), (b_counts ** 2).sum(axis=1)))
        cosine = np.where((common > 0) & (a[:, None] != b), np.floor(cosine * 1e6 + 0.5) / 1e6, -1.0)
        best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]  # players are sorted, so ties go to the smaller id
        found = pd.DataFrame({"player": np.repeat(a, best.shape[1]), "similar": b[best].ravel(),
                              "similarity": np.take_along_axis(cosine, best, axis=1).ravel()})
        return found[found["similarity"] >= 0]
    return compare


def similar_shooters(profiles: DataFrame, players: int, k: int = 5, block_players: int = 2000) -> DataFrame:
    """For each player the ``k`` others with the most similar profile, by cosine.

    ``players`` is the number of players in ``profiles``.  They are dealt out to blocks, and
    every block is compared with every other as a product of two matrices; each comparison
    passes on only ``k`` rows per player.
    """
    blocks = players // block_players + 1
    dealt = profiles.withColumn("block", F.pmod(F.xxhash64("player"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking, asked = (dealt.withColumns({own: F.col("block"), other: every}) for own, other in (("a", "b"), ("b", "a")))
    found = asking.groupBy("a", "b").cogroup(asked.groupBy("a", "b")).applyInPandas(
        _most_similar(k), "player long, similar long, similarity double")
    place = F.row_number().over(Window.partitionBy("player").orderBy(F.desc("similarity"), "similar"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("player").alias("shooterPlayerId"), "rank", F.col("similar").alias("similar_player_id"), "similarity")


def score_adjusted_shot_share(shots: DataFrame) -> DataFrame:
    """Each team's share of attempts, with home and away attempts weighted equally at every score and season."""
    attempts = shots.where(is_attempt() & has_side()).select(
        "season", "team", (F.col("homeTeamGoals") - F.col("awayTeamGoals")).alias("lead"),
        shooting_team().alias("shooting"), defending_team().alias("facing")).where("lead is not null")
    counts = attempts.groupBy("season", "lead", "team", "shooting", "facing").agg(F.count("*").alias("n"))
    situation = F.sum("n").over(Window.partitionBy("season", "lead"))
    weight = situation / 2 / F.sum("n").over(Window.partitionBy("season", "lead", "team"))
    sides = counts.withColumn("weighted", F.col("n") * weight).select("season", F.inline(F.array(*[
        F.struct(F.col(team).alias("teamCode"), *[F.when(F.lit(own), F.col(c)).otherwise(0).alias(f"{c}_{name}")
                                                  for name, own in (("for", team == "shooting"), ("against", team == "facing")) for c in ("n", "weighted")])
        for team in ("shooting", "facing")])))
    table = sides.groupBy("season", "teamCode").agg(*[F.sum(f"{c}_{name}").alias(f"{c}_{name}") for c in ("n", "weighted") for name in ("for", "against")])
    share = lambda c: F.col(f"{c}_for") / (F.col(f"{c}_for") + F.col(f"{c}_against"))
    return table.select("season", "teamCode", F.col("n_for").alias("attempts_for"), F.col("n_against").alias("attempts_against"),
                        share("n").alias("shot_share"), share("weighted").alias("adjusted_share"))


def rink_adjusted_distances(shots: DataFrame, parts: int = 1000) -> DataFrame:
    """Every attempt with the distance that stands at the same place among the season's distances as its own does at its rink.

    Both orders come from counts per distance, in blocks of whole feet.  A place in the
    season lies between the running counts of two neighbouring distances; those stretches are
    found by an equi-join on ``parts`` equal parts of the season.
    """
    attempts = shots.where(is_attempt() & F.col("shotDistance").isNotNull()).select("shotID", "season", "homeTeamCode", "shotDistance")
    counts = attempts.groupBy("season", "homeTeamCode", "shotDistance").agg(F.count("*").alias("rows"))

    def ordered(counts: DataFrame, group: list[str]) -> DataFrame:
        in_order = running_totals(counts.withColumn("_feet", F.floor("shotDistance")), group, "_feet", ["shotDistance"], ["rows"])
        totals = counts.groupBy(*group).agg(F.sum("rows").alias("total"))
        return in_order.join(totals, group).select(*group, "shotDistance", "rows", F.col("cum_rows").alias("place"), "total")

    season = ordered(counts.groupBy("season", "shotDistance").agg(F.sum("rows").alias("rows")), ["season"]).select(
        "season", F.col("shotDistance").alias("adjusted_distance"), (F.col("place") - F.col("rows") + 1).alias("first"),
        F.col("place").alias("last"), F.col("total").alias("season_total"))
    part = lambda place: F.floor((F.col(place) - 1) * parts / F.col("season_total"))
    stretches = season.withColumn("part", F.explode(F.sequence(part("first"), part("last"))))
    # The first place in the season whose share is at least the rink's, in whole numbers.
    wanted = F.expr("(cast(place as decimal(38, 0)) * season_total + total - 1) div total")
    rinks = ordered(counts, ["season", "homeTeamCode"]).join(season.groupBy("season").agg(F.max("last").alias("season_total")), "season")
    adjusted = (rinks.withColumn("wanted", wanted).withColumn("part", part("wanted")).drop("season_total").join(stretches, ["season", "part"])
                .where(F.col("wanted").between(F.col("first"), F.col("last"))).select("season", "homeTeamCode", "shotDistance", "adjusted_distance"))
    return attempts.join(adjusted, ["season", "homeTeamCode", "shotDistance"]).select(
        "shotID", "season", "homeTeamCode", "shotDistance", "adjusted_distance")


# Reference SQL (DuckDB).

SIMILAR_SHOOTERS_SQL = DEDUP_CTE + """, profiles AS (
  SELECT shooterPlayerId AS player, CAST(floor(abs(xCord) / 10) AS INTEGER) AS x,
         CAST(floor(CASE WHEN xCord < 0 THEN -yCord ELSE yCord END / 10) AS INTEGER) AS y, count(*) AS n
  FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND shooterPlayerId IS NOT NULL AND xCord IS NOT NULL AND yCord IS NOT NULL
  GROUP BY ALL
), norms AS (
  SELECT player, sum(n * n) AS square FROM profiles GROUP BY player
), pairs AS (
  SELECT a.player, b.player AS other, sum(a.n * b.n) AS common FROM profiles a JOIN profiles b USING (x, y) WHERE a.player <> b.player GROUP BY ALL
), ranked AS (
  SELECT p.player, p.other, round(common / sqrt(CAST(a.square AS DOUBLE) * b.square), 6) AS similarity,
         row_number() OVER (PARTITION BY p.player ORDER BY similarity DESC, p.other) AS rank
  FROM pairs p JOIN norms a ON a.player = p.player JOIN norms b ON b.player = p.other
)
SELECT player AS shooterPlayerId, CAST(rank AS INTEGER) AS rank, other AS similar_player_id, similarity FROM ranked WHERE rank <= 5"""

SCORE_ADJUSTED_SHOT_SHARE_SQL = DEDUP_CTE + """, attempts AS (
  SELECT season, team, homeTeamGoals - awayTeamGoals AS lead, homeTeamCode AS h, awayTeamCode AS a FROM dedup
  WHERE event IN ('SHOT', 'GOAL', 'MISS') AND team IN ('HOME', 'AWAY') AND homeTeamGoals IS NOT NULL AND awayTeamGoals IS NOT NULL
), weighted AS (
  SELECT *, count(*) OVER (PARTITION BY season, lead) / 2 / count(*) OVER (PARTITION BY season, lead, team) AS w FROM attempts
), sides AS (
  SELECT season, CASE team WHEN 'HOME' THEN h ELSE a END AS teamCode, 1 AS f, 0 AS g, w AS wf, 0 AS wg FROM weighted
  UNION ALL SELECT season, CASE team WHEN 'HOME' THEN a ELSE h END, 0, 1, 0, w FROM weighted
)
SELECT season, teamCode, CAST(sum(f) AS BIGINT) AS attempts_for, CAST(sum(g) AS BIGINT) AS attempts_against,
       sum(f) / (sum(f) + sum(g)) AS shot_share, sum(wf) / (sum(wf) + sum(wg)) AS adjusted_share
FROM sides GROUP BY season, teamCode"""

RINK_ADJUSTED_DISTANCES_SQL = DEDUP_CTE + """, attempts AS (
  SELECT shotID, season, homeTeamCode, shotDistance FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND shotDistance IS NOT NULL
), places AS (
  SELECT *, count(*) OVER (PARTITION BY season, homeTeamCode ORDER BY shotDistance) AS place,
         count(*) OVER (PARTITION BY season, homeTeamCode) AS total, count(*) OVER (PARTITION BY season) AS season_total
  FROM attempts
), ordered AS (
  SELECT season, shotDistance AS adjusted_distance, row_number() OVER (PARTITION BY season ORDER BY shotDistance) AS place FROM attempts
)
SELECT p.shotID, p.season, p.homeTeamCode, p.shotDistance, o.adjusted_distance
FROM places p JOIN ordered o ON o.season = p.season AND o.place = (p.place * p.season_total + p.total - 1) // p.total"""
