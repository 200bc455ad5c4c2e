"""Playoff records, best playoff teams and playoff series.

Everything here starts from the games table, which is already one row per game,
and shrinks it to one row per season and team (or team pair) with a partial
aggregate, so the windows that pick a best team run over a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.functions.events import playoff_flag
from faceoff.operators.ranking import first_per_group
from faceoff.operators.sides import team_sides
from faceoff.plans.games import with_games
from faceoff.rules import AS_CODED, Rules

PLAYOFF_COLUMNS = ["season", "teamCode", "games", "wins", "losses"]


def playoff_records(games: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Per season and team: playoff games played, won and lost; winless teams stay."""
    sides = team_sides(games.where(playoff_flag()), keep=["season"])
    gf, ga = F.col("goalsFor"), F.col("goalsAgainst")
    lost = gf <= ga if rules.playoff_draw_is_loss else gf < ga
    return sides.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(lost).alias("losses"),
    )


def best_playoff_teams(playoffs: DataFrame) -> DataFrame:
    """Exactly one record per season: most wins, ties to the smallest team code."""
    return first_per_group(playoffs, ["season"], [F.col("wins").desc(), F.col("teamCode").asc()]).select(
        *PLAYOFF_COLUMNS
    )


def best_playoff_team_of_season(best: DataFrame, season: int = 2022) -> DataFrame:
    """The best playoff team of one season; no row when it had no playoffs."""
    return best.where(F.col("season") == season)


def playoff_series_results(games: DataFrame) -> DataFrame:
    """Per season and team pair: games, wins of each side and who advanced."""
    g = games.where(playoff_flag())
    a_is_home = F.col("homeTeamCode") <= F.col("awayTeamCode")
    pairs = g.select(
        "season",
        F.least("homeTeamCode", "awayTeamCode").alias("team_a"),
        F.greatest("homeTeamCode", "awayTeamCode").alias("team_b"),
        F.when(a_is_home, F.col("homeGoals")).otherwise(F.col("awayGoals")).alias("a_goals"),
        F.when(a_is_home, F.col("awayGoals")).otherwise(F.col("homeGoals")).alias("b_goals"),
    )
    out = pairs.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("team_a_wins"),
        F.count_if(F.col("b_goals") > F.col("a_goals")).alias("team_b_wins"),
    )
    winner = (
        F.when(F.col("team_a_wins") > F.col("team_b_wins"), F.col("team_a"))
        .when(F.col("team_b_wins") > F.col("team_a_wins"), F.col("team_b"))
    )
    return out.withColumn("series_winner", winner)


# Reference SQL (DuckDB).

_PLAYOFF_SIDES = """
sides AS (
  SELECT season, homeTeamCode AS teamCode, homeGoals AS gf, awayGoals AS ga FROM {g} WHERE isPlayOffGame = 1
  UNION ALL
  SELECT season, awayTeamCode, awayGoals, homeGoals FROM {g} WHERE isPlayOffGame = 1
)"""


def _playoff_records_sql(loss_op: str) -> str:
    return f""", {_PLAYOFF_SIDES.format(g='games')},
playoffs AS (
  SELECT season, teamCode, CAST(count(*) AS BIGINT) AS games,
         CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE gf {loss_op} ga) AS BIGINT) AS losses
  FROM sides GROUP BY season, teamCode
)"""


PLAYOFFS_CTE = _playoff_records_sql("<=")
PLAYOFFS_DOCUMENTED_CTE = _playoff_records_sql("<")

_BEST = """
SELECT season, teamCode, games, wins, losses FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY wins DESC, teamCode ASC) AS rn FROM playoffs
) WHERE rn = 1"""

PLAYOFF_RECORDS_SQL = with_games("").rstrip() + PLAYOFFS_CTE + "\nSELECT * FROM playoffs"
PLAYOFF_RECORDS_DOCUMENTED_SQL = with_games("").rstrip() + PLAYOFFS_DOCUMENTED_CTE + "\nSELECT * FROM playoffs"
BEST_PLAYOFF_TEAMS_SQL = with_games("").rstrip() + PLAYOFFS_CTE + _BEST
BEST_PLAYOFF_TEAMS_DOCUMENTED_SQL = with_games("").rstrip() + PLAYOFFS_DOCUMENTED_CTE + _BEST
BEST_PLAYOFF_TEAM_OF_SEASON_SQL = (
    with_games("").rstrip() + PLAYOFFS_CTE + f"\nSELECT * FROM ({_BEST}) WHERE season = 2022"
)

PLAYOFF_SERIES_RESULTS_SQL = with_games(
    """
, pairs AS (
  SELECT season, least(homeTeamCode, awayTeamCode) AS team_a, greatest(homeTeamCode, awayTeamCode) AS team_b,
         CASE WHEN homeTeamCode <= awayTeamCode THEN homeGoals ELSE awayGoals END AS ag,
         CASE WHEN homeTeamCode <= awayTeamCode THEN awayGoals ELSE homeGoals END AS bg
  FROM games WHERE isPlayOffGame = 1
), agg AS (
  SELECT season, team_a, team_b, CAST(count(*) AS BIGINT) AS games,
         CAST(count(*) FILTER (WHERE ag > bg) AS BIGINT) AS team_a_wins,
         CAST(count(*) FILTER (WHERE bg > ag) AS BIGINT) AS team_b_wins
  FROM pairs GROUP BY season, team_a, team_b
)
SELECT *, CASE WHEN team_a_wins > team_b_wins THEN team_a WHEN team_b_wins > team_a_wins THEN team_b END
          AS series_winner
FROM agg"""
)
