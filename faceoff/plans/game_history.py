"""Game results over time, and results restored from what the feed lost.

Late and corrected shots change a game's score days after it was played.  The
history keeps every version of a result with the days it was valid.  Goals the
feed lost altogether still show in the running scores and the winner flag that
the other shots of the game carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import goal_time, is_goal, utc_day
from faceoff.plans.shooting import DEDUP_CTE
from faceoff.sources.shots import GAME_KEY


def game_score_history(shots: DataFrame) -> DataFrame:
    """Every version of each game's result: ``version``, the score and the days ``valid_from`` until before ``valid_to``.

    Rows are first reduced to one per game and load day.  The running score of a
    game then is a window over its load days, and only days that changed it stay.
    """
    home, away = (is_goal() & (F.col("team") == side) for side in ("HOME", "AWAY"))
    days = shots.groupBy(*GAME_KEY, utc_day(F.col("ingest_ts")).alias("valid_from")).agg(
        F.count_if(home).alias("home"), F.count_if(away).alias("away"), F.max(F.when(is_goal(), goal_time())).alias("last"))
    game = Window.partitionBy(*GAME_KEY).orderBy("valid_from")
    states = days.select(*GAME_KEY, "valid_from", F.struct(
        F.sum("home").over(game).alias("homeGoals"), F.sum("away").over(game).alias("awayGoals"),
        F.max("last").over(game).alias("lastGoalTime")).alias("state"))
    before = F.lag("state").over(game)
    versions = states.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("changed")
    return versions.select(*GAME_KEY, F.row_number().over(game).alias("version"), "state.*", "valid_from",
                           F.lead("valid_from").over(game).alias("valid_to"))


def missing_goal_recovery(shots: DataFrame) -> DataFrame:
    """Game results with lost goals restored; ``shots`` holds one current version per shot.

    A row shows that each side had at least the score it names before the shot, and
    one more if it is that side's goal.  A playoff game cannot end level, so there the
    winner flag decides when the scores do not.  One aggregate gathers all evidence.
    """
    def goals(side: str, shown: str) -> list[Column]:
        own = F.coalesce(is_goal() & (F.col("team") == side), F.lit(False))
        return [F.count_if(own).alias(f"{side}_counted"), F.max(F.col(shown) + own.cast("int")).alias(f"{side}_shown")]

    games = shots.groupBy("season", "game_id", "homeTeamCode", "awayTeamCode").agg(
        F.max("isPlayOffGame").alias("isPlayOffGame"), F.max("homeTeamWon").alias("won"),
        *goals("HOME", "homeTeamGoals"), *goals("AWAY", "awayTeamGoals"))
    games = games.withColumns({"home": F.greatest("HOME_counted", "HOME_shown"), "away": F.greatest("AWAY_counted", "AWAY_shown")})
    home, away = F.col("home"), F.col("away")
    decides = F.when(F.col("isPlayOffGame") == 1, F.col("won"))
    games = games.select(
        "*", F.when((decides == 1) & (home <= away), away + 1).otherwise(home).cast("long").alias("homeGoals"),
        F.when((decides == 0) & (away <= home), home + 1).otherwise(away).cast("long").alias("awayGoals"))
    return games.select("season", "game_id", "homeTeamCode", "awayTeamCode", "isPlayOffGame", "homeGoals", "awayGoals",
                        (F.col("homeGoals") + F.col("awayGoals") - F.col("HOME_counted") - F.col("AWAY_counted")).alias("restored_goals"))


# Reference SQL (DuckDB).

GAME_SCORE_HISTORY_SQL = """
WITH days AS (
  SELECT DISTINCT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM shot_events
), states AS (
  SELECT d.season, d.game_id, d.homeTeamCode, d.awayTeamCode, d.isPlayOffGame, d.day,
         CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'HOME') AS BIGINT) AS homeGoals,
         CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'AWAY') AS BIGINT) AS awayGoals,
         max(CASE WHEN event = 'GOAL' THEN coalesce(time, 0) END) AS lastGoalTime
  FROM days d JOIN shot_events s ON d.season = s.season AND d.game_id = s.game_id AND d.homeTeamCode = s.homeTeamCode
    AND d.awayTeamCode = s.awayTeamCode AND d.isPlayOffGame IS NOT DISTINCT FROM s.isPlayOffGame
    AND CAST(s.ingest_ts AT TIME ZONE 'UTC' AS DATE) <= d.day
  GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER game = 1 OR (homeGoals, awayGoals, lastGoalTime) IS DISTINCT FROM
    (lag(homeGoals) OVER game, lag(awayGoals) OVER game, lag(lastGoalTime) OVER game) AS changed
  FROM states WINDOW game AS (PARTITION BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame ORDER BY day)
)
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, CAST(row_number() OVER game AS INTEGER) AS version,
       homeGoals, awayGoals, lastGoalTime, day AS valid_from, lead(day) OVER game AS valid_to
FROM marked WHERE changed
WINDOW game AS (PARTITION BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame ORDER BY day)"""

MISSING_GOAL_RECOVERY_SQL = DEDUP_CTE + """, evidence AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, homeTeamWon,
         CASE WHEN event = 'GOAL' AND team = 'HOME' THEN 1 ELSE 0 END AS home_goal,
         CASE WHEN event = 'GOAL' AND team = 'AWAY' THEN 1 ELSE 0 END AS away_goal, homeTeamGoals, awayTeamGoals
  FROM dedup
), games AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, max(isPlayOffGame) AS isPlayOffGame, max(homeTeamWon) AS won,
         sum(home_goal) + sum(away_goal) AS counted,
         greatest(sum(home_goal), coalesce(max(homeTeamGoals + home_goal), 0)) AS h,
         greatest(sum(away_goal), coalesce(max(awayTeamGoals + away_goal), 0)) AS a
  FROM evidence GROUP BY ALL
), decided AS (
  SELECT *, CASE WHEN isPlayOffGame = 1 AND won = 1 AND h <= a THEN a + 1 ELSE h END AS h2,
         CASE WHEN isPlayOffGame = 1 AND won = 0 AND a <= h THEN h + 1 ELSE a END AS a2
  FROM games
)
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, CAST(h2 AS BIGINT) AS homeGoals,
       CAST(a2 AS BIGINT) AS awayGoals, CAST(h2 + a2 - counted AS BIGINT) AS restored_goals
FROM decided"""
