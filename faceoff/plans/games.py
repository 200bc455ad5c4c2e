"""Game results derived from the shot feed.

A game is identified by season, game id, both team codes and the playoff flag
(game ids repeat across seasons).  Its score counts the rows whose event is
exactly 'GOAL' on each side; the feed's running-score columns and its winner
flag are not trusted.  Every feed row counts, re-sent copies included, so the
result is what the feed says; use ``shot_feed_dedup`` first for a cleaned view.

The aggregation is one hash aggregate with a partial step before the shuffle:
each task reduces its shots to one row per game before anything moves, and a
game holds a bounded number of shots, so no game key can overload a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.functions.events import goal_time, is_goal
from faceoff.operators.sides import team_sides
from faceoff.rules import AS_CODED, Rules
from faceoff.sources.shots import GAME_KEY

GAME_COLUMNS = GAME_KEY + ["homeGoals", "awayGoals", "lastGoalTime"]


def game_results(shots: DataFrame, rules: Rules = AS_CODED, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per game: goals of each side, the second of the last goal, and ``more`` named aggregates."""
    games = shots.groupBy(*GAME_KEY).agg(
        F.count_if(is_goal() & (F.col("team") == "HOME")).alias("homeGoals"),
        F.count_if(is_goal() & (F.col("team") == "AWAY")).alias("awayGoals"),
        F.max(F.when(is_goal(), goal_time())).alias("lastGoalTime"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )
    if rules.goalless_last_goal_time is not None:
        games = games.withColumn(
            "lastGoalTime", F.coalesce(F.col("lastGoalTime"), F.lit(rules.goalless_last_goal_time))
        )
    return games.select(*GAME_COLUMNS, *(more or {}))


def documented_games(games: DataFrame, goalless_last_goal_time: int = 0) -> DataFrame:
    """Games under the published rules, from games computed under the legacy rules.

    The two differ only in the last-goal time of goalless games, so a stored
    games table serves both without another pass over the feed.
    """
    return games.withColumn(
        "lastGoalTime", F.coalesce(F.col("lastGoalTime"), F.lit(goalless_last_goal_time))
    ).select(*GAME_COLUMNS)


def game_lookup(games: DataFrame, game_id: int, season: int | None = None) -> DataFrame:
    """Games with this id, in every season or only the given one."""
    out = games.where(F.col("game_id") == game_id)
    if season is not None:
        out = out.where(F.col("season") == season)
    return out


def games_preview(games: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` games in key order, a top-k rather than a full sort."""
    return games.orderBy(*[F.col(c).asc_nulls_first() for c in GAME_KEY]).limit(n)


def team_games(games: DataFrame) -> DataFrame:
    """Every game from both sides: ``season, teamCode, goalsFor, goalsAgainst``."""
    return team_sides(games, keep=["season"])


def game_results_as_of(shots: DataFrame, cutoff: dt.datetime, rules: Rules = AS_CODED) -> DataFrame:
    """Game results over only the rows loaded at or before ``cutoff``.

    The cutoff filter reaches the Parquet scan as a pushed filter on
    ``ingest_ts``, so row groups loaded later are skipped.
    """
    return game_results(shots.where(F.col("ingest_ts") <= F.lit(cutoff)), rules)


# Reference SQL (DuckDB) for the queries above, over the raw tables.

GAMES_SQL = """
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
       CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'HOME') AS BIGINT) AS homeGoals,
       CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'AWAY') AS BIGINT) AS awayGoals,
       CAST(max(CASE WHEN event = 'GOAL' THEN coalesce(time, 0) END) AS INTEGER) AS lastGoalTime
FROM shot_events
GROUP BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame
"""

GAMES_DOCUMENTED_SQL = f"""
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, homeGoals, awayGoals,
       CAST(coalesce(lastGoalTime, 0) AS INTEGER) AS lastGoalTime
FROM ({GAMES_SQL}) g
"""


def with_games(body: str) -> str:
    """Prefix ``body`` with the ``games`` and ``games_doc`` CTEs."""
    return f"WITH games AS ({GAMES_SQL}), games_doc AS ({GAMES_DOCUMENTED_SQL})\n{body}"


GAME_LOOKUP_ID = 200000010

GAME_RESULTS_SQL = with_games("SELECT * FROM games")
GAME_RESULTS_DOCUMENTED_SQL = with_games("SELECT * FROM games_doc")
GAME_LOOKUP_SQL = with_games(f"SELECT * FROM games WHERE game_id = {GAME_LOOKUP_ID}")
GAMES_PREVIEW_SQL = with_games(
    "SELECT * FROM games ORDER BY season NULLS FIRST, game_id NULLS FIRST, homeTeamCode NULLS FIRST, "
    "awayTeamCode NULLS FIRST, isPlayOffGame NULLS FIRST LIMIT 20"
)
TEAM_GAMES_SQL = with_games(
    """
SELECT season, homeTeamCode AS teamCode, homeGoals AS goalsFor, awayGoals AS goalsAgainst FROM games
UNION ALL
SELECT season, awayTeamCode, awayGoals, homeGoals FROM games
"""
)

AS_OF_CUTOFF = dt.datetime(2017, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

GAME_RESULTS_AS_OF_SQL = GAMES_SQL.replace(
    "FROM shot_events",
    "FROM shot_events WHERE ingest_ts <= TIMESTAMPTZ '2017-01-01 00:00:00+00'",
)
