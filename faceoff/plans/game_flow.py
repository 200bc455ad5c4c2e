"""Records, form and in-game flow derived from games and goals.

Per-team records come from the games table split into team sides and one
aggregate.  Sequence questions use windows only after the data has been reduced
to one row per game side or per scoring second: comebacks window over one
game's scoring seconds, and form and streaks window over blocks of a team's
games whose totals are carried from block to block, so no task holds a whole
team-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import goal_time, has_side, is_goal, regular_flag
from faceoff.functions.points import side_points
from faceoff.operators.running import longest_run, running_totals, with_trailing_sum
from faceoff.operators.sides import team_sides
from faceoff.plans.games import GAMES_SQL, with_games
from faceoff.rules import DOCUMENTED, Rules
from faceoff.sources.shots import GAME_KEY


def home_away_records(games: DataFrame) -> DataFrame:
    """Regular-season record of each team at home and away."""
    sides = team_sides(games.where(regular_flag()), keep=["season"], with_venue=True)
    gf, ga = F.col("goalsFor"), F.col("goalsAgainst")
    return sides.groupBy("season", "teamCode", "venue").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(gf == ga).alias("draws"),
        F.count_if(gf < ga).alias("losses"),
        F.sum(gf).alias("goalsFor"),
        F.sum(ga).alias("goalsAgainst"),
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Results between each pair of teams per season, regular and playoff games apart."""
    a_home = F.col("homeTeamCode") <= F.col("awayTeamCode")
    pairs = games.where(F.col("isPlayOffGame").isin(0, 1)).select(
        "season", "isPlayOffGame",
        F.least("homeTeamCode", "awayTeamCode").alias("team_a"),
        F.greatest("homeTeamCode", "awayTeamCode").alias("team_b"),
        F.when(a_home, F.col("homeGoals")).otherwise(F.col("awayGoals")).alias("ag"),
        F.when(a_home, F.col("awayGoals")).otherwise(F.col("homeGoals")).alias("bg"),
    )
    ag, bg = F.col("ag"), F.col("bg")
    return pairs.groupBy("season", "isPlayOffGame", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(ag > bg).alias("team_a_wins"),
        F.count_if(bg > ag).alias("team_b_wins"),
        F.count_if(ag == bg).alias("draws"),
        F.sum(ag).alias("team_a_goals"),
        F.sum(bg).alias("team_b_goals"),
    )


def season_scoring_summary(games: DataFrame, regulation_seconds: int = 3600) -> DataFrame:
    """League-wide goals per game, overtime decisions and level games per season and game type."""
    h, a = F.col("homeGoals"), F.col("awayGoals")
    out = games.groupBy("season", "isPlayOffGame").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(h + a).alias("goals"),
        F.count_if((h != a) & (F.col("lastGoalTime") > regulation_seconds)).alias("overtime_decided"),
        F.count_if(h == a).alias("level_games"),
        F.count_if((h == 0) & (a == 0)).alias("goalless_games"),
    )
    return out.select(
        "season", "isPlayOffGame", "games", "goals", (F.col("goals") / F.col("games")).alias("goals_per_game"),
        "overtime_decided", "level_games", "goalless_games",
    )


def period_goal_splits(feed: DataFrame) -> DataFrame:
    """Goals each team scored per period of play, season and game type."""
    goals = feed.where(is_goal() & has_side()).select(
        "season", "isPlayOffGame", "period",
        F.when(F.col("team") == "HOME", F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("teamCode"),
    )
    return goals.groupBy("season", "teamCode", "isPlayOffGame", "period").agg(F.count(F.lit(1)).alias("goals"))


def _ordered_team_games(games: DataFrame, rules: Rules) -> DataFrame:
    """Regular-season team sides with their points under ``rules``."""
    return team_sides(
        games.where(regular_flag()), keep=["season", "game_id"], with_opponent=True,
        home_extra={"points": side_points(F.col("homeGoals"), F.col("awayGoals"), F.col("lastGoalTime"), rules, True)},
        away_extra={"points": side_points(F.col("awayGoals"), F.col("homeGoals"), F.col("lastGoalTime"), rules, False)},
    )


GAME_ID_BLOCK = 1024
TEAM_SEASON = ["season", "teamCode"]
GAME_ORDER = ["game_id", "opponentCode"]


def _blocked(sides: DataFrame, block_size: int) -> DataFrame:
    """Team sides with the block of consecutive game ids each falls in."""
    return sides.withColumn("_block", F.floor(F.col("game_id") / block_size))


def team_form_progression(games: DataFrame, rules: Rules = DOCUMENTED, form_games: int = 10,
                          block_size: int = GAME_ID_BLOCK) -> DataFrame:
    """Running points total and points over the last ``form_games`` games, after every game.

    A team's games are ordered by game id, then opponent.  The running totals
    are computed per block of game ids and carried across blocks, and the
    recent form is the running total minus the one ``form_games`` games
    earlier, so no task has to hold a whole team-season.
    """
    sides = _blocked(_ordered_team_games(games, rules), block_size)
    totals = running_totals(sides, TEAM_SEASON, "_block", GAME_ORDER, ["points"])
    out = with_trailing_sum(totals, TEAM_SEASON, "points", form_games, "_recent")
    return out.select(
        "season", "teamCode", "game_id", "points",
        F.col("cum_points").cast("bigint").alias("cumulative_points"),
        F.col("_recent").cast("bigint").alias("last10_points"),
    )


def longest_winning_streaks(games: DataFrame, block_size: int = GAME_ID_BLOCK) -> DataFrame:
    """Longest run of consecutive regular-season wins per team and season, in game id order.

    Runs are found inside blocks of game ids and joined up across blocks, so a
    team-season is never held by one task.
    """
    sides = team_sides(games.where(regular_flag()), keep=["season", "game_id"], with_opponent=True)
    wins = _blocked(sides.withColumn("win", (F.col("goalsFor") > F.col("goalsAgainst")).cast("int")), block_size)
    runs = longest_run(wins, TEAM_SEASON, "_block", GAME_ORDER, "win")
    return runs.select("season", "teamCode", F.col("rows").alias("games"), F.col("longest_run").alias("longest_streak"))


def first_goal_outcomes(feed: DataFrame) -> DataFrame:
    """How often each team scores first in regular-season games, and how often it then wins.

    One aggregate over the feed gives each game's score and each side's first
    goal second; no per-goal ordering is needed.
    """
    home_goal = is_goal() & (F.col("team") == "HOME")
    away_goal = is_goal() & (F.col("team") == "AWAY")
    per_game = feed.groupBy(*GAME_KEY).agg(
        F.count_if(home_goal).alias("homeGoals"),
        F.count_if(away_goal).alias("awayGoals"),
        F.min(F.when(home_goal, goal_time())).alias("home_first"),
        F.min(F.when(away_goal, goal_time())).alias("away_first"),
    ).where(regular_flag())
    hf, af = F.col("home_first"), F.col("away_first")
    home_first = hf.isNotNull() & (af.isNull() | (hf < af))
    away_first = af.isNotNull() & (hf.isNull() | (af < hf))
    firsts = per_game.select(
        "season",
        F.when(home_first, F.col("homeTeamCode")).when(away_first, F.col("awayTeamCode")).alias("teamCode"),
        F.when(home_first, F.col("homeGoals") > F.col("awayGoals"))
        .when(away_first, F.col("awayGoals") > F.col("homeGoals")).alias("won"),
    ).where(F.col("teamCode").isNotNull())
    return firsts.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("first_goal_games"), F.count_if(F.col("won")).alias("first_goal_wins")
    )


def comeback_wins(feed: DataFrame) -> DataFrame:
    """Decided games whose winner trailed at some point, with the largest deficit overcome.

    Goals are first summed per game and second, so goals in the same second
    apply together; a running sum over each game's seconds then gives the score
    difference after every scoring second.
    """
    goals = feed.where(is_goal() & F.col("team").isin("HOME", "AWAY")).withColumn("t", goal_time())
    per_second = goals.groupBy(*GAME_KEY, "t").agg(
        (F.count_if(F.col("team") == "HOME") - F.count_if(F.col("team") == "AWAY")).alias("d")
    )
    w = Window.partitionBy(*GAME_KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = per_second.withColumn("diff", F.sum("d").over(w))
    per_game = running.groupBy(*GAME_KEY).agg(
        F.sum("d").alias("final"), F.max("diff").alias("max_diff"), F.min("diff").alias("min_diff")
    )
    home_won = F.col("final") > 0
    out = per_game.where(F.col("final") != 0).select(
        *GAME_KEY,
        F.when(home_won, F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("winner"),
        F.when(home_won, -F.col("min_diff")).otherwise(F.col("max_diff")).cast("int").alias("max_deficit"),
    )
    return out.where(F.col("max_deficit") >= 1)


def overtime_records(games: DataFrame, regulation_seconds: int = 3600) -> DataFrame:
    """Per team and season, regular-season games decided after regulation, won and lost."""
    decided_late = (F.col("homeGoals") != F.col("awayGoals")) & (F.col("lastGoalTime") > regulation_seconds)
    sides = team_sides(games.where(regular_flag() & decided_late), keep=["season"])
    return sides.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("overtime_games"),
        F.count_if(F.col("goalsFor") > F.col("goalsAgainst")).alias("overtime_wins"),
        F.count_if(F.col("goalsFor") < F.col("goalsAgainst")).alias("overtime_losses"),
    )


def late_goal_share(feed: DataFrame, regulation_seconds: int = 3600, late_seconds: int = 300) -> DataFrame:
    """Per team and season, goals and the share of them scored in the last minutes of regulation.

    Goals are feed rows with event exactly 'GOAL' on a valid side, repeated rows
    included as in the games table; late means a time after
    ``regulation_seconds - late_seconds`` and at most ``regulation_seconds``.
    """
    goals = feed.where(is_goal() & has_side()).select(
        "season",
        F.when(F.col("team") == "HOME", F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("teamCode"),
        F.col("time").between(regulation_seconds - late_seconds + 1, regulation_seconds).alias("late"),
    )
    out = goals.groupBy("season", "teamCode").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if(F.col("late")).alias("late_goals")
    )
    return out.withColumn("late_share", F.col("late_goals") / F.col("goals"))


# Reference SQL (DuckDB).

LATE_GOAL_SHARE_SQL = """
WITH g AS (
  SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END AS teamCode,
         time BETWEEN 3301 AND 3600 AS late
  FROM shot_events WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY')
)
SELECT season, teamCode, CAST(count(*) AS BIGINT) AS goals, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_goals,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM g GROUP BY season, teamCode"""

OVERTIME_RECORDS_SQL = with_games(
    """
, late AS (SELECT * FROM games WHERE isPlayOffGame = 0 AND homeGoals <> awayGoals AND lastGoalTime > 3600),
sides AS (
  SELECT season, homeTeamCode AS teamCode, homeGoals AS gf, awayGoals AS ga FROM late
  UNION ALL SELECT season, awayTeamCode, awayGoals, homeGoals FROM late
)
SELECT season, teamCode, CAST(count(*) AS BIGINT) AS overtime_games,
       CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS overtime_wins,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS overtime_losses
FROM sides GROUP BY season, teamCode"""
)

HOME_AWAY_RECORDS_SQL = with_games(
    """
, sides AS (
  SELECT season, homeTeamCode AS teamCode, 'home' AS venue, homeGoals AS gf, awayGoals AS ga FROM games WHERE isPlayOffGame = 0
  UNION ALL SELECT season, awayTeamCode, 'away', awayGoals, homeGoals FROM games WHERE isPlayOffGame = 0
)
SELECT season, teamCode, venue, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS losses,
       CAST(sum(gf) AS BIGINT) AS goalsFor, CAST(sum(ga) AS BIGINT) AS goalsAgainst
FROM sides GROUP BY season, teamCode, venue"""
)

HEAD_TO_HEAD_RECORDS_SQL = with_games(
    """
, pairs AS (
  SELECT season, isPlayOffGame, least(homeTeamCode, awayTeamCode) AS team_a, greatest(homeTeamCode, awayTeamCode) AS team_b,
         CASE WHEN homeTeamCode <= awayTeamCode THEN homeGoals ELSE awayGoals END AS ag,
         CASE WHEN homeTeamCode <= awayTeamCode THEN awayGoals ELSE homeGoals END AS bg
  FROM games WHERE isPlayOffGame IN (0, 1)
)
SELECT season, isPlayOffGame, team_a, team_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE ag > bg) AS BIGINT) AS team_a_wins,
       CAST(count(*) FILTER (WHERE bg > ag) AS BIGINT) AS team_b_wins,
       CAST(count(*) FILTER (WHERE ag = bg) AS BIGINT) AS draws,
       CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals
FROM pairs GROUP BY season, isPlayOffGame, team_a, team_b"""
)

SEASON_SCORING_SUMMARY_SQL = with_games(
    """
SELECT season, isPlayOffGame, CAST(count(*) AS BIGINT) AS games, CAST(sum(homeGoals + awayGoals) AS BIGINT) AS goals,
       CAST(sum(homeGoals + awayGoals) AS DOUBLE) / count(*) AS goals_per_game,
       CAST(count(*) FILTER (WHERE homeGoals <> awayGoals AND lastGoalTime > 3600) AS BIGINT) AS overtime_decided,
       CAST(count(*) FILTER (WHERE homeGoals = awayGoals) AS BIGINT) AS level_games,
       CAST(count(*) FILTER (WHERE homeGoals = 0 AND awayGoals = 0) AS BIGINT) AS goalless_games
FROM games GROUP BY season, isPlayOffGame"""
)

PERIOD_GOAL_SPLITS_SQL = """
SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END AS teamCode, isPlayOffGame, period,
       CAST(count(*) AS BIGINT) AS goals
FROM shot_events WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY')
GROUP BY ALL"""

_DOC_SIDES = """
, sides AS (
  SELECT season, game_id, homeTeamCode AS teamCode, awayTeamCode AS opp, homeGoals AS gf, awayGoals AS ga,
         CAST(CASE WHEN homeGoals > awayGoals THEN (CASE WHEN lastGoalTime > 3600 THEN 2 ELSE 3 END)
              WHEN homeGoals < awayGoals THEN (CASE WHEN lastGoalTime > 3600 THEN 1 ELSE 0 END) ELSE 1 END AS INTEGER) AS points
  FROM games_doc WHERE isPlayOffGame = 0
  UNION ALL
  SELECT season, game_id, awayTeamCode, homeTeamCode, awayGoals, homeGoals,
         CAST(CASE WHEN awayGoals > homeGoals THEN (CASE WHEN lastGoalTime > 3600 THEN 2 ELSE 3 END)
              WHEN awayGoals < homeGoals THEN (CASE WHEN lastGoalTime > 3600 THEN 1 ELSE 0 END) ELSE 1 END AS INTEGER)
  FROM games_doc WHERE isPlayOffGame = 0
)"""

TEAM_FORM_PROGRESSION_SQL = with_games(
    _DOC_SIDES
    + """
SELECT season, teamCode, game_id, points,
  CAST(sum(points) OVER (PARTITION BY season, teamCode ORDER BY game_id, opp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_points,
  CAST(sum(points) OVER (PARTITION BY season, teamCode ORDER BY game_id, opp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT) AS last10_points
FROM sides"""
)

LONGEST_WINNING_STREAKS_SQL = with_games(
    _DOC_SIDES
    + """
, flagged AS (
  SELECT season, teamCode, CASE WHEN gf > ga THEN 1 ELSE 0 END AS win,
         sum(CASE WHEN gf > ga THEN 0 ELSE 1 END) OVER (PARTITION BY season, teamCode ORDER BY game_id, opp
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM sides
), runs AS (SELECT season, teamCode, run, count(*) AS n, sum(win) AS wins FROM flagged GROUP BY ALL)
SELECT season, teamCode, CAST(sum(n) AS BIGINT) AS games, CAST(max(wins) AS INTEGER) AS longest_streak
FROM runs GROUP BY season, teamCode"""
)

FIRST_GOAL_OUTCOMES_SQL = f"""
WITH games AS ({GAMES_SQL}),
goals AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, team, coalesce(time, 0) AS t
  FROM shot_events WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY')
),
firsts AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
         min(t) FILTER (WHERE team = 'HOME') AS hf, min(t) FILTER (WHERE team = 'AWAY') AS af
  FROM goals GROUP BY ALL
),
scored AS (
  SELECT g.season,
         CASE WHEN f.hf IS NOT NULL AND (f.af IS NULL OR f.hf < f.af) THEN g.homeTeamCode
              WHEN f.af IS NOT NULL AND (f.hf IS NULL OR f.af < f.hf) THEN g.awayTeamCode END AS teamCode,
         CASE WHEN f.hf IS NOT NULL AND (f.af IS NULL OR f.hf < f.af) THEN g.homeGoals > g.awayGoals
              WHEN f.af IS NOT NULL AND (f.hf IS NULL OR f.af < f.hf) THEN g.awayGoals > g.homeGoals END AS won
  FROM games g JOIN firsts f ON g.season IS NOT DISTINCT FROM f.season AND g.game_id IS NOT DISTINCT FROM f.game_id
    AND g.homeTeamCode IS NOT DISTINCT FROM f.homeTeamCode AND g.awayTeamCode IS NOT DISTINCT FROM f.awayTeamCode
    AND g.isPlayOffGame IS NOT DISTINCT FROM f.isPlayOffGame
  WHERE g.isPlayOffGame = 0
)
SELECT season, teamCode, CAST(count(*) AS BIGINT) AS first_goal_games,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS first_goal_wins
FROM scored WHERE teamCode IS NOT NULL GROUP BY season, teamCode"""

COMEBACK_WINS_SQL = """
WITH per_second AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, coalesce(time, 0) AS t,
         count(*) FILTER (WHERE team = 'HOME') - count(*) FILTER (WHERE team = 'AWAY') AS d
  FROM shot_events WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY') GROUP BY ALL
), running AS (
  SELECT *, sum(d) OVER (PARTITION BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame ORDER BY t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS diff
  FROM per_second
), per_game AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame, sum(d) AS final, max(diff) AS max_diff,
         min(diff) AS min_diff
  FROM running GROUP BY ALL
)
SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
       CASE WHEN final > 0 THEN homeTeamCode ELSE awayTeamCode END AS winner,
       CAST(CASE WHEN final > 0 THEN -min_diff ELSE max_diff END AS INTEGER) AS max_deficit
FROM per_game WHERE final <> 0 AND (CASE WHEN final > 0 THEN -min_diff ELSE max_diff END) >= 1"""
