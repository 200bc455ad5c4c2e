"""Shot-level analytics: conversion, efficiency, scorers, goalies, locations, rebounds.

Most of these start from the deduplicated feed (the latest version of every
shot), so re-sent shots are not counted twice and corrected shots count in
their corrected form.  The approximate queries keep mergeable sketches
(HyperLogLog++ for distinct counts, a quantile summary for percentiles) per
group, so a group's values are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faceoff.functions.events import defending_team, has_side, is_attempt, is_goal, on_goal, shooting_team
from faceoff.operators.ranking import top_k_with_ties
from faceoff.operators.running import longest_run, running_totals


def shot_type_conversion(shots: DataFrame) -> DataFrame:
    """How often each shot type reaches the net and scores."""
    out = shots.where(is_attempt()).groupBy("shotType").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(on_goal()).alias("on_goal"), F.count_if(is_goal()).alias("goals")
    )
    return out.select(
        "shotType", "attempts", "on_goal", "goals",
        (F.col("goals") / F.col("attempts")).alias("goal_rate"),
        (F.col("on_goal") / F.col("attempts")).alias("on_goal_rate"),
    )


def team_shooting_efficiency(shots: DataFrame) -> DataFrame:
    """Shots and goals for and against per team and season, with shooting and save percentages."""
    rows = shots.where(on_goal() & has_side()).select(
        "season",
        F.inline(F.array(
            F.struct(shooting_team().alias("teamCode"), F.lit(1).alias("sf"), is_goal().cast("int").alias("gf"),
                     F.lit(0).alias("sa"), F.lit(0).alias("ga")),
            F.struct(defending_team().alias("teamCode"), F.lit(0).alias("sf"), F.lit(0).alias("gf"),
                     F.lit(1).alias("sa"), is_goal().cast("int").alias("ga")),
        )),
    )
    out = rows.groupBy("season", "teamCode").agg(
        F.sum("sf").cast("bigint").alias("shots_for"), F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("sa").cast("bigint").alias("shots_against"), F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return out.select(
        "season", "teamCode", "shots_for", "goals_for", "shots_against", "goals_against",
        F.when(F.col("shots_for") > 0, F.col("goals_for") / F.col("shots_for")).alias("shooting_pct"),
        F.when(F.col("shots_against") > 0, 1 - F.col("goals_against") / F.col("shots_against")).alias("save_pct"),
    )


def top_goal_scorers(shots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading goal scorers of each season, ties at the cut kept."""
    goals = shots.where(is_goal() & F.col("shooterPlayerId").isNotNull())
    per = goals.groupBy("season", "shooterPlayerId").agg(
        F.min("shooterName").alias("shooterName"), F.count(F.lit(1)).alias("goals")
    )
    return top_k_with_ties(per, ["season"], "goals", k, "goal_rank")


def goalie_save_percentage(shots: DataFrame) -> DataFrame:
    """Shots faced, goals allowed and save percentage per goalie and season."""
    faced = shots.where(F.col("goalieIdForShot").isNotNull() & on_goal())
    out = faced.groupBy("season", "goalieIdForShot").agg(
        F.count(F.lit(1)).alias("shots_faced"), F.count_if(is_goal()).alias("goals_against")
    )
    return out.withColumn("save_pct", 1 - F.col("goals_against") / F.col("shots_faced"))


def attack_position() -> tuple[Column, Column]:
    """Where a shot was taken, every attack mirrored to one end."""
    return F.abs("xCord"), F.when(F.col("xCord") < 0, -F.col("yCord")).otherwise(F.col("yCord"))


def located(shots: DataFrame) -> DataFrame:
    return shots.where(F.col("xCord").isNotNull() & F.col("yCord").isNotNull())


def grid_cell(cell_feet: int) -> list[Column]:
    return [F.floor(c / cell_feet).cast("int").alias(name) for name, c in zip(("cell_x", "cell_y"), attack_position())]


def shot_location_grid(shots: DataFrame, cell_feet: int = 10) -> DataFrame:
    """Attempts and goals on a grid of ``cell_feet`` squares, every attack mirrored to one end."""
    cells = located(shots.where(is_attempt())).select(*grid_cell(cell_feet), is_goal().alias("goal"))
    out = cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("goal").alias("goals"))
    return out.withColumn("goal_rate", F.col("goals") / F.col("attempts"))


def goalie_shot_location_save_rates(shots: DataFrame, cell_feet: int = 10) -> DataFrame:
    """Each goalie's save percentage per season and grid cell, beside that of all goalies.

    The league figure is a window over one row per goalie, never over shots.
    """
    faced = located(shots.where(F.col("goalieIdForShot").isNotNull() & on_goal()))
    cells = faced.select("season", "goalieIdForShot", *grid_cell(cell_feet), is_goal().alias("goal"))
    per = cells.groupBy("season", "goalieIdForShot", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("shots_faced"), F.count_if("goal").alias("goals_against"))
    league = Window.partitionBy("season", "cell_x", "cell_y")
    return per.withColumn("save_pct", 1 - F.col("goals_against") / F.col("shots_faced")).withColumn(
        "league_save_pct", 1 - F.sum("goals_against").over(league) / F.sum("shots_faced").over(league))


def special_teams_records(shots: DataFrame, manpower: DataFrame) -> DataFrame:
    """Goals and attempts with more or fewer skaters than the other side, per team and season."""
    known = manpower.where(F.col("homeSkaters").isNotNull() & F.col("awaySkaters").isNotNull())
    attempts = shots.where(is_attempt() & has_side()).join(known, "shotID")
    more = F.when(F.col("team") == "HOME", 1).otherwise(-1) * (F.col("homeSkaters") - F.col("awaySkaters"))
    sides = attempts.select("season", is_goal().alias("goal"), more.alias("more"), F.inline(F.array(
        F.struct(shooting_team().alias("teamCode"), F.lit(True).alias("own")),
        F.struct(defending_team().alias("teamCode"), F.lit(False).alias("own")))))
    own, power = F.col("own"), F.col("more") > 0
    out = sides.groupBy("season", "teamCode").agg(
        F.count_if(own & power).alias("pp_attempts"), F.count_if(own & power & F.col("goal")).alias("pp_goals"),
        F.count_if(own & (F.col("more") < 0) & F.col("goal")).alias("sh_goals"),
        F.count_if(~own & power).alias("pp_attempts_against"),
        F.count_if(~own & power & F.col("goal")).alias("pp_goals_against"))
    return out.withColumn("pp_goal_rate", F.try_divide("pp_goals", "pp_attempts")).withColumn(
        "pk_rate", 1 - F.try_divide("pp_goals_against", "pp_attempts_against"))


def rebound_shots(shots: DataFrame, window_seconds: int = 3) -> DataFrame:
    """Attempts within ``window_seconds`` of the same side's previous attempt in a game.

    Attempts are ordered by time, then shot id.  Every attempt after the first
    one in its second is a rebound (its predecessor came in the same second);
    the first attempt of a second is a rebound when the side's previous second
    with an attempt is close enough.  So attempts are first reduced to one row
    per game, side, second and team code (a partial aggregate), and the windows
    run over those rows, whose number per game is bounded by the seconds of
    play, however many attempts a game holds.
    """
    attempts = shots.where(is_attempt() & has_side() & F.col("time").isNotNull()).select(
        "season", "game_id", "team", "time", "shotID",
        shooting_team().alias("teamCode"), is_goal().cast("int").alias("goal"),
    )
    per_code = attempts.groupBy("season", "game_id", "team", "time", "teamCode").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("goal").alias("g"),
        F.min("shotID").alias("first_id"),
        F.min_by("goal", "shotID").alias("first_goal"),
    )
    side = ["season", "game_id", "team"]
    in_second = Window.partitionBy(*side, "time").orderBy("first_id")
    earlier = Window.partitionBy(*side).orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    first = (F.row_number().over(in_second) == 1).cast("int")
    prev_second = F.max("time").over(earlier)
    close = (prev_second.isNotNull() & (F.col("time") - prev_second <= window_seconds)).cast("int")
    flagged = per_code.select("season", "teamCode", "n", "g", "first_goal", first.alias("first"), close.alias("close"))
    rebounds = F.col("n") - F.col("first") + F.col("first") * F.col("close")
    rebound_goals = F.col("g") - F.col("first") * F.col("first_goal") * (1 - F.col("close"))
    return flagged.groupBy("season", "teamCode").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.sum(rebounds).cast("bigint").alias("rebounds"),
        F.sum(rebound_goals).cast("bigint").alias("rebound_goals"),
    )


def shooter_conversion(shots: DataFrame) -> DataFrame:
    """Per shooter and season: attempts, shots on goal, goals and conversion rates."""
    rows = shots.where(is_attempt() & F.col("shooterPlayerId").isNotNull())
    out = rows.groupBy("season", "shooterPlayerId").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(on_goal()).alias("on_goal"), F.count_if(is_goal()).alias("goals")
    )
    return out.select(
        "season", "shooterPlayerId", "attempts", "on_goal", "goals",
        (F.col("goals") / F.col("attempts")).alias("goals_per_attempt"),
        F.when(F.col("on_goal") > 0, F.col("goals") / F.col("on_goal")).alias("shooting_pct"),
    )


def goalie_game_log(shots: DataFrame, block_size: int = 1024) -> DataFrame:
    """Per goalie and game: shots faced, goals allowed, save percentage, and the season's running save percentage.

    Shots are first reduced to one row per goalie and game; the running
    figures are then carried across blocks of game ids, so a goalie who faced a
    large share of all shots is not held by one task.
    """
    faced = shots.where(F.col("goalieIdForShot").isNotNull() & on_goal())
    per_game = faced.groupBy("season", "goalieIdForShot", "game_id").agg(
        F.count(F.lit(1)).alias("shots_faced"), F.count_if(is_goal()).alias("goals_against")
    ).withColumn("_block", F.floor(F.col("game_id") / block_size))
    totals = running_totals(per_game, ["season", "goalieIdForShot"], "_block", ["game_id"],
                            ["shots_faced", "goals_against"])
    return totals.select(
        "season", "goalieIdForShot", "game_id", "shots_faced", "goals_against",
        (1 - F.col("goals_against") / F.col("shots_faced")).alias("save_pct"),
        F.col("cum_shots_faced").alias("season_shots_faced"),
        (1 - F.col("cum_goals_against") / F.col("cum_shots_faced")).alias("season_save_pct"),
    )


def shooter_goal_streaks(shots: DataFrame, block_size: int = 1024) -> DataFrame:
    """Per shooter and season: games with an attempt, games with a goal, and the longest
    run of consecutive such games (in game id order) with at least one goal.

    Attempts are first reduced to one row per shooter and game; the runs are
    found in blocks of game ids and joined up across blocks, so a shooter who
    takes a large share of all attempts is not held by one task.
    """
    rows = shots.where(is_attempt() & F.col("shooterPlayerId").isNotNull())
    per_game = rows.groupBy("season", "shooterPlayerId", "game_id").agg(
        (F.count_if(is_goal()) > 0).cast("int").alias("scored")
    ).withColumn("_block", F.floor(F.col("game_id") / block_size))
    runs = longest_run(per_game, ["season", "shooterPlayerId"], "_block", ["game_id"], "scored")
    scored = per_game.groupBy(F.col("season").alias("_s"), F.col("shooterPlayerId").alias("_p")).agg(
        F.sum("scored").cast("bigint").alias("goal_games")
    )
    same = runs["season"].eqNullSafe(scored["_s"]) & runs["shooterPlayerId"].eqNullSafe(scored["_p"])
    return runs.join(scored, same).select(
        "season", "shooterPlayerId", F.col("rows").alias("games"), "goal_games",
        F.col("longest_run").alias("longest_goal_streak"),
    )


def empty_net_goals(shots: DataFrame) -> DataFrame:
    """Per team and season, goals scored into an empty net and goals allowed into its own.

    An empty net is a goal with no defending goalie (``goalieIdForShot`` null).
    """
    goals = shots.where(is_goal() & has_side() & F.col("goalieIdForShot").isNull())
    rows = goals.select(
        "season",
        F.inline(F.array(
            F.struct(shooting_team().alias("teamCode"), F.lit(1).alias("f"), F.lit(0).alias("a")),
            F.struct(defending_team().alias("teamCode"), F.lit(0).alias("f"), F.lit(1).alias("a")),
        )),
    )
    return rows.groupBy("season", "teamCode").agg(
        F.sum("f").cast("bigint").alias("empty_net_goals_for"),
        F.sum("a").cast("bigint").alias("empty_net_goals_against"),
    )


def approx_distinct_shooters(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of different shooters per team and season (HyperLogLog++)."""
    rows = feed.where(has_side() & F.col("shooterPlayerId").isNotNull())
    return rows.groupBy("season", shooting_team().alias("teamCode")).agg(
        F.approx_count_distinct("shooterPlayerId", rsd).alias("distinct_shooters")
    )


def approx_goal_time_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the second goals are scored at."""
    goals = feed.where(is_goal() & F.col("time").isNotNull())
    out = goals.groupBy("season", "isPlayOffGame").agg(
        F.count(F.lit(1)).alias("goals"), F.percentile_approx("time", [0.5, 0.9], accuracy).alias("_q")
    )
    return out.select(
        "season", "isPlayOffGame", "goals",
        F.col("_q")[0].cast("int").alias("p50_time"), F.col("_q")[1].cast("int").alias("p90_time"),
    )


# Reference SQL (DuckDB), each over the deduplicated feed.

DEDUP_CTE = """WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shotID ORDER BY ingest_ts DESC) AS rn FROM shot_events
  ) WHERE rn = 1
)
"""

SHOT_TYPE_CONVERSION_SQL = DEDUP_CTE + """
SELECT shotType, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) AS BIGINT) AS on_goal,
       CAST(count(*) FILTER (WHERE event = 'GOAL') AS BIGINT) AS goals,
       count(*) FILTER (WHERE event = 'GOAL') / count(*) AS goal_rate,
       count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) / count(*) AS on_goal_rate
FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') GROUP BY shotType"""

TEAM_SHOOTING_EFFICIENCY_SQL = DEDUP_CTE + """
, r AS (
  SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END AS teamCode,
         1 AS sf, CASE WHEN event = 'GOAL' THEN 1 ELSE 0 END AS gf, 0 AS sa, 0 AS ga
  FROM dedup WHERE event IN ('SHOT', 'GOAL') AND team IN ('HOME', 'AWAY')
  UNION ALL
  SELECT season, CASE WHEN team = 'HOME' THEN awayTeamCode ELSE homeTeamCode END,
         0, 0, 1, CASE WHEN event = 'GOAL' THEN 1 ELSE 0 END
  FROM dedup WHERE event IN ('SHOT', 'GOAL') AND team IN ('HOME', 'AWAY')
), a AS (
  SELECT season, teamCode, CAST(sum(sf) AS BIGINT) AS shots_for, CAST(sum(gf) AS BIGINT) AS goals_for,
         CAST(sum(sa) AS BIGINT) AS shots_against, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM r GROUP BY season, teamCode
)
SELECT *, CASE WHEN shots_for > 0 THEN goals_for / shots_for END AS shooting_pct,
       CASE WHEN shots_against > 0 THEN 1 - goals_against / shots_against END AS save_pct
FROM a"""

TOP_GOAL_SCORERS_SQL = DEDUP_CTE + """
, per AS (
  SELECT season, shooterPlayerId, min(shooterName) AS shooterName, CAST(count(*) AS BIGINT) AS goals
  FROM dedup WHERE event = 'GOAL' AND shooterPlayerId IS NOT NULL GROUP BY season, shooterPlayerId
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY goals DESC) AS INTEGER) AS goal_rank FROM per
) WHERE goal_rank <= 10"""

GOALIE_SAVE_PERCENTAGE_SQL = DEDUP_CTE + """
SELECT season, goalieIdForShot, CAST(count(*) AS BIGINT) AS shots_faced,
       CAST(count(*) FILTER (WHERE event = 'GOAL') AS BIGINT) AS goals_against,
       1 - count(*) FILTER (WHERE event = 'GOAL') / count(*) AS save_pct
FROM dedup WHERE goalieIdForShot IS NOT NULL AND event IN ('SHOT', 'GOAL') GROUP BY season, goalieIdForShot"""

GOALIE_SHOT_LOCATION_SAVE_RATES_SQL = DEDUP_CTE + """
, c AS (
  SELECT season, goalieIdForShot, CAST(floor(abs(xCord) / 10) AS INTEGER) AS cell_x,
         CAST(floor(yCord * CASE WHEN xCord < 0 THEN -1 ELSE 1 END / 10) AS INTEGER) AS cell_y,
         CASE WHEN event = 'GOAL' THEN 1 ELSE 0 END AS goal
  FROM dedup WHERE event IN ('SHOT', 'GOAL') AND goalieIdForShot IS NOT NULL AND xCord IS NOT NULL AND yCord IS NOT NULL
), league AS (SELECT season, cell_x, cell_y, 1 - avg(goal) AS league_save_pct FROM c GROUP BY ALL)
SELECT season, goalieIdForShot, cell_x, cell_y, count(*) AS shots_faced, CAST(sum(goal) AS BIGINT) AS goals_against,
       1 - avg(goal) AS save_pct, any_value(league_save_pct) AS league_save_pct
FROM c JOIN league USING (season, cell_x, cell_y) GROUP BY season, goalieIdForShot, cell_x, cell_y"""

SPECIAL_TEAMS_RECORDS_SQL = DEDUP_CTE + """
, a AS (
  SELECT season, event = 'GOAL' AS goal, team = 'HOME' AS home, homeTeamCode, awayTeamCode,
         CASE WHEN team = 'HOME' THEN homeSkaters - awaySkaters ELSE awaySkaters - homeSkaters END AS more
  FROM dedup JOIN shot_manpower USING (shotID)
  WHERE event IN ('SHOT', 'GOAL', 'MISS') AND team IN ('HOME', 'AWAY') AND homeSkaters + awaySkaters IS NOT NULL
), s AS (
  SELECT season, homeTeamCode AS teamCode, home AS own, goal, more FROM a
  UNION ALL SELECT season, awayTeamCode, NOT home, goal, more FROM a
), r AS (
  SELECT season, teamCode, count(*) FILTER (own AND more > 0) AS pp_attempts,
         count(*) FILTER (own AND more > 0 AND goal) AS pp_goals, count(*) FILTER (own AND more < 0 AND goal) AS sh_goals,
         count(*) FILTER (NOT own AND more > 0) AS pp_attempts_against,
         count(*) FILTER (NOT own AND more > 0 AND goal) AS pp_goals_against
  FROM s GROUP BY season, teamCode
)
SELECT *, pp_goals / nullif(pp_attempts, 0) AS pp_goal_rate, 1 - pp_goals_against / nullif(pp_attempts_against, 0) AS pk_rate FROM r"""

SHOT_LOCATION_GRID_SQL = DEDUP_CTE + """
, c AS (
  SELECT CAST(floor(abs(xCord) / 10) AS INTEGER) AS cell_x,
         CAST(floor((CASE WHEN xCord < 0 THEN -yCord ELSE yCord END) / 10) AS INTEGER) AS cell_y, event
  FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND xCord IS NOT NULL AND yCord IS NOT NULL
)
SELECT cell_x, cell_y, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE event = 'GOAL') AS BIGINT) AS goals,
       count(*) FILTER (WHERE event = 'GOAL') / count(*) AS goal_rate
FROM c GROUP BY cell_x, cell_y"""

REBOUND_SHOTS_SQL = DEDUP_CTE + """
, a AS (
  SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END AS teamCode, event, time,
         lag(time) OVER (PARTITION BY season, game_id, team ORDER BY time, shotID) AS prev
  FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND team IN ('HOME', 'AWAY') AND time IS NOT NULL
)
SELECT season, teamCode, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND time - prev <= 3) AS BIGINT) AS rebounds,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND time - prev <= 3 AND event = 'GOAL') AS BIGINT) AS rebound_goals
FROM a GROUP BY season, teamCode"""

SHOOTER_CONVERSION_SQL = DEDUP_CTE + """
SELECT season, shooterPlayerId, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) AS BIGINT) AS on_goal,
       CAST(count(*) FILTER (WHERE event = 'GOAL') AS BIGINT) AS goals,
       count(*) FILTER (WHERE event = 'GOAL') / count(*) AS goals_per_attempt,
       CASE WHEN count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) > 0
            THEN count(*) FILTER (WHERE event = 'GOAL') / count(*) FILTER (WHERE event IN ('SHOT', 'GOAL')) END
            AS shooting_pct
FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND shooterPlayerId IS NOT NULL
GROUP BY season, shooterPlayerId"""

GOALIE_GAME_LOG_SQL = DEDUP_CTE + """
, g AS (
  SELECT season, goalieIdForShot, game_id, CAST(count(*) AS BIGINT) AS shots_faced,
         CAST(count(*) FILTER (WHERE event = 'GOAL') AS BIGINT) AS goals_against
  FROM dedup WHERE goalieIdForShot IS NOT NULL AND event IN ('SHOT', 'GOAL')
  GROUP BY season, goalieIdForShot, game_id
)
SELECT season, goalieIdForShot, game_id, shots_faced, goals_against, 1 - goals_against / shots_faced AS save_pct,
       CAST(sum(shots_faced) OVER w AS BIGINT) AS season_shots_faced,
       1 - sum(goals_against) OVER w / sum(shots_faced) OVER w AS season_save_pct
FROM g
WINDOW w AS (PARTITION BY season, goalieIdForShot ORDER BY game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SHOOTER_GOAL_STREAKS_SQL = DEDUP_CTE + """
, g AS (
  SELECT season, shooterPlayerId, game_id, CASE WHEN count(*) FILTER (WHERE event = 'GOAL') > 0 THEN 1 ELSE 0 END AS s
  FROM dedup WHERE event IN ('SHOT', 'GOAL', 'MISS') AND shooterPlayerId IS NOT NULL
  GROUP BY season, shooterPlayerId, game_id
), r AS (
  SELECT *, sum(1 - s) OVER (PARTITION BY season, shooterPlayerId ORDER BY game_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g
), runs AS (SELECT season, shooterPlayerId, run, count(*) AS n, sum(s) AS goals FROM r GROUP BY ALL)
SELECT season, shooterPlayerId, CAST(sum(n) AS BIGINT) AS games, CAST(sum(goals) AS BIGINT) AS goal_games,
       CAST(max(goals) AS INTEGER) AS longest_goal_streak
FROM runs GROUP BY season, shooterPlayerId"""

EMPTY_NET_GOALS_SQL = DEDUP_CTE + """
, g AS (SELECT * FROM dedup WHERE event = 'GOAL' AND team IN ('HOME', 'AWAY') AND goalieIdForShot IS NULL),
r AS (
  SELECT season, CASE WHEN team = 'HOME' THEN homeTeamCode ELSE awayTeamCode END AS teamCode, 1 AS f, 0 AS a FROM g
  UNION ALL
  SELECT season, CASE WHEN team = 'HOME' THEN awayTeamCode ELSE homeTeamCode END, 0, 1 FROM g
)
SELECT season, teamCode, CAST(sum(f) AS BIGINT) AS empty_net_goals_for, CAST(sum(a) AS BIGINT) AS empty_net_goals_against
FROM r GROUP BY season, teamCode"""
