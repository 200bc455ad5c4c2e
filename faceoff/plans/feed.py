"""Quality checks and cleanup of the shot feed.

The feed re-sends shots, corrects them later under the same shot id, loads
some rows days after their game, misspells labels and sometimes names a team
code that is not in use.  These analyses measure and repair that.  All of them
are single aggregates (with a partial step before the shuffle) or a join with
the small team list, so they scale with the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.functions.events import VALID_EVENTS, VALID_LABELS, VALID_TEAMS, cleaned_label, is_goal
from faceoff.operators.dedup import latest_per_key, split_repeated
from faceoff.operators.joins import bounded_broadcast
from faceoff.plans.games import GAMES_SQL, with_games
from faceoff.sources.shots import GAME_KEY, SHOT_FEED_SCHEMA

COLUMNS_AT_ONCE = 6


def shot_feed_dedup(feed: DataFrame) -> DataFrame:
    """One current row per shot id: the most recently loaded version.

    Only shots that were loaded more than once have to meet their other versions.
    """
    once, again = split_repeated(feed, "shotID")
    return once.unionByName(latest_per_key(again, "shotID", "ingest_ts"))


def duplicate_shot_report(feed: DataFrame) -> DataFrame:
    """Shots that appear more than once, with how many copies and versions they have.

    Rows equal in shot id and load time are identical, so the distinct rows of
    a shot are its distinct load times.  The first aggregate collapses copies of
    one version (hash aggregation with a partial step); the second sees one row
    per version and keeps the set of a shot's event labels, which is bounded by
    the number of labels.
    """
    versions = feed.groupBy("shotID", "ingest_ts", "event").agg(F.count(F.lit(1)).alias("n"))
    per = versions.groupBy("shotID").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
        (F.size(F.collect_set("event")) > 1).alias("event_changed"),
    )
    return per.where(F.col("copies") > 1)


def event_label_anomalies(feed: DataFrame) -> DataFrame:
    """Label values that are not exactly valid, with the valid label they clean up to."""
    cols = list(VALID_LABELS)
    misspelt = F.greatest(*[~F.col(c).isin(*VALID_LABELS[c]) for c in cols])  # nulls are skipped
    long = feed.where(misspelt).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]))
    )
    invalid = None
    for c in cols:
        cond = (F.col("column_name") == c) & ~F.col("raw_value").isin(*VALID_LABELS[c])
        invalid = cond if invalid is None else invalid | cond
    counted = long.where(F.col("raw_value").isNotNull() & invalid).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.withColumn("cleaned", cleaned_label(F.col("raw_value"), F.col("column_name")))


def game_feed_consistency(feed: DataFrame) -> DataFrame:
    """Each game's derived winner against the winner flag the feed carries."""
    games = feed.groupBy(*GAME_KEY).agg(
        F.count_if(is_goal() & (F.col("team") == "HOME")).alias("homeGoals"),
        F.count_if(is_goal() & (F.col("team") == "AWAY")).alias("awayGoals"),
        F.max("homeTeamWon").alias("feed_home_won"),
    )
    derived = F.when(F.col("homeGoals") > F.col("awayGoals"), 1).otherwise(0)
    return games.withColumn("derived_home_won", derived).withColumn(
        "consistent", F.col("feed_home_won") == F.col("derived_home_won")
    )


def games_with_missing_goals(games: DataFrame, regulation_seconds: int = 3600) -> DataFrame:
    """Games whose derived score the league rules cannot produce."""
    level = F.col("homeGoals") == F.col("awayGoals")
    issue = (
        F.when((F.col("isPlayOffGame") == 1) & level, "drawn playoff game")
        .when((F.col("isPlayOffGame") == 0) & level & (F.col("lastGoalTime") > regulation_seconds),
              "level after overtime goal")
    )
    return games.withColumn("issue", issue).where(F.col("issue").isNotNull())


def late_shot_report(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per season, the rows loaded more than a day after their game's first row.

    The first load time of each game is one aggregate; joining it back on the
    game lets adaptive execution split a game that holds an outsized share of
    rows, which a window over the game could not do.
    """
    slim = feed.select("season", "game_id", "ingest_ts")
    first = slim.groupBy(F.col("season").alias("_s"), F.col("game_id").alias("_g")).agg(
        F.min("ingest_ts").alias("first_ts")
    )
    same_game = slim["season"].eqNullSafe(first["_s"]) & slim["game_id"].eqNullSafe(first["_g"])
    joined = slim.join(first, same_game)
    late = F.col("ingest_ts") > F.col("first_ts") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    out = joined.groupBy("season").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(late).alias("late_rows")
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("total_rows"))


def _team_dimension(teams: DataFrame, suffix: str) -> DataFrame:
    return bounded_broadcast(
        teams.select(
            F.col("teamCode").alias(f"code{suffix}"),
            F.col("firstSeason").alias(f"first{suffix}"),
            F.col("lastSeason").alias(f"last{suffix}"),
        )
    )


def with_team_validity(rows: DataFrame, teams: DataFrame, code_col: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether ``code_col`` names a team in use in the row's season.

    Team codes are unique in the team list, so the left join adds no rows.
    """
    dim = _team_dimension(teams, flag)
    season = rows["season"]
    joined = rows.join(dim, rows[code_col] == dim[f"code{flag}"], "left")
    valid = (
        F.col(f"code{flag}").isNotNull()
        & (F.col(f"first{flag}") <= season)
        & (F.col(f"last{flag}").isNull() | (F.col(f"last{flag}") >= season))
    )
    return joined.withColumn(flag, F.coalesce(valid, F.lit(False))).withColumn(
        f"{flag}_known", F.col(f"code{flag}").isNotNull()
    ).drop(f"code{flag}", f"first{flag}", f"last{flag}")


def quarantine_reason(feed_with_validity: DataFrame) -> Column:
    """First failing rule of a feed row, or null when it passes them all."""
    flag_ok = F.coalesce(F.col("isPlayOffGame").isin(0, 1), F.lit(False))
    team_ok = F.coalesce(F.col("team").isin(*VALID_TEAMS), F.lit(False))
    event_ok = F.coalesce(F.col("event").isin(*VALID_EVENTS), F.lit(False))
    return (
        F.when(F.col("season").isNull() | F.col("game_id").isNull(), "missing key")
        .when(~flag_ok, "bad flag")
        .when(~(F.col("_home_ok") & F.col("_away_ok")), "unknown team")
        .when(F.coalesce(F.col("homeTeamCode") == F.col("awayTeamCode"), F.lit(False)), "same teams")
        .when(~team_ok, "bad team")
        .when(~event_ok, "bad event")
        .when(F.col("time").isNull() | (F.col("time") < 0), "bad time")
    )


def check_feed_rows(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Every feed row with the reason it is rejected (null when it is valid)."""
    checked = with_team_validity(feed, teams, "homeTeamCode", "_home_ok")
    checked = with_team_validity(checked, teams, "awayTeamCode", "_away_ok")
    out = checked.withColumn("reason", quarantine_reason(checked))
    return out.drop("_home_ok", "_home_ok_known", "_away_ok", "_away_ok_known")


def team_code_validation(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season, side and code: feed rows naming a code not in use that season."""
    sides = feed.select(
        "season", "game_id",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("homeTeamCode").alias("teamCode")),
            F.struct(F.lit("away").alias("side"), F.col("awayTeamCode").alias("teamCode")),
        )),
    )
    checked = with_team_validity(sides, teams, "teamCode", "_ok")
    bad = checked.where(~F.col("_ok"))
    return bad.groupBy("season", "side", "teamCode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("game_id").alias("games"),
        F.max("_ok_known").alias("known"),
    )


def shot_feed_profile(feed: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct values of every column in every season.

    Each row is unfolded into its columns' values, which tasks count before anything
    moves: a column with few values costs a few rows per task.  A task unfolds only
    ``COLUMNS_AT_ONCE`` columns, so it never holds the values of all columns together.
    """
    exact = {"timestamp": F.unix_micros, "double": lambda c: F.col(c) + F.lit(0.0)}  # adding zero makes -0.0 and 0.0 one value
    values = [F.struct(F.lit(name).alias("column_name"), exact.get(kind, F.col)(name).cast("string").alias("value")) for name, kind in feed.dtypes]
    parts = [feed.select("season", F.inline(F.array(*values[i:i + COLUMNS_AT_ONCE]))) for i in range(0, len(values), COLUMNS_AT_ONCE)]
    counts = reduce(DataFrame.unionAll, parts).groupBy("season", "column_name", "value").agg(F.count("*").alias("n"))
    return counts.groupBy("season", "column_name").agg(
        F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"))


# Reference SQL (DuckDB).

SHOT_FEED_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shotID ORDER BY ingest_ts DESC) AS rn FROM shot_events
) WHERE rn = 1"""

DUPLICATE_SHOT_REPORT_SQL = """
SELECT shotID, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shot_events d WHERE d.shotID = s.shotID)) AS BIGINT) AS versions,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       count(DISTINCT event) > 1 AS event_changed
FROM shot_events s GROUP BY shotID HAVING count(*) > 1"""

EVENT_LABEL_ANOMALIES_SQL = r"""
WITH long AS (
  SELECT 'event' AS column_name, event AS raw_value FROM shot_events
  UNION ALL SELECT 'team', team FROM shot_events
  UNION ALL SELECT 'location', location FROM shot_events
), bad AS (
  SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows FROM long
  WHERE raw_value IS NOT NULL AND NOT (
    (column_name = 'event' AND raw_value IN ('SHOT', 'GOAL', 'MISS')) OR
    (column_name = 'team' AND raw_value IN ('HOME', 'AWAY')) OR
    (column_name = 'location' AND raw_value IN ('HOMEZONE', 'AWAYZONE', 'Neu. Zone')))
  GROUP BY column_name, raw_value
), valid(column_name, label) AS (
  VALUES ('event', 'SHOT'), ('event', 'GOAL'), ('event', 'MISS'), ('team', 'HOME'), ('team', 'AWAY'),
         ('location', 'HOMEZONE'), ('location', 'AWAYZONE'), ('location', 'Neu. Zone')
)
SELECT b.column_name, b.raw_value, b.rows, v.label AS cleaned
FROM bad b LEFT JOIN valid v ON v.column_name = b.column_name
  AND lower(v.label) = lower(regexp_replace(b.raw_value, '^\s+|\s+$', '', 'g'))"""

GAME_FEED_CONSISTENCY_CHECK_SQL = """
WITH g AS (
  SELECT season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame,
         CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'HOME') AS BIGINT) AS homeGoals,
         CAST(count(*) FILTER (WHERE event = 'GOAL' AND team = 'AWAY') AS BIGINT) AS awayGoals,
         max(homeTeamWon) AS feed_home_won
  FROM shot_events GROUP BY season, game_id, homeTeamCode, awayTeamCode, isPlayOffGame
)
SELECT *, CAST(CASE WHEN homeGoals > awayGoals THEN 1 ELSE 0 END AS INTEGER) AS derived_home_won,
       feed_home_won = (CASE WHEN homeGoals > awayGoals THEN 1 ELSE 0 END) AS consistent
FROM g"""

GAMES_WITH_MISSING_GOALS_SQL = with_games(
    """
SELECT *, CASE WHEN isPlayOffGame = 1 AND homeGoals = awayGoals THEN 'drawn playoff game'
               WHEN isPlayOffGame = 0 AND homeGoals = awayGoals AND lastGoalTime > 3600 THEN 'level after overtime goal'
          END AS issue
FROM games
WHERE (isPlayOffGame = 1 AND homeGoals = awayGoals)
   OR (isPlayOffGame = 0 AND homeGoals = awayGoals AND lastGoalTime > 3600)"""
)

LATE_SHOT_REPORT_SQL = """
WITH f AS (
  SELECT season, ingest_ts, min(ingest_ts) OVER (PARTITION BY season, game_id) AS first_ts FROM shot_events
)
SELECT season, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE ingest_ts > first_ts + INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE ingest_ts > first_ts + INTERVAL 24 HOUR) AS DOUBLE) / count(*) AS late_share
FROM f GROUP BY season"""

_VALID = """EXISTS (SELECT 1 FROM teams t WHERE t.teamCode = {c} AND t.firstSeason <= s.season
                AND (t.lastSeason IS NULL OR t.lastSeason >= s.season))"""

SHOT_FEED_QUARANTINE_SQL = f"""
SELECT shotID, ingest_ts, CASE
  WHEN season IS NULL OR game_id IS NULL THEN 'missing key'
  WHEN isPlayOffGame IS NULL OR isPlayOffGame NOT IN (0, 1) THEN 'bad flag'
  WHEN NOT ({_VALID.format(c='s.homeTeamCode')}) OR NOT ({_VALID.format(c='s.awayTeamCode')}) THEN 'unknown team'
  WHEN homeTeamCode = awayTeamCode THEN 'same teams'
  WHEN team IS NULL OR team NOT IN ('HOME', 'AWAY') THEN 'bad team'
  WHEN event IS NULL OR event NOT IN ('SHOT', 'GOAL', 'MISS') THEN 'bad event'
  WHEN time IS NULL OR time < 0 THEN 'bad time'
END AS reason
FROM shot_events s"""

TEAM_CODE_VALIDATION_SQL = f"""
WITH sides AS (
  SELECT season, game_id, 'home' AS side, homeTeamCode AS teamCode FROM shot_events
  UNION ALL SELECT season, game_id, 'away', awayTeamCode FROM shot_events
)
SELECT season, side, teamCode, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       EXISTS (SELECT 1 FROM teams t WHERE t.teamCode = s.teamCode) AS known
FROM sides s WHERE NOT ({_VALID.format(c='s.teamCode')})
GROUP BY season, side, teamCode"""

_PLAYOFF_ROWS = """(SELECT count(*) FROM (SELECT season, teamCode FROM (
    SELECT season, homeTeamCode AS teamCode FROM games WHERE isPlayOffGame = 1
    UNION ALL SELECT season, awayTeamCode FROM games WHERE isPlayOffGame = 1) GROUP BY season, teamCode))"""

_STANDING_ROWS = """(SELECT count(*) FROM (SELECT season, teamCode FROM (
    SELECT season, homeTeamCode AS teamCode FROM games WHERE isPlayOffGame = 0 AND homeGoals > awayGoals
    UNION ALL SELECT season, awayTeamCode FROM games WHERE isPlayOffGame = 0 AND awayGoals > homeGoals)
    GROUP BY season, teamCode))"""

FEED_ROW_COUNTS_SQL = f"""
WITH games AS ({GAMES_SQL})
SELECT 'shots' AS relation, CAST((SELECT count(*) FROM shot_events) AS BIGINT) AS row_count
UNION ALL SELECT 'games', CAST((SELECT count(*) FROM games) AS BIGINT)
UNION ALL SELECT 'playoffs', CAST({_PLAYOFF_ROWS} AS BIGINT)
UNION ALL SELECT 'standings', CAST({_STANDING_ROWS} AS BIGINT)"""


SHOT_FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT season, '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows, count(DISTINCT {c}) AS distinct_values "
    "FROM shot_events GROUP BY season" for c in SHOT_FEED_SCHEMA.names)
