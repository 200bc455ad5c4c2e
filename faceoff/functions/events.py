"""Column expressions over feed labels.

Labels are compared exactly: 'goal' or 'GOAL ' is not a goal.  The cleanup
helpers say which valid label a misspelt one would match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid values of the feed's label columns.
VALID_EVENTS = ["SHOT", "GOAL", "MISS"]
VALID_TEAMS = ["HOME", "AWAY"]
VALID_LOCATIONS = ["HOMEZONE", "AWAYZONE", "Neu. Zone"]

VALID_LABELS = {"event": VALID_EVENTS, "team": VALID_TEAMS, "location": VALID_LOCATIONS}


def is_goal() -> Column:
    return F.col("event") == F.lit("GOAL")


def is_attempt() -> Column:
    """A shot on goal, a goal or a miss."""
    return F.col("event").isin(*VALID_EVENTS)


def on_goal() -> Column:
    return F.col("event").isin("SHOT", "GOAL")


def has_side() -> Column:
    return F.col("team").isin(*VALID_TEAMS)


def shooting_team() -> Column:
    """Code of the team that took the shot; null when the side is not valid."""
    return (
        F.when(F.col("team") == "HOME", F.col("homeTeamCode"))
        .when(F.col("team") == "AWAY", F.col("awayTeamCode"))
    )


def defending_team() -> Column:
    return (
        F.when(F.col("team") == "HOME", F.col("awayTeamCode"))
        .when(F.col("team") == "AWAY", F.col("homeTeamCode"))
    )


def goal_time() -> Column:
    """Second of the shot, a missing time counting as 0."""
    return F.coalesce(F.col("time"), F.lit(0))


def utc_day(timestamp: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def cleaned_label(raw: Column, column: Column) -> Column:
    """The valid label of ``column`` equal to ``raw`` once surrounding white space is
    removed and case ignored, else null.  ``column`` holds the label column's name."""
    key = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    out = None
    for name, labels in VALID_LABELS.items():
        for v in labels:
            cond = (column == F.lit(name)) & (key == F.lit(v.lower()))
            out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out


def regular_flag() -> Column:
    return F.col("isPlayOffGame") == 0


def playoff_flag() -> Column:
    return F.col("isPlayOffGame") == 1
