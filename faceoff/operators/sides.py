"""One game seen from both teams' sides.

A game row becomes two team rows through ``inline(array(struct, struct))``: a
single Generate over one input, so the plan scans and aggregates the games once
instead of planning a self-union with two copies of everything beneath it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def team_sides(
    games: DataFrame,
    keep: list[str] | None = None,
    home_extra: dict[str, Column] | None = None,
    away_extra: dict[str, Column] | None = None,
    with_venue: bool = False,
    with_opponent: bool = False,
) -> DataFrame:
    """Two rows per game: ``teamCode, goalsFor, goalsAgainst`` for each side.

    ``keep`` names game columns copied to both rows; ``home_extra`` and
    ``away_extra`` map the same output names to per-side expressions.
    """
    keep = list(keep or [])
    home_extra = dict(home_extra or {})
    away_extra = dict(away_extra or {})
    if set(home_extra) != set(away_extra):
        raise ValueError("home_extra and away_extra need the same names")
    names = sorted(home_extra)

    def side(code: str, gf: str, ga: str, extra: dict[str, Column], venue: str, opp: str) -> Column:
        fields = [F.col(k).alias(k) for k in keep]
        fields += [F.col(code).alias("teamCode"), F.col(gf).alias("goalsFor"), F.col(ga).alias("goalsAgainst")]
        if with_venue:
            fields.append(F.lit(venue).alias("venue"))
        if with_opponent:
            fields.append(F.col(opp).alias("opponentCode"))
        fields += [extra[n].alias(n) for n in names]
        return F.struct(*fields)

    both = F.array(
        side("homeTeamCode", "homeGoals", "awayGoals", home_extra, "home", "awayTeamCode"),
        side("awayTeamCode", "awayGoals", "homeGoals", away_extra, "away", "homeTeamCode"),
    )
    return games.select(F.inline(both))
