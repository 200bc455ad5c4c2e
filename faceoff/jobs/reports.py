"""All league reports, and all shot reports, each from one pass over the shot feed.

League reports: the feed is read once to build the games table, which is
stored; every report then reads the stored games table (about one row per
hundred shots) instead of the feed.  Shot reports: the feed is deduplicated
once (the costliest shuffle in the library) and stored; every shot report then
reads the stored current shots.  This is how the reports are meant to be
produced at scale: the per-query functions in ``faceoff.jobs`` each derive
their input from the feed so that they can run on their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faceoff.plans import game_flow as GF
from faceoff.plans import games as G
from faceoff.plans import models as M
from faceoff.plans import playoffs as P
from faceoff.plans import shooting as SH
from faceoff.plans import standings as S
from faceoff.plans.feed import games_with_missing_goals, shot_feed_dedup
from faceoff.rules import AS_CODED, DOCUMENTED
from faceoff.sources.shots import read_full_feed, shots_in
from faceoff.sources.tables import table_path, write_and_reload, write_table
from faceoff.sources.teams import teams_in

Report = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# Each report takes (games under the legacy rules, games under the published rules, teams).
REPORTS: dict[str, Report] = {
    "playoff_records": lambda g, d, t: P.playoff_records(g, AS_CODED),
    "playoff_records_documented": lambda g, d, t: P.playoff_records(d, DOCUMENTED),
    "best_playoff_teams": lambda g, d, t: P.best_playoff_teams(P.playoff_records(g, AS_CODED)),
    "playoff_series_results": lambda g, d, t: P.playoff_series_results(g),
    "regular_season_standings": lambda g, d, t: S.regular_season_standings(g, AS_CODED),
    "regular_season_standings_documented": lambda g, d, t: S.regular_season_standings(d, DOCUMENTED),
    "worst_regular_teams": lambda g, d, t: S.worst_regular_teams(S.regular_season_standings(g, AS_CODED)),
    "best_regular_teams": lambda g, d, t: S.best_regular_teams(S.regular_season_standings(g, AS_CODED)),
    "league_table_ranked": lambda g, d, t: S.league_table_ranked(S.regular_season_standings(d, DOCUMENTED)),
    "standings_by_division": lambda g, d, t: S.standings_by_division(S.regular_season_standings(d, DOCUMENTED), t),
    "season_over_season_change": lambda g, d, t: S.season_over_season_change(
        S.regular_season_standings(d, DOCUMENTED)),
    "strength_of_schedule": lambda g, d, t: S.strength_of_schedule(d, S.regular_season_standings(d, DOCUMENTED)),
    "season_awards": lambda g, d, t: S.season_awards(
        P.best_playoff_teams(P.playoff_records(g, AS_CODED)),
        S.worst_regular_teams(S.regular_season_standings(g, AS_CODED))),
    "home_away_records": lambda g, d, t: GF.home_away_records(g),
    "head_to_head_records": lambda g, d, t: GF.head_to_head_records(g),
    "season_scoring_summary": lambda g, d, t: GF.season_scoring_summary(g),
    "team_form_progression": lambda g, d, t: GF.team_form_progression(d, DOCUMENTED),
    "longest_winning_streaks": lambda g, d, t: GF.longest_winning_streaks(g),
    "overtime_records": lambda g, d, t: GF.overtime_records(g),
    "games_with_missing_goals": lambda g, d, t: games_with_missing_goals(g),
    "bradley_terry_strength": lambda g, d, t: M.bradley_terry_strength(g),
}


def build_league_reports(spark: SparkSession, data_dir: str, output_dir: str,
                         names: list[str] | None = None) -> dict[str, str]:
    """Store the games table and every report (or the named ones) under ``output_dir``.

    Returns ``{name: path}`` of what was written, the games table included.
    """
    out = output_dir.rstrip("/")
    games = write_and_reload(G.game_results(shots_in(spark, data_dir), AS_CODED), f"{out}/games")
    documented = G.documented_games(games)
    teams = teams_in(spark, data_dir)
    written = {"games": f"{out}/games"}
    for name in names or list(REPORTS):
        write_table(REPORTS[name](games, documented, teams), f"{out}/{name}")
        written[name] = f"{out}/{name}"
    return written


# Each shot report takes the current (deduplicated) shots.
SHOT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shot_type_conversion": SH.shot_type_conversion,
    "team_shooting_efficiency": SH.team_shooting_efficiency,
    "top_goal_scorers": SH.top_goal_scorers,
    "goalie_save_percentage": SH.goalie_save_percentage,
    "shot_location_grid": SH.shot_location_grid,
    "rebound_shots": SH.rebound_shots,
    "shooter_conversion": SH.shooter_conversion,
    "goalie_game_log": SH.goalie_game_log,
    "shooter_goal_streaks": SH.shooter_goal_streaks,
    "empty_net_goals": SH.empty_net_goals,
}


def build_shot_reports(spark: SparkSession, data_dir: str, output_dir: str,
                       names: list[str] | None = None) -> dict[str, str]:
    """Store the deduplicated feed and every shot report (or the named ones) under ``output_dir``.

    The stored feed is split by season, so reports limited to some seasons
    read only their folders.  Returns ``{name: path}`` of what was written.
    """
    out = output_dir.rstrip("/")
    feed = read_full_feed(spark, table_path(data_dir, "shot_events"))
    current = write_and_reload(shot_feed_dedup(feed), f"{out}/current_shots", partition_by=["season"])
    written = {"current_shots": f"{out}/current_shots"}
    for name in names or list(SHOT_REPORTS):
        write_table(SHOT_REPORTS[name](current), f"{out}/{name}")
        written[name] = f"{out}/{name}"
    return written
