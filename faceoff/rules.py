"""League rules: how games turn into points, wins and losses.

Two presets exist because the league's legacy reports and its published rules
disagree in a few edge cases, all of them reachable only when shots are missing
from the feed:

* ``AS_CODED`` reproduces what the legacy job computes: a goalless game keeps a
  null last-goal time, a 0-0 game gives the home side one point and the away
  side none, a level game whose last goal came after regulation gives no points,
  a drawn playoff game is a loss for both sides, and teams without a regular
  season win are dropped from the standings.
* ``DOCUMENTED`` follows the published rules: goalless games get last-goal
  time 0, a level game is worth one point to each side, a drawn playoff game is
  neither a win nor a loss, and every team that played is listed.

Pass the same preset to every step of one analysis.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    name: str
    # Seconds of regulation play; a last goal after this decides a game in overtime.
    regulation_seconds: int = 3600
    # Last-goal time of a goalless game; None keeps it null.
    goalless_last_goal_time: int | None = None
    # True: the symmetric points rule as published; False: the legacy job's chains.
    symmetric_points: bool = False
    # True: a drawn playoff game counts as a loss for both teams.
    playoff_draw_is_loss: bool = True
    # True: teams without a regular-season win are left out of the standings.
    drop_winless_teams: bool = True
    regulation_win_points: int = 3
    overtime_win_points: int = 2
    overtime_loss_points: int = 1
    draw_points: int = 1


AS_CODED = Rules(name="as_coded")

DOCUMENTED = Rules(
    name="documented",
    goalless_last_goal_time=0,
    symmetric_points=True,
    playoff_draw_is_loss=False,
    drop_winless_teams=False,
)
