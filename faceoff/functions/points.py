"""Points a side earns from one regular-season game.

``t`` is the game's last-goal time; a goal after the regulation length means the
game was decided in overtime.  The symmetric rule gives the winner 3 and the
loser 0 in regulation, 2 and 1 after it, and 1 to each side of a level game.
The legacy job's rule uses one chain per side: the home chain alone has a
branch for a goalless game (null ``t``), and a level game with its last goal
after regulation falls through both chains to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faceoff.rules import Rules


def side_points(goals_for: Column, goals_against: Column, t: Column, rules: Rules, home: bool) -> Column:
    reg = F.lit(rules.regulation_seconds)
    if rules.symmetric_points:
        pts = (
            F.when(goals_for > goals_against,
                   F.when(t > reg, rules.overtime_win_points).otherwise(rules.regulation_win_points))
            .when(goals_for < goals_against,
                  F.when(t > reg, rules.overtime_loss_points).otherwise(0))
            .otherwise(rules.draw_points)
        )
    else:
        pts = (
            F.when((goals_for > goals_against) & (t <= reg), rules.regulation_win_points)
            .when((goals_for > goals_against) & (t > reg), rules.overtime_win_points)
            .when((goals_for < goals_against) & (t > reg), rules.overtime_loss_points)
            .when((goals_for == goals_against) & (t <= reg), rules.draw_points)
        )
        if home:
            pts = pts.when((goals_for == goals_against) & t.isNull(), rules.draw_points)
        pts = pts.otherwise(0)
    return pts.cast("int")


def home_points(rules: Rules) -> Column:
    return side_points(F.col("homeGoals"), F.col("awayGoals"), F.col("lastGoalTime"), rules, home=True)


def away_points(rules: Rules) -> Column:
    return side_points(F.col("awayGoals"), F.col("homeGoals"), F.col("lastGoalTime"), rules, home=False)
