"""Blocked running totals and runs equal a single window over the whole group, for any block size."""

from __future__ import annotations

import random

import pytest

from faceoff.operators.running import longest_run, running_totals, with_trailing_sum
from faceoff.plans.game_flow import LONGEST_WINNING_STREAKS_SQL, TEAM_FORM_PROGRESSION_SQL, longest_winning_streaks, team_form_progression
from faceoff.plans.games import game_results
from faceoff.rules import DOCUMENTED
from faceoff.sources.shots import shots_in
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("block_size", [1, 3, 7, 50])
def test_form_and_streaks_for_any_block_size(spark, odd_dir, block_size):
    shots = shots_in(spark, odd_dir)
    con = duck(odd_dir)
    form = team_form_progression(game_results(shots, DOCUMENTED), block_size=block_size)
    assert_same_rows(form, con, TEAM_FORM_PROGRESSION_SQL)
    assert_same_rows(longest_winning_streaks(game_results(shots), block_size=block_size), con,
                     LONGEST_WINNING_STREAKS_SQL)


def _brute(seq):
    best = cur = 0
    for f in seq:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def test_longest_run_on_made_up_sequences(spark):
    # Made-up win/loss sequences, some all wins and some empty of wins, cut into blocks of 1 to 5 rows.
    rng = random.Random(11)
    rows, expected = [], {}
    for g in range(60):
        n = rng.randint(1, 40)
        p = rng.choice([0.0, 0.5, 0.9, 1.0])
        seq = [int(rng.random() < p) for _ in range(n)]
        size = rng.randint(1, 5)
        rows += [(g, i, i // size, f) for i, f in enumerate(seq)]
        expected[g] = (n, _brute(seq))
    df = spark.createDataFrame(rows, "g int, i int, b int, f int")
    got = {r.g: (r.rows, r.longest_run) for r in longest_run(df, ["g"], "b", ["i"], "f").collect()}
    assert got == expected


def test_running_totals_and_trailing_sums(spark):
    rng = random.Random(5)
    rows = [(g, i, i // 4, rng.randint(-3, 9)) for g in range(5) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g int, i int, b int, v int")
    out = with_trailing_sum(running_totals(df, ["g"], "b", ["i"], ["v"]), ["g"], "v", 10, "last10")
    got = {(r.g, r.i): (r.cum_v, r.row_index, r.last10) for r in out.collect()}
    for g in range(5):
        vals = [v for gg, _, _, v in rows if gg == g]
        for k, _ in enumerate(vals):
            assert got[(g, k)] == (sum(vals[:k + 1]), k + 1, sum(vals[max(0, k - 9):k + 1]))


@pytest.mark.parametrize("block_size", [1, 5])
def test_goalie_log_for_any_block_size(spark, odd_dir, block_size):
    from faceoff.jobs.analytics import current_shots
    from faceoff.plans.shooting import GOALIE_GAME_LOG_SQL, goalie_game_log

    shots = current_shots(spark, odd_dir, ["season", "game_id", "event", "goalieIdForShot"])
    assert_same_rows(goalie_game_log(shots, block_size=block_size), duck(odd_dir), GOALIE_GAME_LOG_SQL)


@pytest.mark.parametrize("block_size", [1, 3])
def test_shooter_streaks_for_any_block_size(spark, odd_dir, block_size):
    from faceoff.jobs.analytics import current_shots
    from faceoff.plans.shooting import SHOOTER_GOAL_STREAKS_SQL, shooter_goal_streaks

    shots = current_shots(spark, odd_dir, ["season", "game_id", "event", "shooterPlayerId"])
    assert_same_rows(shooter_goal_streaks(shots, block_size=block_size), duck(odd_dir), SHOOTER_GOAL_STREAKS_SQL)
