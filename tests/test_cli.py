"""The command line runs a named query and stores its result."""

from __future__ import annotations

import tempfile

import pytest

from faceoff.__main__ import main, resolve
from faceoff.jobs import league


def test_resolve_names_a_job():
    assert resolve("league.regular_season_standings") is league.regular_season_standings
    with pytest.raises(SystemExit):
        resolve("league._games")
    with pytest.raises(SystemExit):
        resolve("league.no_such_query")


def test_cli_writes_the_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/standings"
    main(["league.regular_season_standings_documented", small_dir, out])
    stored = spark.read.parquet(out)
    assert stored.count() == league.regular_season_standings_documented(spark, small_dir).count() > 0


def test_cli_builds_all_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/league"
    main(["reports", small_dir, out])
    assert spark.read.parquet(out + "/games").count() > 0
    assert spark.read.parquet(out + "/regular_season_standings").count() > 0


def test_cli_builds_shot_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/shots"
    main(["shot-reports", small_dir, out])
    assert spark.read.parquet(out + "/current_shots").count() > 0
    assert spark.read.parquet(out + "/top_goal_scorers").count() > 0
