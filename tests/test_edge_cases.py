"""Edge cases: unknown seasons, ties broken by name, empty periods."""

from __future__ import annotations

from faceoff.jobs import league
from faceoff.plans.games import game_results
from faceoff.plans.playoffs import best_playoff_team_of_season, best_playoff_teams, playoff_records
from faceoff.plans.sales import publisher_eu_totals, sales_in_period, top_eu_publisher, top_publisher_yearly_sales

SALES_SCHEMA = "Publisher string, Year int, EU_Sales double, Global_Sales double"


def test_unknown_season_gives_no_row(spark, small_dir):
    assert league.best_playoff_team_of_season(spark, small_dir, season=1999).count() == 0
    assert league.worst_regular_team_of_season(spark, small_dir, season=1999).count() == 0


def test_publisher_tie_goes_to_smallest_name_and_null_last(spark):
    # Made-up records: three publishers with equal EU totals, one of them null.
    rows = [("Beta", 2001, 2.0, 3.0), ("Alpha", 2002, 2.0, 5.0), (None, 2003, 2.0, 1.0)]
    period = sales_in_period(spark.createDataFrame(rows, SALES_SCHEMA))
    assert [r.Publisher for r in top_eu_publisher(period).collect()] == ["Alpha"]
    yearly = top_publisher_yearly_sales(period).collect()
    assert [(r.Publisher, r.Year, r.EU_Total, r.Global_Total) for r in yearly] == [("Alpha", 2002, 2.0, 5.0)]


def test_empty_period_gives_no_top_publisher(spark):
    rows = [("Alpha", 1990, 2.0, 3.0), ("Beta", 2001, None, 5.0)]
    period = sales_in_period(spark.createDataFrame(rows, SALES_SCHEMA))
    assert top_eu_publisher(period).count() == 0
    assert top_publisher_yearly_sales(period).count() == 0


def test_late_rows_with_missing_keys_form_groups(spark):
    import datetime as dt

    from faceoff.plans.feed import late_shot_report

    # Made-up loads: one game with a row two days late, and rows whose season or game id is missing.
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(2020, 1, t0), (2020, 1, t0 + dt.timedelta(days=2)), (None, 5, t0), (None, 5, t0 + dt.timedelta(hours=30)),
            (2020, None, t0)]
    feed = spark.createDataFrame(rows, "season int, game_id int, ingest_ts timestamp")
    got = {r.season: (r.total_rows, r.late_rows) for r in late_shot_report(feed).collect()}
    assert got == {2020: (3, 1), None: (2, 1)}
