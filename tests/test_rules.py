"""Small made-up games and sales records worked out by hand, under both rule presets."""

from __future__ import annotations

import pytest

from faceoff.plans.games import game_results
from faceoff.plans.playoffs import best_playoff_teams, playoff_records
from faceoff.plans.sales import publisher_eu_totals, sales_in_period, top_eu_publisher, top_publisher_yearly_sales
from faceoff.rules import AS_CODED, DOCUMENTED

# Made-up shots: season, game_id, home, away, playoff flag, time, side, event.
SHOTS = [
    (2021, 20001, "AAA", "BBB", 0, 60, "HOME", "GOAL"),
    (2021, 20002, "BBB", "AAA", 0, 70, "HOME", "GOAL"),
    (2021, 30001, "AAA", "BBB", 1, 11, "HOME", "GOAL"),
    (2021, 30002, "BBB", "AAA", 1, 12, "HOME", "GOAL"),
    (2022, 20001, "AAA", "BBB", 0, 100, "HOME", "GOAL"),
    (2022, 20001, "AAA", "BBB", 0, 2000, "AWAY", "GOAL"),
    (2022, 20001, "AAA", "BBB", 0, 3000, "AWAY", "SHOT"),
    (2022, 20001, "AAA", "BBB", 0, 3600, "HOME", "GOAL"),
    (2022, 20002, "BBB", "AAA", 0, 500, "HOME", "GOAL"),
    (2022, 20002, "BBB", "AAA", 0, 900, "AWAY", "GOAL"),
    (2022, 20002, "BBB", "AAA", 0, 3601, "HOME", "GOAL"),
    (2022, 20003, "AAA", "CCC", 0, 50, "HOME", "SHOT"),
    (2022, 20003, "AAA", "CCC", 0, 3700, "AWAY", "MISS"),
    (2022, 20004, "CCC", "BBB", 0, 10, "HOME", "GOAL"),
    (2022, 20004, "CCC", "BBB", 0, 20, "AWAY", "GOAL"),
    (2022, 20005, "BBB", "CCC", 0, 1000, "HOME", "GOAL"),
    (2022, 20005, "BBB", "CCC", 0, 3650, "AWAY", "GOAL"),
    (2022, 20006, "CCC", "AAA", 0, None, "AWAY", "GOAL"),
    (2022, 20007, "AAA", "BBB", 0, 3800, "AWAY", "GOAL"),
    (2022, 30001, "AAA", "BBB", 1, 4000, "HOME", "GOAL"),
    (2022, 30002, "BBB", "AAA", 1, 30, "AWAY", "GOAL"),
    (2022, 30003, "AAA", "BBB", 1, 5, "HOME", "GOAL"),
    (2022, 30003, "AAA", "BBB", 1, 6, "AWAY", "GOAL"),
    (2022, 30004, "AAA", "BBB", 1, 7, "HOME", "goal"),
    (2022, 30004, "AAA", "BBB", 1, 8, "HOME", "GOAL "),
]
SHOTS_SCHEMA = ("season int, game_id int, homeTeamCode string, awayTeamCode string, isPlayOffGame int, "
                "time int, team string, event string")


@pytest.fixture(scope="module")
def shots(spark):
    return spark.createDataFrame(SHOTS, SHOTS_SCHEMA)


def test_game_count_and_misspelt_goals(shots):
    games = game_results(shots).collect()
    assert len(games) == 15
    g = [r for r in games if r.game_id == 30004][0]
    assert (g.homeGoals, g.awayGoals, g.lastGoalTime) == (0, 0, None)


def test_playoff_records(shots):
    def rec(rules):
        return {(r.season, r.teamCode): (r.games, r.wins, r.losses)
                for r in playoff_records(game_results(shots, rules), rules).collect()}
    coded, doc = rec(AS_CODED), rec(DOCUMENTED)
    assert coded[(2021, "AAA")] == (2, 1, 1) and coded[(2022, "AAA")] == (4, 2, 2) and coded[(2022, "BBB")] == (4, 0, 4)
    assert doc[(2022, "AAA")] == (4, 2, 0) and doc[(2022, "BBB")] == (4, 0, 2)
    best = {r.season: r.teamCode for r in best_playoff_teams(playoff_records(game_results(shots))).collect()}
    assert best == {2021: "AAA", 2022: "AAA"}


# Made-up sales records: publisher, year, EU and global sales; None is a missing value.
SALES = [
    ("Alpha", 1999, 50.0, 60.0), ("Alpha", 2000, 1.25, 3.0), ("Alpha", 2000, 2.5, 4.1), ("Alpha", 2005, None, 9.0),
    ("Alpha", 2009, 1.004, None), ("Beta", 2004, 4.0, 20.0), ("Beta", 2010, 70.0, 80.0), ("Beta", None, 30.0, 40.0),
    (None, 2003, 0.5, 0.7), ("Gamma, Inc.", 2001, 0.125, 0.375),
]


def test_sales_job_by_hand(spark):
    sales = spark.createDataFrame(SALES, "Publisher string, Year int, EU_Sales double, Global_Sales double")
    period = sales_in_period(sales)
    assert period.count() == 6
    totals = {r.Publisher: r.Total_EU_Sales for r in publisher_eu_totals(period).collect()}
    assert totals == pytest.approx({"Alpha": 4.754, "Beta": 4.0, None: 0.5, "Gamma, Inc.": 0.125})
    assert [r.Publisher for r in top_eu_publisher(period).collect()] == ["Alpha"]
    yearly = sorted((r.Year, r.EU_Total, r.Global_Total) for r in top_publisher_yearly_sales(period).collect())
    assert yearly == [(2000, 3.75, 7.1), (2009, 1.0, None)]
    null_top = spark.createDataFrame([(None, 2001, 9.0, 9.0), ("Beta", 2001, 1.0, 1.0)], sales.schema)
    assert top_publisher_yearly_sales(sales_in_period(null_top)).count() == 0


def test_names_and_labels_ignore_any_white_space_and_case(spark):
    # Made-up spellings; \u00a0 and \u2003 are white space outside ASCII.
    from faceoff.plans.feed import event_label_anomalies
    from faceoff.plans.ledger import publisher_name_variants

    names = ["Straße", "STRASSE", "Foo", "Foo\u00a0", "Bar  Inc", "bar\u2003inc", "Alone"]
    found = publisher_name_variants(spark.createDataFrame([(n,) for n in names], "Publisher string")).collect()
    assert {r.normal_form: r.variants for r in found} == {
        "strasse": ["STRASSE", "Straße"], "foo": ["Foo", "Foo\u00a0"], "bar inc": ["Bar  Inc", "bar\u2003inc"]}
    feed = spark.createDataFrame([("goal\u00a0", "HOME", "HOMEZONE")], "event string, team string, location string")
    assert [(r.raw_value, r.cleaned) for r in event_label_anomalies(feed).collect()] == [("goal\u00a0", "GOAL")]
