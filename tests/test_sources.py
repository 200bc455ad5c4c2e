"""Readers: schema checks on the feed and the CSV ledger's quoting and null handling."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from faceoff.jobs import feed as feed_jobs
from faceoff.sources.sales import read_sales_csv
from faceoff.sources.shots import DOCUMENTED_SHOT_COLUMNS, FeedSchemaError, SHOT_FEED_INGEST_SQL, ingest_shot_feed
from tests.conftest import assert_same_rows, duck


def _feed_schema(drop: str | None = None, retype: str | None = None) -> T.StructType:
    fields = []
    for name, dtype in DOCUMENTED_SHOT_COLUMNS:
        if name == drop:
            continue
        fields.append(T.StructField(name, T.StringType() if name == retype else dtype, True))
    fields.append(T.StructField("extra_col", T.StringType(), True))
    return T.StructType(fields)


def _row(schema: T.StructType):
    values = {"shotID": 1, "homeTeamCode": "AAA", "awayTeamCode": "BBB", "season": 2021, "isPlayOffGame": 0,
              "game_id": 7, "time": 30, "period": 1, "team": "HOME", "location": "HOMEZONE", "event": "GOAL",
              "homeTeamGoals": 0, "awayTeamGoals": 0, "homeTeamWon": 1, "shotType": "WRIST", "extra_col": "x"}
    return tuple(str(values[f.name]) if isinstance(f.dataType, T.StringType) else values[f.name]
                 for f in schema.fields)


@pytest.mark.parametrize("drop,retype", [("event", None), (None, "season"), (None, None)])
def test_ingest_checks_documented_columns(spark, drop, retype):
    schema = _feed_schema(drop, retype)
    folder = tempfile.mkdtemp(prefix="feed-")
    src, dst = os.path.join(folder, "src"), os.path.join(folder, "dst")
    spark.createDataFrame([_row(schema)], schema).write.parquet(src)
    if drop or retype:
        with pytest.raises(FeedSchemaError):
            ingest_shot_feed(spark, src, dst)
        assert not os.path.exists(dst)
    else:
        out = ingest_shot_feed(spark, src, dst)
        assert out.columns == [n for n, _ in DOCUMENTED_SHOT_COLUMNS]
        assert out.count() == 1
        assert os.path.isdir(os.path.join(dst, "season=2021"))


def test_ingest_keeps_every_row(spark, odd_dir):
    assert_same_rows(feed_jobs.shot_feed_ingest(spark, odd_dir), duck(odd_dir), SHOT_FEED_INGEST_SQL)


def test_sales_csv_quoting_and_nulls(spark):
    # Made-up ledger lines: a quoted comma, an embedded quote, padded text, N/A year and empty fields.
    text = (
        "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales\n"
        '1,"Alpha, the Game",P1,2001,Action,Acme,1.0,2.0,0.0,0.5,3.5\n'
        '2,"Say ""hi""",P2,N/A,Puzzle, Acme ,,0.25,0.0,0.0,\n'
        "3,Ölfa,P1,2009,Sports,,0.1,0.2,0.3,0.4,1.0\n"
    )
    folder = tempfile.mkdtemp(prefix="ledger-")
    with open(os.path.join(folder, "ledger.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.Rank: r for r in read_sales_csv(spark, folder).collect()}
    assert rows[1].Name == "Alpha, the Game" and rows[1].Year == 2001
    assert rows[2].Name == 'Say "hi"' and rows[2].Year is None and rows[2].Publisher == " Acme "
    assert rows[2].NA_Sales is None and rows[2].Global_Sales is None and rows[2].EU_Sales == 0.25
    assert rows[3].Name == "Ölfa" and rows[3].Publisher is None


def test_sales_csv_columns_are_found_by_name(spark):
    # Made-up ledger lines with Rank last and a column that the ledger does not know.
    folder = tempfile.mkdtemp(prefix="ledger-")
    with open(os.path.join(folder, "ledger.csv"), "w", encoding="utf-8") as fh:
        fh.write("Name,Note,Platform,Year,Genre,Publisher,EU_Sales,NA_Sales,JP_Sales,Other_Sales,Global_Sales,Rank\n"
                 "Alpha,x,P1,2001,Action,Acme,2.0,1.0,0.0,0.5,3.5,7\n")
    row = read_sales_csv(spark, folder).first()
    assert (row.Rank, row.Name, row.NA_Sales, row.EU_Sales) == (7, "Alpha", 1.0, 2.0)
    with open(os.path.join(folder, "ledger.csv"), "w", encoding="utf-8") as fh:
        fh.write("Name,Rank\nAlpha,7\n")
    with pytest.raises(ValueError, match="no column"):
        read_sales_csv(spark, folder)
