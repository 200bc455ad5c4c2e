"""The clean ledger, series sales, feed profile, keywords and adjusted distances on made-up rows worked out by hand."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from faceoff.jobs import analytics
from faceoff.jobs import sales as sales_jobs
from faceoff.plans.feed import shot_feed_profile
from faceoff.plans.forecasts import win_rate_by_minute_and_lead
from faceoff.plans.ledger import franchise, franchise_sales, publisher_name_variants, sales_ledger_cleanup
from faceoff.plans.players import rink_adjusted_distances
from faceoff.plans.text_stats import _leading_words, document_keywords

LEDGER = ("Rank long, Name string, Platform string, Year int, Genre string, Publisher string, NA_Sales double, EU_Sales double, "
          "JP_Sales double, Other_Sales double, Global_Sales double")


def record(rank, publisher, name="Star Quest", total=1.0):
    return (rank, name, "PS", 2001, "Racing", publisher, 0.5, None, 0.0, 0.0, total)


def test_publishers_are_unified_before_copies_are_found(spark):
    rows = [record(9, "Straße  Spiele"), record(2, " STRASSE spiele"), record(3, "Straße  Spiele\t"), record(4, "Straße  Spiele", total=2.0),
            record(5, None), record(6, None), record(7, "ΟΔΟΣ"), record(8, "οδος")]
    ledger = sales_ledger_cleanup(spark.createDataFrame(rows, LEDGER))
    got = {(r.Rank, r.Publisher, r.listings) for r in ledger.collect()}
    assert got == {(2, "Straße  Spiele", 3), (4, "Straße  Spiele", 1), (5, None, 2), (7, "ΟΔΟΣ", 2)}
    assert sales_ledger_cleanup(ledger.drop("listings")).count() == ledger.count()
    variants = {r.normal_form: r.records for r in publisher_name_variants(spark.createDataFrame(rows, LEDGER)).collect()}
    assert variants == {"strasse spiele": 4, "οδοσ": 2}


def test_series_names(spark):
    names = {"Star Quest 2: Lorika": "Star Quest", "Star Quest": "Star Quest", " 1942 ": "1942", "Area 51 2": "Area 51", "Quest  12": "Quest",
             ": Subtitle": ": Subtitle", "Quest II": "Quest II", "Quest2": "Quest2", "quest 3": "quest", "Quest ٣": "Quest ٣"}
    got = spark.createDataFrame([(n,) for n in names], "Name string").select("Name", franchise(F.col("Name"))).collect()
    assert dict(map(tuple, got)) == names


def test_series_sales_add_up_to_the_ledger(spark, small_dir):
    ledger = sales_jobs.sales_ledger_cleanup(spark, small_dir)
    assert franchise_sales(ledger).agg(F.sum("records")).first()[0] == ledger.count()
    assert ledger.agg(F.sum("listings")).first()[0] == spark.read.parquet(f"{small_dir}/game_sales.parquet").count()


def test_profile_counts_values_exactly(spark):
    rows = [(2020, 0.0, "GOAL"), (2020, -0.0, "goal"), (2020, None, "GOAL"), (2021, None, None), (2021, None, None)]
    got = {tuple(r) for r in shot_feed_profile(spark.createDataFrame(rows, "season int, x double, event string")).collect()}
    assert got == {(2020, "season", 3, 0, 1), (2020, "x", 3, 1, 1), (2020, "event", 3, 0, 2),
                   (2021, "season", 2, 0, 1), (2021, "x", 2, 2, 0), (2021, "event", 2, 2, 0)}


def test_keywords_stand_out_in_their_own_language(spark):
    rows = [(1, "en", "The cat, the CAT."), (2, "en", "the dog"), (3, None, "cat"), (4, None, "the"), (5, "en", "12"), (6, "en", None)]
    got = sorted(map(tuple, document_keywords(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()))
    assert got == [(1, 1, "cat", 2, 1.386294), (2, 1, "dog", 1, 0.693147), (3, 1, "cat", 1, 0.693147), (4, 1, "the", 1, 0.693147)]

    rows = [(i, "en" if i % 3 else None, " ".join(f"{'w' * (1 + i * j % 7)} x{chr(97 + i * j % 11)}" for j in range(i))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    results = [sorted(map(tuple, document_keywords(docs, common_words=n).collect())) for n in (1, 5, 1000)]
    assert results[0] and results[0] == results[1] == results[2]


def test_few_words_leave_their_document():
    # Made-up words: "known" is in 50 of 100 documents, all others are in this one only.
    slot = zlib.crc32(b"=enknown")
    keep = _leading_words(5, {"=en": 100}, np.array([slot, 1 << 32]), np.array([50, 1]), np.array([50, 1]), unlisted=1)
    words = [f"w{i:03}" for i in range(300)] + ["often"] * 3 + ["twice"] * 2 + ["known"] * 4
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "language": ["=en", "=en"], "words": [words, None]})
    kept = {(r["word"], r["occurrences"]) for batch in keep(iter([rows])) for r in batch.to_pylist()}
    assert kept == {("often", 3), ("twice", 2), *((f"w{i:03}", 1) for i in range(5))}


def test_distances_are_matched_by_rank(spark):
    rows = [(i, 2020, "AAA", d, "SHOT") for i, d in enumerate([1.0, 2.0, 3.0, 4.0])] + [(9, 2020, "BBB", 10.0, "GOAL"), (10, 2020, "BBB", 8.0, "MISS")]
    rows += [(20, 2021, "AAA", 5.5, "SHOT"), (21, 2021, "AAA", 7.5, "SHOT"), (22, 2021, "AAA", None, "SHOT")]
    shots = spark.createDataFrame(rows, "shotID long, season int, homeTeamCode string, shotDistance double, event string")
    want = {0: 2.0, 1: 3.0, 2: 8.0, 3: 10.0, 9: 10.0, 10: 3.0, 20: 5.5, 21: 7.5}
    for parts in (1000, 2):
        assert {r.shotID: r.adjusted_distance for r in rink_adjusted_distances(shots, parts).collect()} == want


def test_every_minute_counts_every_game(spark, small_dir):
    rows = analytics.win_rate_by_minute_and_lead(spark, small_dir).groupBy("minute").agg(F.sum("games"), F.sum("home_wins")).collect()
    assert len(rows) == 61 and len({tuple(r)[1:] for r in rows}) == 1


def test_leads_of_one_game(spark):
    rows = [(None, "SHOT", "HOME"), (60, "GOAL", "HOME"), (61, "GOAL", "AWAY"), (62, "GOAL", "AWAY"), (3700, "GOAL", "AWAY")]
    shots = spark.createDataFrame([(2020, 1, "A", "B", 0, *r) for r in rows], "season int, game_id int, homeTeamCode string, awayTeamCode string, "
                                  "isPlayOffGame int, time int, event string, team string")
    got = {r.minute: r.home_lead for r in win_rate_by_minute_and_lead(shots).collect()}
    assert got == {0: 0, 1: 1, **dict.fromkeys(range(2, 61), -1)}
