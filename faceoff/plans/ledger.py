"""The clean sales ledger and the sales of whole game series."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faceoff.operators.joins import bounded_broadcast
from faceoff.sources.sales import SALES_COLUMNS


def _case_fold(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else n.casefold() for n in names.to_pylist()], pa.string())


def trimmed(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def publisher_spellings(sales: DataFrame) -> DataFrame:
    """Each distinct ``Publisher`` with its ``records`` and the ``normal_form`` it shares with other spellings.

    Names are the same when they are equal without outer white space, with single inner
    spaces and after Unicode case folding.  Spark has no case folding, so Python folds the
    distinct names.
    """
    names = sales.where(F.col("Publisher").isNotNull()).groupBy("Publisher").agg(F.count("*").alias("records"))
    folded = F.arrow_udf(_case_fold, "string")(F.regexp_replace(trimmed(F.col("Publisher")), r"(?U)\s+", " "))
    return names.select("Publisher", "records", folded.alias("normal_form"))


def publisher_name_variants(sales: DataFrame) -> DataFrame:
    """Publisher spellings that differ only in case or white space, grouped for cleanup."""
    out = publisher_spellings(sales).groupBy("normal_form").agg(
        F.array_sort(F.collect_list("Publisher")).alias("variants"), F.sum("records").alias("records"))
    return out.where(F.size("variants") >= 2)


def sales_ledger_cleanup(sales: DataFrame) -> DataFrame:
    """One row per record of the ledger, with one spelling per publisher.

    The most frequent spelling stands for a publisher, the smallest among equally
    frequent ones.  Records equal in all but ``Rank`` are copies; the smallest rank
    stays and ``listings`` counts them.
    """
    spellings = publisher_spellings(sales).withColumn("spelling", trimmed(F.col("Publisher")))
    counts = spellings.groupBy("normal_form", "spelling").agg(F.sum("records").alias("records"))
    best = F.row_number().over(Window.partitionBy("normal_form").orderBy(F.desc("records"), "spelling"))
    chosen = counts.withColumn("place", best).where("place = 1").select("normal_form", F.col("spelling").alias("_chosen"))
    names = spellings.join(chosen, "normal_form").select(F.col("Publisher").alias("_listed"), "_chosen")
    unified = sales.join(bounded_broadcast(names), F.col("Publisher") == F.col("_listed"), "left").withColumn("Publisher", F.col("_chosen"))
    others = [c for c in SALES_COLUMNS if c != "Rank"]
    return unified.groupBy(*others).agg(F.min("Rank").alias("Rank"), F.count("*").alias("listings")).select(*SALES_COLUMNS, "listings")


def franchise(name: Column) -> Column:
    """A title up to its first colon, without a number at the end."""
    series = F.regexp_replace(trimmed(F.substring_index(name, ":", 1)), r"(?U)(?<=\S)\s+[0-9]+\z", "")
    return F.when(series == "", name).otherwise(series)


def franchise_sales(ledger: DataFrame) -> DataFrame:
    """Sales of game series over all their titles and platforms, from the clean ledger."""
    return ledger.groupBy(franchise(F.col("Name")).alias("franchise")).agg(
        F.count_distinct("Name").alias("titles"), F.count("*").alias("records"), F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"), F.sum("Global_Sales").alias("global_sales"))


# Reference SQL (DuckDB); it lower-cases names, which equals case folding for most of them.

SALES_LEDGER_CLEANUP_SQL = r"""
WITH named AS (
  SELECT * REPLACE (TRY_CAST(Year AS INTEGER) AS Year), regexp_replace(Publisher, '^\s+|\s+$', '', 'g') AS spelling,
         lower(regexp_replace(regexp_replace(Publisher, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS form
  FROM game_sales
), chosen AS (
  SELECT form, spelling FROM named WHERE form IS NOT NULL GROUP BY form, spelling
  QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, spelling) = 1
)
SELECT min(Rank) AS Rank, Name, Platform, Year, Genre, c.spelling AS Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales,
       Global_Sales, count(*) AS listings
FROM named n LEFT JOIN chosen c USING (form) GROUP BY ALL"""

FRANCHISE_SALES_SQL = rf"""
WITH series AS (
  SELECT *, regexp_replace(regexp_replace(split_part(Name, ':', 1), '^\s+|\s+$', '', 'g'), '(\S)\s+[0-9]+$', '\1') AS s
  FROM ({SALES_LEDGER_CLEANUP_SQL})
)
SELECT CASE WHEN s = '' THEN Name ELSE s END AS franchise, count(DISTINCT Name) AS titles, count(*) AS records,
       min(Year) AS first_year, max(Year) AS last_year, sum(Global_Sales) AS global_sales
FROM series GROUP BY 1"""
