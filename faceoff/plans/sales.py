"""Publisher and title analyses over the video-game sales ledger.

All inputs come through ``faceoff.sources.sales`` with ``Year`` already an
integer.  Publisher names and titles compare exactly (case and spaces matter)
unless a function says otherwise; a null publisher is a group of its own.
Sums whose rounded value is reported, and sums that decide a rank or a tie, are
taken over decimals, so the result does not depend on the order in which tasks
add their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faceoff.operators.ranking import first_per_group, top_k_with_ties
from faceoff.sources.sales import SALES_MEASURES

REGIONS = [("NA", "NA_Sales"), ("EU", "EU_Sales"), ("JP", "JP_Sales"), ("Other", "Other_Sales")]


def _exact(c: str) -> Column:
    """A two-decimal sales figure as an exact decimal."""
    return F.col(c).cast("decimal(20,2)")


def exact_sum(c: str) -> Column:
    """Sum of a sales figure over decimals with ten places, for ranking.

    Double sums depend on the order in which tasks add their parts, so totals
    that are equal can compare unequal; ranks and ties are decided on this sum.
    """
    return F.sum(F.col(c).cast("decimal(38,10)"))


def sales_in_period(sales: DataFrame, start: int = 2000, end: int = 2009) -> DataFrame:
    """Records released from ``start`` to ``end`` inclusive that carry an EU figure."""
    return sales.where(F.col("Year").between(start, end) & F.col("EU_Sales").isNotNull())


def publisher_eu_totals(period: DataFrame) -> DataFrame:
    """Unrounded EU sales per publisher, largest first."""
    totals = period.groupBy("Publisher").agg(F.sum("EU_Sales").alias("Total_EU_Sales"))
    return totals.orderBy(F.col("Total_EU_Sales").desc())


def top_eu_publisher(period: DataFrame) -> DataFrame:
    """The one publisher of ``period`` with the largest EU total; ties to the smallest name, null last."""
    totals = period.groupBy("Publisher").agg(exact_sum("EU_Sales").alias("_exact"))
    return totals.orderBy(F.col("_exact").desc(), F.col("Publisher").asc_nulls_last()).limit(1).select("Publisher")


def top_publisher_yearly_sales(period: DataFrame) -> DataFrame:
    """Yearly EU and global totals of the period's top EU publisher.

    The top publisher is one row, so it is broadcast into a semi-join that
    filters the period's records without shuffling them; a null top publisher
    matches nothing and leaves the result empty.
    """
    top = top_eu_publisher(period)
    mine = period.join(F.broadcast(top), "Publisher", "left_semi")
    return mine.groupBy("Publisher", "Year").agg(
        F.round(F.sum(_exact("EU_Sales")), 2).cast("double").alias("EU_Total"),
        F.round(F.sum(_exact("Global_Sales")), 2).cast("double").alias("Global_Total"),
    )


def top_publisher_per_year(sales: DataFrame) -> DataFrame:
    """For every year, the publisher with the largest EU sales that year."""
    kept = sales.where(F.col("Year").isNotNull() & F.col("EU_Sales").isNotNull() & F.col("Publisher").isNotNull())
    totals = kept.groupBy("Year", "Publisher").agg(
        F.sum("EU_Sales").alias("EU_Total"), exact_sum("EU_Sales").alias("_exact")
    )
    best = first_per_group(totals, ["Year"], [F.col("_exact").desc(), F.col("Publisher").asc()])
    return best.select("Year", "Publisher", "EU_Total")


def publisher_share_by_year(sales: DataFrame) -> DataFrame:
    """Each publisher's share of its year's EU sales; the null publisher counts in the total."""
    kept = sales.where(F.col("Year").isNotNull() & F.col("EU_Sales").isNotNull())
    per = kept.groupBy("Year", "Publisher").agg(F.sum("EU_Sales").alias("eu_sales"))
    year_total = F.sum("eu_sales").over(Window.partitionBy("Year"))
    out = per.withColumn("year_total", year_total).where(F.col("Publisher").isNotNull())
    share = F.when(F.col("year_total") != 0, F.col("eu_sales") / F.col("year_total"))
    return out.select("Year", "Publisher", "eu_sales", share.alias("share"))


def platform_genre_rollup(sales: DataFrame) -> DataFrame:
    """Global sales by platform and genre, with platform subtotals and a grand total."""
    out = sales.rollup("Platform", "Genre").agg(
        (F.grouping("Platform") + F.grouping("Genre")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("records"),
        F.sum("Global_Sales").alias("global_sales"),
    )
    return out.select("level", "Platform", "Genre", "records", "global_sales")


def regional_sales_by_year(sales: DataFrame) -> DataFrame:
    """Sales per year and region in long form."""
    long = sales.where(F.col("Year").isNotNull()).select(
        "Year",
        F.inline(F.array(*[F.struct(F.lit(r).alias("region"), F.col(c).alias("v")) for r, c in REGIONS])),
    )
    return long.groupBy("Year", "region").agg(
        F.sum("v").alias("total_sales"), F.count("v").alias("records")
    )


def top_titles_per_platform(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling titles of each platform, ties at the cut kept."""
    per = sales.groupBy("Platform", "Name").agg(
        F.sum("Global_Sales").alias("global_sales"), exact_sum("Global_Sales").alias("_exact")
    )
    per = per.where(F.col("global_sales").isNotNull())
    ranked = top_k_with_ties(per, ["Platform"], "_exact", k, "title_rank")
    return ranked.select("Platform", "Name", "global_sales", "title_rank")


def multi_platform_titles(sales: DataFrame, min_platforms: int = 3) -> DataFrame:
    """Titles released on at least ``min_platforms`` platforms, with combined sales."""
    per = sales.groupBy("Name").agg(
        F.array_sort(F.collect_set("Platform")).alias("platforms"),
        F.sum("Global_Sales").alias("global_sales"),
    )
    per = per.withColumn("platform_count", F.size("platforms").cast("bigint"))
    return per.where(F.col("platform_count") >= min_platforms).select(
        "Name", "platform_count", "platforms", "global_sales"
    )


def validation_reason(min_year: int = 1970, max_year: int = 2030, tolerance: float = 0.02) -> Column:
    """First failing rule of a sales record, or null when it is usable."""
    measures = [F.col(m) for m in SALES_MEASURES]
    any_null = measures[0].isNull()
    any_negative = measures[0] < 0
    for m in measures[1:]:
        any_null = any_null | m.isNull()
        any_negative = any_negative | (m < 0)
    region_sum = F.col("NA_Sales") + F.col("EU_Sales") + F.col("JP_Sales") + F.col("Other_Sales")
    mismatch = F.abs(F.round(F.col("Global_Sales") - region_sum, 9)) > tolerance
    return (
        F.when(F.col("Year").isNull() | ~F.col("Year").between(min_year, max_year), "bad year")
        .when(F.col("Publisher").isNull() | F.col("Publisher").rlike(r"(?U)^\s*$"), "no publisher")
        .when(any_null, "missing sales")
        .when(any_negative, "negative sales")
        .when(mismatch, "total mismatch")
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Every record with the reason it is rejected, null for usable records."""
    return sales.withColumn("reason", validation_reason())


def eu_sales_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and upper quartile of per-record EU sales per genre.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries across tasks, so no genre's values are ever gathered in one place.
    """
    kept = sales.where(F.col("EU_Sales").isNotNull())
    out = kept.groupBy("Genre").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("EU_Sales", [0.5, 0.75], accuracy).alias("_q"),
    )
    return out.select("Genre", "records", F.col("_q")[0].alias("p50_eu"), F.col("_q")[1].alias("p75_eu"))


# Reference SQL (DuckDB) over the raw ledger.

_TYPED = """
WITH sales AS (
  SELECT Rank, Name, Platform, TRY_CAST(Year AS INTEGER) AS Year, Genre, Publisher,
         NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
  FROM game_sales
), period AS (
  SELECT * FROM sales WHERE Year BETWEEN 2000 AND 2009 AND EU_Sales IS NOT NULL
), totals AS (
  SELECT Publisher, sum(EU_Sales) AS Total_EU_Sales FROM period GROUP BY Publisher
), top AS (
  SELECT Publisher FROM period GROUP BY Publisher
  ORDER BY sum(CAST(EU_Sales AS DECIMAL(38,10))) DESC, Publisher ASC NULLS LAST LIMIT 1
)
"""

SALES_IN_PERIOD_SQL = _TYPED + "SELECT * FROM period"
PUBLISHER_EU_TOTALS_SQL = _TYPED + "SELECT * FROM totals"
TOP_EU_PUBLISHER_SQL = _TYPED + "SELECT * FROM top"
EU_TOP_PUBLISHER_YEARLY_SALES_SQL = _TYPED + """
SELECT p.Publisher, p.Year,
       CAST(round(sum(CAST(p.EU_Sales AS DECIMAL(20,2))), 2) AS DOUBLE) AS EU_Total,
       CAST(round(sum(CAST(p.Global_Sales AS DECIMAL(20,2))), 2) AS DOUBLE) AS Global_Total
FROM period p JOIN top t ON p.Publisher = t.Publisher
GROUP BY p.Publisher, p.Year"""

SALES_CSV_INGEST_SQL = _TYPED + "SELECT * FROM sales"

TOP_PUBLISHER_PER_YEAR_SQL = _TYPED + """
, per AS (
  SELECT Year, Publisher, sum(EU_Sales) AS EU_Total, sum(CAST(EU_Sales AS DECIMAL(38,10))) AS exact FROM sales
  WHERE Year IS NOT NULL AND EU_Sales IS NOT NULL AND Publisher IS NOT NULL GROUP BY Year, Publisher
)
SELECT Year, Publisher, EU_Total FROM (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY exact DESC, Publisher ASC) AS rn FROM per
) WHERE rn = 1"""

PUBLISHER_SHARE_BY_YEAR_SQL = _TYPED + """
, kept AS (SELECT * FROM sales WHERE Year IS NOT NULL AND EU_Sales IS NOT NULL),
yt AS (SELECT Year, sum(EU_Sales) AS year_total FROM kept GROUP BY Year),
per AS (SELECT Year, Publisher, sum(EU_Sales) AS eu_sales FROM kept WHERE Publisher IS NOT NULL GROUP BY Year, Publisher)
SELECT per.Year, per.Publisher, per.eu_sales,
       CASE WHEN yt.year_total <> 0 THEN per.eu_sales / yt.year_total END AS share
FROM per JOIN yt ON per.Year = yt.Year"""

PLATFORM_GENRE_ROLLUP_SQL = _TYPED + """
SELECT CAST(GROUPING(Platform) + GROUPING(Genre) AS INTEGER) AS level, Platform, Genre,
       CAST(count(*) AS BIGINT) AS records, sum(Global_Sales) AS global_sales
FROM sales GROUP BY ROLLUP (Platform, Genre)"""

REGIONAL_SALES_BY_YEAR_SQL = _TYPED + """
, long AS (
  SELECT Year, 'NA' AS region, NA_Sales AS v FROM sales WHERE Year IS NOT NULL
  UNION ALL SELECT Year, 'EU', EU_Sales FROM sales WHERE Year IS NOT NULL
  UNION ALL SELECT Year, 'JP', JP_Sales FROM sales WHERE Year IS NOT NULL
  UNION ALL SELECT Year, 'Other', Other_Sales FROM sales WHERE Year IS NOT NULL
)
SELECT Year, region, sum(v) AS total_sales, CAST(count(v) AS BIGINT) AS records FROM long GROUP BY Year, region"""

TOP_TITLES_PER_PLATFORM_SQL = _TYPED + """
, per AS (
  SELECT Platform, Name, sum(Global_Sales) AS global_sales, sum(CAST(Global_Sales AS DECIMAL(38,10))) AS exact
  FROM sales GROUP BY Platform, Name HAVING sum(Global_Sales) IS NOT NULL
)
SELECT Platform, Name, global_sales, title_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY Platform ORDER BY exact DESC) AS INTEGER) AS title_rank FROM per
) WHERE title_rank <= 5"""

MULTI_PLATFORM_TITLES_SQL = _TYPED + """
SELECT Name, CAST(count(DISTINCT Platform) AS BIGINT) AS platform_count,
       list_sort(list(DISTINCT Platform) FILTER (WHERE Platform IS NOT NULL)) AS platforms,
       sum(Global_Sales) AS global_sales
FROM sales GROUP BY Name HAVING count(DISTINCT Platform) >= 3"""

PUBLISHER_NAME_VARIANTS_SQL = _TYPED + r"""
, named AS (
  SELECT lower(regexp_replace(regexp_replace(Publisher, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normal_form,
         Publisher
  FROM sales WHERE Publisher IS NOT NULL
)
SELECT normal_form, list_sort(list(DISTINCT Publisher)) AS variants, CAST(count(*) AS BIGINT) AS records
FROM named GROUP BY normal_form HAVING count(DISTINCT Publisher) >= 2"""

SALES_RECORD_VALIDATION_SQL = _TYPED + r"""
SELECT Rank, CASE
  WHEN Year IS NULL OR Year NOT BETWEEN 1970 AND 2030 THEN 'bad year'
  WHEN Publisher IS NULL OR regexp_matches(Publisher, '^\s*$') THEN 'no publisher'
  WHEN NA_Sales IS NULL OR EU_Sales IS NULL OR JP_Sales IS NULL OR Other_Sales IS NULL OR Global_Sales IS NULL
    THEN 'missing sales'
  WHEN NA_Sales < 0 OR EU_Sales < 0 OR JP_Sales < 0 OR Other_Sales < 0 OR Global_Sales < 0 THEN 'negative sales'
  WHEN abs(round(Global_Sales - (NA_Sales + EU_Sales + JP_Sales + Other_Sales), 9)) > 0.02 THEN 'total mismatch'
END AS reason
FROM sales"""
