"""Sales queries over a folder of tables, and the CSV-based sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.plans import ledger as L
from faceoff.plans import sales as S
from faceoff.sources.sales import read_sales_csv, sales_in
from faceoff.sources.tables import run_folder, write_and_reload, write_table


def sales_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_in_period(sales_in(spark, data_dir))


def publisher_eu_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.publisher_eu_totals(S.sales_in_period(sales_in(spark, data_dir)))


def top_eu_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_eu_publisher(S.sales_in_period(sales_in(spark, data_dir)))


def top_publisher_report(spark: SparkSession, csv_path: str, start: int = 2000, end: int = 2009) -> DataFrame:
    """The whole sales job: read the CSV ledger, find the period's top EU publisher
    and report its yearly EU and global totals, ordered by year."""
    period = S.sales_in_period(read_sales_csv(spark, csv_path), start, end)
    return S.top_publisher_yearly_sales(period).orderBy("Year")


def ingest_sales_csv(spark: SparkSession, csv_path: str, target_path: str) -> DataFrame:
    """Load a headed CSV ledger with its declared schema and store the typed table."""
    write_table(read_sales_csv(spark, csv_path), target_path)
    return spark.read.parquet(target_path)


def top_publisher_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_publisher_per_year(sales_in(spark, data_dir))


def publisher_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.publisher_share_by_year(sales_in(spark, data_dir))


def platform_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.platform_genre_rollup(sales_in(spark, data_dir))


def regional_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.regional_sales_by_year(sales_in(spark, data_dir))


def top_titles_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_titles_per_platform(sales_in(spark, data_dir))


def multi_platform_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.multi_platform_titles(sales_in(spark, data_dir))


def publisher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.publisher_name_variants(sales_in(spark, data_dir))


def approx_eu_sales_median_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.eu_sales_quantiles(sales_in(spark, data_dir))


def split_sales_records(sales: DataFrame, target_path: str) -> tuple[str, str]:
    """Check every record and store usable ones and rejected ones as two tables.

    One pass writes a table partitioned by status; its ``status=clean`` folder is
    the clean table and ``status=rejected`` the quarantine table with reasons.
    """
    checked = S.validate_sales(sales)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    write_table(checked.withColumn("status", status), target_path, partition_by=["status"])
    return f"{target_path}/status=clean", f"{target_path}/status=rejected"


def sales_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger into clean and quarantined records; return each Rank and its reason."""
    target = run_folder(spark, "sales_validation")
    split_sales_records(sales_in(spark, data_dir), target)
    return spark.read.parquet(target).select("Rank", "reason")


def sales_ledger_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger with unified publishers and without re-listed copies."""
    return write_and_reload(L.sales_ledger_cleanup(sales_in(spark, data_dir)), run_folder(spark, "clean_ledger"))


def franchise_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.franchise_sales(sales_ledger_cleanup(spark, data_dir))
