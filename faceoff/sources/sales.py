"""The video-game sales ledger: one row per sales record.

The ledger is read either from its Parquet table or from a headed CSV file.  The
CSV reader declares the schema up front, so Spark never makes an extra pass over
the file to infer types, and finds columns by their header names.  ``Year``
arrives as text ('N/A' for unknown years) and is turned into an integer with
``try_cast``, so text that is not an integer becomes null instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.sources.tables import table_path

SALES_MEASURES = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]

# The ledger's columns in file order, with Year kept as the text it arrives as.
SALES_FILE_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.LongType(), True),
        T.StructField("Name", T.StringType(), True),
        T.StructField("Platform", T.StringType(), True),
        T.StructField("Year", T.StringType(), True),
        T.StructField("Genre", T.StringType(), True),
        T.StructField("Publisher", T.StringType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in SALES_MEASURES]
)

SALES_COLUMNS = [f.name for f in SALES_FILE_SCHEMA.fields]


def typed_sales(raw: DataFrame) -> DataFrame:
    """The ledger with ``Year`` as an integer (null where the text is not one)."""
    return raw.select(
        *[
            F.col("Year").try_cast("int").alias("Year") if c == "Year" else F.col(c)
            for c in SALES_COLUMNS
        ]
    )


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    return typed_sales(spark.read.parquet(path).select(*SALES_COLUMNS))


def sales_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales_table(spark, table_path(data_dir, "game_sales"))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed, RFC 4180 style CSV ledger into the typed table.

    Columns may come in any order and others may stand between them; a missing
    one raises an error.  Types are declared, not inferred.  Text is kept byte for byte, surrounding spaces
    included; an empty field is null.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    header = reader.csv(path).columns  # reads the first line only
    missing = [c for c in SALES_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"the sales file has no column {', '.join(missing)}")
    schema = T.StructType([SALES_FILE_SCHEMA[c] if c in SALES_COLUMNS else T.StructField(c, T.StringType()) for c in header])
    return typed_sales(reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
