"""Word statistics over the text collection in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.plans import text_stats as T
from faceoff.sources.documents import documents_in


def text_word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_frequencies(documents_in(spark, data_dir))


def text_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.language_summary(documents_in(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.document_keywords(documents_in(spark, data_dir))
