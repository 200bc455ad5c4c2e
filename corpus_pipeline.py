"""From raw documents to encoded training texts, stage by stage.

Documents of low quality go, one of each group of exact copies and of near copies
stays, documents that hold benchmark items go, and what remains is encoded.  Each
stage's result is stored and read again, so a later failure never repeats it.

A row that repeats another's id and text is a copy like any other.  Rows without an id
take part in exact deduplication only: the other stages decide by id and leave them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from faceoff.llm import decontamination, digest_index, ngram_join, quality, word_bpe
from faceoff.llm.queries import good_labels, vocabulary
from faceoff.sources.tables import run_folder, table_path, write_and_reload


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    judged = quality.judge_quality(docs, good_labels(spark.read.parquet(table_path(data_dir, "labels"))))
    return docs.join(judged.where("not accepted").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    index = digest_index.DigestIndex(spark, run_folder(spark, "text_digests"), expected_texts=docs.count())
    index.add(docs)
    keyed = docs.select(F.col("doc_id").alias("id"), digest_index.text_digest(F.col("text")).alias("text_digest"), F.struct(*docs.columns).alias("doc"))
    stays = (F.col("text_digest") == F.col("digest")) & F.col("id").eqNullSafe(F.col("keep_id"))
    kept = keyed.join(index.read(), stays, "left_semi").dropDuplicates(["id", "text_digest"]).select("doc.*")
    index.forget_table()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    classes = ngram_join.similar_documents(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    leaks = decontamination.find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return word_bpe.encode_documents(docs, vocabulary("word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
