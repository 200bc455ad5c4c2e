"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faceoff.llm import (centroids, decontamination, digest_index, licences, main_text, merkle, ngram_join, quality, secrets,
                         substring_dedup, token_files, url_rules, word_bpe)
from faceoff.sources.tables import run_folder, table_path, write_and_reload

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_labels(labels: DataFrame) -> DataFrame:
    """Documents to learn from: good are those of high quality without toxic language."""
    return labels.select("doc_id", F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1)
                         .when(F.col("quality").isNotNull(), 0).alias("good"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages that earlier documents hold, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and the allow or block rule that decides on it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(table_path(data_dir, "pages")), rules)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the collection into token files and report each document's place and checksum as read back."""
    path = f"{run_folder(spark, 'token_files')}/blocks"
    token_files.write_token_files(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), path)
    return token_files.token_file_digests(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passage and its similarity."""
    return decontamination.find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each known shape it holds, and where they and random strings lie."""
    found = secrets.find_secrets(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(secrets.joined(F.col("known")), 256).alias("base_sha256"),
                        secrets.joined(F.col("found")).alias("spans"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(documents(spark, data_dir), licences.notices(spark))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the token ids and of the text decoded from them."""
    encoded = word_bpe.encode_documents(documents(spark, data_dir), vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    return quality.judge_quality(documents(spark, data_dir), good_labels(spark.read.parquet(table_path(data_dir, "labels"))))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document and its number of links."""
    return ngram_join.similar_documents(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, by a digest index that takes in the collection in two loads."""
    docs = documents(spark, data_dir)
    index = digest_index.DigestIndex(spark, run_folder(spark, "text_digests"), expected_texts=docs.count())
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    index.add(docs.where(first))
    index.add(docs.where(~first))
    judged = index.judge(docs)
    index.forget_table()
    return judged


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a hash tree of the collection, and whether its present state agrees with the root.

    A seventh of the documents is checked with a changed number of characters, so that the check has something to find.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*fields[:3], F.col("n_chars").cast("long") + 1, fields[4]]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = documents(spark, data_dir).select("doc_id", "lang", merkle.leaf_digest(*fields).alias("leaf"),
                                               F.when(tampered, merkle.leaf_digest(*changed)).alias("changed_leaf"))
    manifest = merkle.build_manifest(leaves, "lang", "doc_id")
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest(F.col("witness")).alias("proof_sha256"),
                           merkle.folded(F.coalesce("changed_leaf", "leaf"), F.col("witness")).alias("folded_root")
                           ).withColumn("verified", F.col("folded_root") == F.col("root"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return main_text.with_main_text(pages, text_col="text").select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every complete embedding of 64 components, after five rounds with 40 centroids."""
    found = centroids.cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), length=64, clusters=40, rounds=5)
    found = write_and_reload(found, f"{run_folder(spark, 'vector_clusters')}/clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row per cluster
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
