"""Word statistics over a text collection.

A word is a maximal run of Unicode letters, lower-cased; whole texts are
tokenised, however long.  Frequent words are the hot keys here, and every count
is an aggregate with a partial step, so each task reduces its own rows of a
word before any shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.operators.dedup import split_repeated
from faceoff.sources.tables import run_folder, write_and_reload

WORD_PATTERN = r"(\p{L}+)"
COMMON_WORDS = 1_000_000
ROUNDING = 2e-6  # more than rounding to six decimals can change between two scores
LEADING = pa.schema([("doc_id", pa.int64()), ("language", pa.string()), ("word", pa.string()), ("occurrences", pa.int64())])


def document_words(docs: DataFrame) -> DataFrame:
    """One row per word occurrence: ``doc_id, lang, word``."""
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD_PATTERN), 1)
    return docs.select("doc_id", "lang", F.explode(words).alias("word"))


def word_frequencies(docs: DataFrame) -> DataFrame:
    """Per language and word: occurrences, documents containing it, and its share of the language's words.

    Words are counted per document first; all of a document's words come from
    the task that read it, so the partial step of that aggregate collapses a
    document's repeats before they move.  A second aggregate adds the counts
    per language and word.
    """
    per_doc = document_words(docs).groupBy("lang", "word", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_doc.groupBy("lang", "word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )
    totals = per_word.groupBy(F.col("lang").alias("_lang")).agg(F.sum("occurrences").alias("_total"))
    out = per_word.join(totals, F.col("lang").eqNullSafe(F.col("_lang")))
    return out.select("lang", "word", "occurrences", "documents",
                      (F.col("occurrences") / F.col("_total")).alias("share"))


def language_summary(docs: DataFrame) -> DataFrame:
    """Per language: documents, words, distinct words and average word length."""
    words = document_words(docs)
    per_word = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    summary = per_word.groupBy("lang").agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        (F.sum(F.col("n") * F.length("word")) / F.sum("n")).alias("avg_word_length"),
    )
    doc_counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    summary = summary.withColumnRenamed("lang", "_lang")
    joined = doc_counts.join(summary, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return joined.select(
        "lang", "documents", F.coalesce("words", F.lit(0)).alias("words"),
        F.coalesce("distinct_words", F.lit(0)).alias("distinct_words"), "avg_word_length",
    )


def _leading_words(k: int, documents: dict[str, int], slots: np.ndarray, fewest: np.ndarray, most: np.ndarray, unlisted: int):
    """A function that keeps the words which can be among a document's ``k`` best, with their occurrences.

    A word's slot tells between which numbers its count of documents lies; words of
    unlisted slots are in 1 to ``unlisted`` documents.
    """
    def best(language: str, words: list[str]) -> list[tuple[str, int]]:
        found = Counter(words)
        start = zlib.crc32(language.encode())
        slot = np.array([zlib.crc32(word.encode(), start) for word in found], dtype=np.int64)
        at = np.searchsorted(slots, slot)
        listed = slots[at] == slot
        occurrences = np.array(list(found.values()))
        low, high = (occurrences * np.log(documents[language] / np.where(listed, count[at], other))
                     for count, other in ((most, unlisted), (fewest, 1)))
        bar = np.partition(low, -k)[-k] if len(low) > k else 0.0
        names = list(found)
        # Of the words that score exactly the bar, the first k in binary order are enough.
        level = set(sorted(names[i] for i in np.flatnonzero((low == bar) & (high == bar)))[k:])
        kept = np.flatnonzero((high >= bar - ROUNDING) & (high > 0))
        return [(names[i], int(occurrences[i])) for i in kept if names[i] not in level]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, languages, words = (batch.column(i).to_pylist() for i in range(3))
            out = [(i, language, *word) for i, language, row in zip(ids, languages, words) if row for word in best(language, row)]
            yield pa.RecordBatch.from_pydict(dict(zip(LEADING.names, zip(*out))) if out else {n: [] for n in LEADING.names}, schema=LEADING)

    return batches


def document_keywords(docs: DataFrame, k: int = 5, common_words: int = COMMON_WORDS) -> DataFrame:
    """The ``k`` words that set each document apart from the others in its language.

    A word's score is its occurrences times the logarithm of how rare it is: documents of
    the language over those with the word.  Here a word may also hold combining marks.
    The counts of the most common words are sent to the documents.  With them each
    document's row drops the words that cannot be among its best; only the others
    move to meet their exact counts.
    """
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("language")
    once, again = split_repeated(docs, "doc_id")
    whole = once.select("doc_id", language, "text").unionByName(
        again.groupBy("doc_id", language).agg(F.concat_ws("\n", F.collect_list("text")).alias("text")))
    words = whole.select("doc_id", "language", F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}]+)"), 1).alias("words"))
    spread = words.select("language", F.explode(F.array_distinct("words")).alias("word")).groupBy("language", "word").agg(
        F.count("*").alias("found_in"))
    spread = write_and_reload(spread, run_folder(docs.sparkSession, "word_spread"))
    totals = docs.where(F.col("text").rlike(r"[\p{L}\p{M}]")).groupBy(language).agg(F.count("*").alias("documents"))
    documents = {r.language: r.documents for r in totals.collect()}  # one row per language

    slots = spread.groupBy(F.crc32(F.concat("language", "word").cast("binary")).alias("slot")).agg(
        F.min("found_in").alias("fewest"), F.max("found_in").alias("most"))
    common = slots.where("most > 1").orderBy(F.desc("most"), "slot").limit(common_words).toArrow().sort_by("slot")
    unlisted = min(common["most"].to_pylist()) if len(common) == common_words else 1
    # The last entry is a slot that no word has, so that every search ends inside the list.
    columns = [np.append(common[c].to_numpy(), end) for c, end in (("slot", 1 << 32), ("fewest", 1), ("most", 1))]
    leading = words.mapInArrow(_leading_words(k, documents, *columns, unlisted), "doc_id long, language string, word string, occurrences long")

    rarity = F.ln(F.col("documents") / F.col("found_in"))
    scored = leading.join(spread, ["language", "word"]).join(F.broadcast(totals), "language").select(
        "doc_id", "word", "occurrences", F.round(F.col("occurrences") * rarity, 6).alias("score")).where("score > 0")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("doc_id", "rank", "word", "occurrences", "score")


# Reference SQL (DuckDB).

_WORDS = r"""
WITH words AS (
  SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM documents
)"""

TEXT_WORD_STATISTICS_SQL = _WORDS + """
, per_word AS (
  SELECT lang, word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT doc_id) AS BIGINT) AS documents
  FROM words GROUP BY lang, word
)
SELECT lang, word, occurrences, documents, occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
FROM per_word"""

TEXT_LANGUAGE_SUMMARY_SQL = _WORDS + """
, s AS (
  SELECT lang, CAST(count(*) AS BIGINT) AS words, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words,
         avg(length(word)) AS avg_word_length
  FROM words GROUP BY lang
), d AS (SELECT lang, CAST(count(*) AS BIGINT) AS documents FROM documents GROUP BY lang)
SELECT d.lang, d.documents, coalesce(s.words, 0) AS words, coalesce(s.distinct_words, 0) AS distinct_words,
       s.avg_word_length
FROM d LEFT JOIN s ON d.lang IS NOT DISTINCT FROM s.lang"""


DOCUMENT_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}]+')) AS word FROM documents
), counts AS (
  SELECT doc_id, lang, word, count(*) AS occurrences FROM words GROUP BY ALL
), scored AS (
  SELECT c.*, round(occurrences * ln((SELECT count(DISTINCT doc_id) FROM words w WHERE w.lang IS NOT DISTINCT FROM c.lang)
    / count(*) OVER (PARTITION BY lang, word)), 6) AS score
  FROM counts c
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, occurrences, score
FROM scored WHERE score > 0 QUALIFY rank <= 5"""
