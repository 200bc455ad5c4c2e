"""Removal of long word passages that an earlier document already holds.

Every passage of ``min_words`` words that also occurs in a document with a
smaller id is removed; the document with the smallest id keeps it.  Comparing
every word position of the collection would shuffle one row per word.  Instead,
short anchor windows are hashed only at positions whose remainder modulo a
period lies in a difference cover: for any two positions some common offset
below the period brings both onto the cover, so any two equal passages share an
anchor.  Only the surroundings of anchors that occur in several documents are
then extended to full windows and compared.

Every step is a grouping or a join by hash: a passage found in a third of all
documents is reduced by partial aggregates, and its pairs are never listed.

Defined cases: null and empty texts have no words and lose none.  Rows without
an id lose nothing and are nobody's source.  Repetitions inside one document
stay.  Rows that repeat an id are judged each by its own text.  Other columns of
the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.normalise import single_spaced
from faceoff.llm.words import mixed, sequence_hashes, word_hashes, words_of
from faceoff.sources.tables import run_folder, write_and_reload

# Perfect difference covers: every remainder modulo the period is a difference of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


def cover_for(min_words: int) -> tuple[int, list[int]]:
    """The longest period that leaves anchors at least a third of ``min_words`` long, and its cover."""
    period = max(p for p in COVERS if p == 1 or 3 * (min_words - p + 1) >= min_words)
    return period, COVERS[period]


def _anchors(min_words: int):
    period, cover = cover_for(min_words)
    on_cover = np.isin(np.arange(period), cover)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, anchors, places = [], [], [], []
            for doc, key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = sequence_hashes(word_hashes(words_of(text)), min_words - period + 1)
                at = np.flatnonzero(on_cover[np.arange(len(found)) % period]) if len(found) >= period else np.empty(0, int)
                ids.append(np.full(len(at), doc))
                keys.append(np.full(len(at), key))
                anchors.append(mixed(found[at]).view(np.int64))
                places.append(at.astype(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (ids, keys, anchors, places)],
                    names=["doc", "text_key", "anchor", "place"])

    return find


def _windows(min_words: int):
    reach = cover_for(min_words)[0] - 1  # how far before an anchor a window may start

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, places in zip(*(batch.column(i).to_pylist() for i in range(4))):
                found = sequence_hashes(word_hashes(words_of(text)), min_words)
                edges = np.zeros(len(found) + reach + min_words + 1, np.int32)
                places = np.asarray(places)
                np.add.at(edges, np.maximum(places - reach, 0), 1)
                np.add.at(edges, places + 1, -1)
                at = np.flatnonzero(np.cumsum(edges)[: len(found)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc, np.int64)), pa.array(np.full(len(at), key, np.int64)),
                     pa.array(mixed(found[at]).view(np.int64)), pa.array(at.astype(np.int32))],
                    names=["doc", "text_key", "window", "place"])

    return extend


def _cut(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text, places in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words = words_of(text)
                edges = np.zeros(len(words) + 1, np.int32)
                np.add.at(edges, np.asarray(places), 1)
                np.add.at(edges, np.asarray(places) + min_words, -1)
                keep = np.cumsum(edges)[:-1] == 0
                kept = b" ".join(w for w, k in zip(words, keep) if k)
                rows.append((doc, key, int(len(words) - keep.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["doc", "text_key", "n_removed", "kept_text"])

    return cut


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """The documents that lose words: doc, text_key (xxhash64 of the text), n_removed and kept_text.

    ``kept_text`` holds the remaining words, joined by one space.
    """
    folder = run_folder(docs.sparkSession, "repeated_passages")
    known = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text")).where("doc is not null")
    anchors = known.mapInArrow(_anchors(min_words), "doc long, text_key long, anchor long, place int")
    shared = (anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("anchor"))
    places = anchors.join(shared, "anchor").groupBy("doc", "text_key").agg(F.collect_set("place").alias("places"))
    touched = write_and_reload(known.join(places, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]),
                               f"{folder}/touched")
    windows = write_and_reload(
        touched.select("doc", "text_key", "text", "places")
        .mapInArrow(_windows(min_words), "doc long, text_key long, window long, place int"), f"{folder}/windows")
    sources = (windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
               .where("first < last").select("window", "first"))
    cuts = (windows.join(sources, "window").where("doc > first")
            .groupBy("doc", "text_key").agg(F.collect_set("place").alias("places")))
    return (touched.select("doc", "text_key", "text").join(cuts, ["doc", "text_key"])
            .select("doc", "text_key", "text", "places")
            .mapInArrow(_cut(min_words), "doc long, text_key long, n_removed long, kept_text string"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text and kept_sha256 (of the kept text in UTF-8)."""
    text = single_spaced(F.coalesce(F.col(text_col), F.lit("")))
    whole = docs.select(F.col(id_col).alias("doc_id"), F.col(id_col).cast("long").alias("doc"),
                        F.xxhash64(text_col).alias("text_key"), text.alias("words"))
    whole = whole.select(
        "doc_id", "doc", "text_key", "words",
        F.when(F.col("words") == "", 0).otherwise(
            F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.sha2("words", 256).alias("whole_sha256"))
    changed = repeated_passages(docs, id_col, text_col, min_words).withColumn("cut_sha256", F.sha2("kept_text", 256))
    return whole.join(changed, ["doc", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_text", "words").alias("kept_text"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))
