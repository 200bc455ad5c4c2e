"""Documents that share most of their word n-grams (Jaccard similarity), by MinHash bands.

Texts with the same set of n-grams form one text class and are compared once.
Each class gets a MinHash signature in bands; band and row counts follow from the
similarity and the recall asked for.  Classes that agree in a whole band meet in a
bucket, and the pairs of a bucket are verified on their full n-gram sets.

Buckets of any size are verified in blocks of bounded size, each pair of blocks as
a task of its own, and only counts and the smallest connected class of every
member leave a block.  So neither pairs nor an unbounded group are ever held or
shipped.  Buckets with the same members are verified once, and a pair that meets
in several buckets is counted in the first.

Texts shorter than n words have their whole word sequence as their only n-gram.
Null and empty texts have none: they form one class, similar to nothing else.
Rows that repeat an id are classed by their own text; rows without an id too.
Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.components import components
from faceoff.llm.words import mixed, sequence_hashes, word_hashes, words_of
from faceoff.sources.tables import run_folder, write_and_reload

BLOCK_MEMBERS = 256
MOST_HASHES = 100


def bands_for(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band that find a pair of ``similarity`` with a chance of at least ``recall``.

    Of the choices within MOST_HASHES hashes, the one with the most rows, as it brings the fewest unrelated pairs.
    """
    for rows in range(MOST_HASHES, 0, -1):
        chance = similarity**rows
        bands = 1 if chance == 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance > 1e-12 else MOST_HASHES + 1
        if bands * rows <= MOST_HASHES or rows == 1:
            return bands, rows
    raise AssertionError


def ngrams(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of the n-grams of ``text``."""
    words = word_hashes(words_of(text))
    return np.unique(mixed(sequence_hashes(words, min(n, len(words))))) if len(words) else np.empty(0, np.uint64)


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        values = grams[at:at + 1024, None] * factors
        lowest = np.minimum(lowest, (values ^ (values >> np.uint64(32))).min(axis=0))
    return sequence_hashes(mixed(lowest), rows)[::rows]


def _sign(n: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, signatures = [], []
            for text in batch.column(2).to_pylist():
                grams = ngrams(text, n)
                classes.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                signatures.append(mixed(signature(grams, bands, rows)).view(np.int64) if len(grams) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(classes, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "text_class", "bands"])

    return sign


MEMBER = "bucket long, band int, low int, high int, block int, text_class binary, copies long, bands array<long>, grams binary"


def _members(n: int):
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for row in batch.to_pylist():
                grams = ngrams(row["text"], n).tobytes()
                places = row["places"]
                schema = schema or pa.schema([
                    ("bucket", pa.int64()), ("band", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("block", pa.int32()),
                    ("text_class", pa.binary()), ("copies", pa.int64()), ("bands", pa.list_(pa.int64())), ("grams", pa.binary())])
                for at in range(0, len(places), 64):
                    yield pa.RecordBatch.from_pylist(
                        [{**p, "text_class": row["text_class"], "copies": row["copies"], "bands": row["bands"], "grams": grams}
                         for p in places[at:at + 64]], schema)

    return load


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """The similarity of every two of ``sets``."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        shared = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = count > 1
        column = np.cumsum(several) - 1
        keep = several[gram]
        gram, owner = column[gram[keep]], owner[keep]
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(several.sum()), 4096):
            part = slice(*np.searchsorted(gram, [first, first + 4096]))
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[part], gram[part] - first] = 1
            shared += held @ held.T
    return shared / np.maximum(sizes[:, None] + sizes[None, :] - shared, 1)


def _verify(similarity: float):
    def links(rows: list[dict]) -> pa.RecordBatch | None:
        alike = jaccard([np.frombuffer(r["grams"], np.uint64) for r in rows]) >= similarity - 1e-6
        np.fill_diagonal(alike, False)
        block = np.array([r["block"] for r in rows])
        if rows[0]["low"] != rows[0]["high"]:
            alike &= block[:, None] != block[None, :]
        fresh, bands = alike.copy(), np.array([r["bands"] for r in rows])
        for band in range(rows[0]["band"]):
            fresh &= bands[:, None, band] != bands[None, :, band]
        root = np.arange(len(rows))
        while True:
            lower = np.minimum(root, np.where(alike, root[None, :], len(rows)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        some = np.flatnonzero(alike.any(axis=1))
        if not len(some):
            return None
        copies = np.array([r["copies"] for r in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i]["text_class"] for i in some], pa.binary()), pa.array([rows[root[i]]["text_class"] for i in some], pa.binary()),
             pa.array((fresh @ copies)[some], pa.int64())], names=["text_class", "linked", "n_links"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, key = [], None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if key != (own := (row["bucket"], row["low"], row["high"])):
                        if len(group) > 1 and (out := links(group)):
                            yield out
                        group, key = [], own
                    group.append(row)
        if len(group) > 1 and (out := links(group)):
            yield out

    return verify


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id among all documents connected by links, ``n_links`` the number of other
    documents whose n-gram sets have a Jaccard similarity of at least ``similarity`` with this one's, copies included.
    """
    folder = run_folder(docs.sparkSession, "similar_documents")
    bands, rows = bands_for(similarity, recall)
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    signed = write_and_reload(keyed.mapInArrow(
        _sign(n, bands, rows), "doc_id long, text_key long, text_class binary, bands array<long>"), f"{folder}/signed")
    classes = signed.groupBy("text_class").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("doc"), "text_key")).alias("sample"), F.first("bands").alias("bands"))

    listed = classes.select("text_class", F.posexplode("bands").alias("band", "value")).select(
        "text_class", "band", F.xxhash64("band", "value").alias("bucket"))
    buckets = (listed.groupBy("bucket").agg(F.min("band").alias("band"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("text_class")).alias("who"))
               .where("members > 1").groupBy("members", "who").agg(F.min(F.struct("band", "bucket")).alias("kept"))
               .select("kept.bucket", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("text_class", F.lit(1)), F.col("blocks")).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        "bucket", "band", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block"))
    placed = (listed.join(buckets, "bucket").withColumn("block", own).withColumn("places", places)
              .groupBy("text_class").agg(F.flatten(F.collect_list("places")).alias("places")))
    wanted = (classes.join(placed, "text_class")
              .select(F.col("sample.doc").alias("doc"), F.col("sample.text_key").alias("text_key"), "text_class", "copies", "bands", "places"))
    texts = keyed.select(F.coalesce("doc_id", F.lit(-1)).alias("doc"), "text_key", "text")
    members = (texts.join(wanted, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
               .select("text", "text_class", "copies", "bands", "places").mapInArrow(_members(n), MEMBER))
    found = write_and_reload(
        members.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_verify(similarity), "text_class binary, linked binary, n_links long"), f"{folder}/found")

    roots = components(found.select(F.col("text_class").alias("a"), F.col("linked").alias("b")), f"{folder}/components")
    counts = found.groupBy("text_class").agg(F.sum("n_links").alias("n_links"))
    known = (classes.select("text_class", "first_id", "copies").join(counts, "text_class", "left")
             .join(roots.withColumnRenamed("node", "text_class"), "text_class", "left")
             .withColumn("root", F.coalesce("root", "text_class")))
    known = write_and_reload(known, f"{folder}/known")
    names = write_and_reload(known.groupBy("root").agg(F.min("first_id").alias("class_id")), f"{folder}/names")  # so large classes can be split in the joins
    return (signed.select("doc_id", "text_class").join(known.join(names, "root").select("text_class", "class_id", "copies", "n_links"), "text_class")
            .select("doc_id", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
