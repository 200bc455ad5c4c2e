"""Benchmark items leaked into training texts.

A leak is a passage as long as a benchmark item whose five-word shingles agree
with the item's: the sum of the smaller counts of each shingle, divided by the sum
of the larger ones, reaches ``similarity``.

Windows as long as an item are laid at every place of a text whose shingle occurs in
items of that length, if enough such places follow to reach ``similarity``.  No passage
is lost by this: one that starts before its first shared shingle is no more similar
than the one that starts there.  Windows end with the text at the latest.  Each window gets a 64-bit SimHash of its words.  Fingerprints are matched by four
16-bit blocks: items are listed under every value within three bits of each of their
blocks, so any two fingerprints that differ in at most 15 bits meet under one
block at least.  Pairs within that radius are then compared exactly.

All steps are Spark expressions and joins.  Words are compared in lower case and
without punctuation.  Null and short texts (under five words) never match, nor do
items under five words.  Copies of a document are each reported.  Rows without an
id and columns other than id and text are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.llm.normalise import once
from faceoff.operators.joins import bounded_broadcast
from faceoff.sources.tables import run_folder, write_and_reload

SHINGLE = 5
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS
BITS_PER_BLOCK = 3  # so the radius is 4 * (3 + 1) - 1 = 15
RADIUS = BLOCKS * (BITS_PER_BLOCK + 1) - 1
LANES = 0x0001000100010001  # one counter of 16 bits for every 16th bit


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, size: int = SHINGLE) -> Column:
    """The hash of every run of ``size`` words, in order; none for fewer words."""
    return F.when(F.size(words) >= size, F.transform(
        F.slice(words, 1, F.size(words) - (size - 1)),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))).otherwise(F.array().cast("array<bigint>"))


def simhash(words: Column) -> Column:
    """Each bit of the fingerprint is the majority of that bit in the hashes of the words."""
    zeros = F.array(*[F.lit(0).cast("long")] * 16)
    counts = F.aggregate(
        F.transform(words, lambda w: F.xxhash64(w)), zeros,
        lambda acc, h: F.transform(acc, lambda c, i: c + F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(LANES))))
    half = F.size(words) / 2
    return F.aggregate(
        counts, F.struct(F.lit(0).cast("long").alias("bits"), F.lit(0).alias("i")),
        lambda acc, c: F.struct(
            acc["bits"].bitwiseOR(sum_bits(c, half, acc["i"])).alias("bits"), (acc["i"] + 1).alias("i")),
        lambda acc: acc["bits"])


def sum_bits(counter: Column, half: Column, i: Column) -> Column:
    """The four bits whose counts are the 16-bit lanes of ``counter``, set where the count exceeds ``half``."""
    out = F.lit(0).cast("long")
    for lane in range(4):
        count = F.shiftrightunsigned(counter, 16 * lane).bitwiseAND(F.lit(0xFFFF))
        out = out.bitwiseOR(F.when(count > half, F.call_function("shiftleft", F.lit(1).cast("long"), i + 16 * lane))
                            .otherwise(F.lit(0).cast("long")))
    return out


def _block_values(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, BLOCK_BITS * b).bitwiseAND(F.lit(2**BLOCK_BITS - 1)).cast("int") for b in range(BLOCKS)]


def _near_values() -> list[int]:
    """All changes of at most BITS_PER_BLOCK bits of a block."""
    return [sum(1 << b for b in bits) for n in range(BITS_PER_BLOCK + 1) for bits in combinations(range(BLOCK_BITS), n)]


def similarity_of(a: Column, b: Column) -> Column:
    """Shingles weighted by how often they occur: smaller counts over larger counts."""
    count = lambda all_of, s: F.size(F.filter(all_of, lambda x: x == s))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s)))
    return common / (F.size(a) + F.size(b) - common)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and ``n_words``."""
    folder = run_folder(docs.sparkSession, "leaks")
    items = (items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("item_words"))
             .where(F.size("item_words") >= SHINGLE)
             .select("item_id", F.size("item_words").alias("n_words"), shingles(F.col("item_words")).alias("item_shingles"),
                     simhash(F.col("item_words")).alias("item_print")))
    items = write_and_reload(items, f"{folder}/items")
    known = items.select(F.explode("item_shingles").alias("shingle"), "n_words").distinct()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).where("doc_id is not null")
    placed = texts.select("doc_id", "text_key", words(F.col("text")).alias("words"))
    placed = placed.select("doc_id", "text_key", F.posexplode(shingles(F.col("words"))).alias("place", "shingle"))
    hits = (placed.join(bounded_broadcast(known), "shingle").groupBy("doc_id", "text_key", "n_words")
            .agg(F.collect_set("place").alias("places"))
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("n_words", "places")).alias("shared")))
    hits = write_and_reload(hits, f"{folder}/hits")
    with_hits = texts.join(bounded_broadcast(hits.select("doc_id", "text_key")), ["doc_id", "text_key"], "left_semi")
    with_hits = write_and_reload(with_hits, f"{folder}/texts")  # so other texts never move
    touched = write_and_reload(
        with_hits.join(hits, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", words(F.col("text")).alias("words"), "shared"), f"{folder}/touched")

    def spans(shared: Column) -> Column:
        """Windows of one length that start at a shared place and hold enough of them."""
        n = shared["n_words"]
        least = F.ceil((n - (SHINGLE - 1)) * similarity - 1e-9).cast("int")
        return once(F.array_sort(shared["places"]), lambda places: F.transform(
            F.filter(places, lambda p, i: F.get(places, i + least - 1) <= p + n - SHINGLE),
            lambda start: F.struct(start.alias("start"), n.alias("n"))))

    windows = (touched.select("doc_id", "text_key", "words", F.explode(F.flatten(F.transform("shared", spans))).alias("span"))
               .select("doc_id", "text_key", "span.start", F.col("span.n").alias("n_words"),
                       once(F.slice("words", F.col("span.start") + 1, F.col("span.n")), lambda w: simhash(w)).alias("print")))
    block = lambda b, v: F.struct(F.lit(b).alias("block"), v.alias("value"))
    windows = windows.select("*", F.explode(F.array(*[block(b, v) for b, v in enumerate(_block_values(F.col("print")))])).alias("key"))
    masks = F.array(*map(F.lit, _near_values()))
    around = lambda b, v: F.transform(masks, lambda m: block(b, v.bitwiseXOR(m)))
    listed = items.select("item_id", "n_words", "item_print", F.explode(F.flatten(F.array(*[
        around(b, v) for b, v in enumerate(_block_values(F.col("item_print")))]))).alias("key"))
    near = (windows.join(bounded_broadcast(listed), ["n_words", "key"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .groupBy("doc_id", "text_key", "item_id", "n_words").agg(F.collect_set("start").alias("starts")))

    def compared(start: Column) -> Column:
        passage = F.slice("words", start + 1, F.col("n_words"))
        return F.struct(once(once(passage, lambda w: shingles(w)), lambda found: similarity_of(found, F.col("item_shingles"))).alias("similarity"),
                        (-start).alias("before"), F.size(passage).alias("n_words"))

    verified = (near.join(items.select("item_id", "item_shingles"), "item_id").join(touched.drop("shared"), ["doc_id", "text_key"])
                .select("doc_id", "item_id", F.array_max(F.transform("starts", compared)).alias("found")))
    return (verified.groupBy("doc_id", "item_id").agg(F.max("found").alias("best")).where(F.col("best.similarity") >= similarity)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.n_words"))
