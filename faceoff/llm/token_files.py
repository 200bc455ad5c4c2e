"""Token ids of a text collection in files of compressed byte planes.

Documents are ordered by id, encoded, closed with an end id and cut into blocks
of a fixed number of ids.  Within a block the four bytes of every id are
transposed into four planes: the high bytes are nearly constant and compress to
almost nothing.  Each plane is compressed with zstandard by itself.

The files are Parquet tables, so any store that Spark reaches can hold them and
a repeated task never leaves half a file.  A row is one block: its shard and
number, the planes, and an index of the document pieces it holds, so a reader
can pick documents without decoding other blocks.  Shards follow each other in
order of document id.

Null counts as the empty text, which holds only the end id.  Rows without an id
come first; rows that repeat an id stand side by side.  Other columns of the
input are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faceoff.llm.byte_letters import BYTE_LETTERS, LETTERS


BLOCK_IDS = 1 << 16
REMEMBERED = 400_000
ENCODED_BYTES = 1 << 22
WORD_START = re.compile(r"(?= (?!\s|\Z))")
COMMON = re.compile(rf"[\n -~{LETTERS}]*")
# How byte-level vocabularies cut texts, for common characters.
PARTS = re.compile(rf" ?[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")
WORD = re.compile(rf" ?[{LETTERS}]+")
# Kinds of bytes: letters, digits, signs, white space; 0 stands for apostrophes and what one byte does not tell.
LETTER, DIGIT, SIGN, WHITE = 1, 2, 3, 4
KINDS = np.array([WHITE if b in b"\n " else 0 if b <= 32 or b >= 127 or b == 39 else LETTER if chr(b).isalpha() else
                  DIGIT if chr(b).isdigit() else SIGN for b in range(256)], np.uint8)
BLOCKS = ("shard int, block int, n_ids int, planes array<binary>, "
          "pieces array<struct<doc_id:bigint,doc_start:bigint,piece:int,length:int,whole:boolean>>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of little-endian 32-bit ids, lowest bytes first, each compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    reader = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(reader.decompress(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


def part_starts(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, and for its end, whether a new part surely starts there."""
    kinds = np.zeros(len(data) + 3, np.uint8)
    kinds[1:-2] = KINDS[data]  # the kind of byte i stands at i + 1
    pairs = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))  # U+00C0 to U+017F, letters but for U+00D7 and U+00F7
    pairs = pairs[(data[pairs + 1] != 0x97) & (data[pairs + 1] != 0xB7)]
    kinds[pairs + 1] = kinds[pairs + 2] = LETTER
    visible = (kinds > 0) & (kinds < WHITE)
    before, after = visible[:-2], visible[2:]

    starts = before & (kinds[1:-1] > 0) & (kinds[1:-1] != kinds[:-2])  # a letter, digit or sign ends its part before another kind
    spaces = np.flatnonzero(data == ord(" "))
    starts[spaces] |= after[spaces]  # a space belongs to the visible character after it
    lines = np.flatnonzero(data == ord("\n"))
    starts[lines[before[lines] & after[lines]] + 1] = True  # a single line break is a part
    return starts


class TextEncoder:
    """Encodes texts with the tokenizers library and remembers the encodings of their parts.

    The byte-level splitter cuts a text into words, numbers, punctuation and white space and
    encodes each part by itself.  For texts of common characters the same cuts are made here,
    and only parts not met before are given to the library's model.  A space followed by
    another character than white space always starts a new part, so other texts are cut there,
    and only words with uncommon characters are encoded by the whole library.

    Many texts are encoded together: numpy finds where parts start, Arrow numbers the distinct
    parts, and Python handles each of these once instead of at every place.
    """

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle threads would only spin on it
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(settings)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special_bytes = [s.encode() for s in self.special]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _is_common(self, text: str) -> bool:
        return COMMON.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _uncommon_parts(self, text: str) -> Iterator[str]:
        for word in WORD_START.split(text):
            if self._is_common(word):
                yield from PARTS.findall(word)
            else:
                if word not in self.known:
                    self.known[word] = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
                yield word

    def _make_room(self) -> None:
        """When the memory is full, forget what was not used since it was last full."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known

    def _learn(self, part: str) -> bytes:
        """Remember a part of common characters."""
        self._make_room()
        ids = self.older.pop(part, None)
        if ids is None:
            letters = charmap_decode(part.encode(), "strict", BYTE_LETTERS)[0]
            ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        self._make_room()
        parts = PARTS.findall(text) if self._is_common(text) else list(self._uncommon_parts(text))
        found = list(map(self.known.get, parts))
        if None in found:
            found = [self.known.get(part) or self._learn(part) if ids is None else ids for part, ids in zip(parts, found)]
        return b"".join(found)

    def encode_together(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each of ``texts`` (UTF-8), every distinct part being looked up once for all of them."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        starts, whole = part_starts(data), set()
        for i, text in enumerate(texts):
            if any(s in text for s in self.special_bytes):
                starts[bounds[i]:bounds[i + 1]] = False
                whole.add(text.decode())
        starts[bounds - 1] = False  # what follows a last character belongs to another text
        starts[bounds] = True
        starts = np.flatnonzero(starts).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()

        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        found = [ids if ids is not None else self._learn(part) if WORD.fullmatch(part) and part not in whole else self.encode(part)
                 for part, ids in zip(distinct, found)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = parts.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shifts = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shifts, lengths) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, bounds)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield ids[start:end].tobytes()


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``ENCODED_BYTES`` together; null is the empty text."""
    group, size = [], 0
    for text in texts.cast(pa.binary()):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= ENCODED_BYTES:
            yield group
            group, size = [], 0
    yield group


@lru_cache(maxsize=2)
def encoder_for(settings: str) -> TextEncoder:
    """The encoder of this Python worker, which serves all its tasks and so keeps what it has learnt."""
    return TextEncoder(settings)


def _blocks(settings: str, end_id: int, block_ids: int):
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encoder = TaskContext.get().partitionId(), encoder_for(settings)
        waiting, held, pieces, block, total = [], 0, [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(waiting), "<u4")
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": block, "n_ids": len(ids), "planes": to_planes(ids), "pieces": pieces}], schema)

        piece_type = pa.struct([("doc_id", pa.int64()), ("doc_start", pa.int64()), ("piece", pa.int32()),
                                ("length", pa.int32()), ("whole", pa.bool_())])
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()),
                            ("planes", pa.list_(pa.binary())), ("pieces", pa.list_(piece_type))])
        for batch in batches:
            docs, texts = batch.columns
            for doc, ids in zip(docs, chain.from_iterable(map(encoder.encode_together, _groups(texts)))):
                ids += end
                start, piece, done = total, 0, 0
                total += len(ids) // 4
                while done < len(ids):
                    taken = min(len(ids) - done, 4 * (block_ids - held))
                    waiting.append(ids[done:done + taken])
                    pieces.append({"doc_id": doc.as_py(), "doc_start": start, "piece": piece, "length": taken // 4,
                                   "whole": taken == len(ids)})
                    done, piece, held = done + taken, piece + 1, held + taken // 4
                    if held == block_ids:
                        yield row()
                        waiting, held, pieces, block = [], 0, [], block + 1
        if held:
            yield row()

    return pack


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the vocabulary file ``vocabulary`` and write the blocks at ``path``."""
    with open(vocabulary, encoding="utf-8") as file:
        settings = file.read()
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(settings, end_id, block_ids), BLOCKS)
     .write.option("compression", "uncompressed").parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, at, out = from_planes(row["planes"]).tobytes(), 0, []
            for piece in row["pieces"]:
                out.append({"shard": row["shard"], **piece, "ids": ids[at:at + 4 * piece["length"]]})
                at += 4 * piece["length"]
            for piece in out:
                piece["crc32"] = zlib.crc32(piece["ids"]) if piece["whole"] else None
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("shard", pa.int32()), ("doc_id", pa.int64()), ("doc_start", pa.int64()), ("piece", pa.int32()),
                 ("length", pa.int32()), ("ids", pa.binary()), ("crc32", pa.int64())]))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The pieces of all documents as the blocks hold them; ``crc32`` is null where a document spans several blocks."""
    return spark.read.parquet(path).mapInArrow(
        _read, "shard int, doc_id long, doc_start long, piece int, length int, ids binary, crc32 long")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its place in the whole sequence of ids, its length and a checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the
    end id and ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    part = F.struct("piece", F.when(F.col("crc32").isNull(), F.col("ids")).alias("ids"))
    joined = F.aggregate(F.array_sort("parts"), F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return (read_pieces(spark, path).groupBy("shard", "doc_start")
            .agg(F.first("doc_id").alias("doc_id"), F.sum("length").alias("n_tokens"), F.max("crc32").alias("crc32"),
                 F.collect_list(part).alias("parts"))
            .join(shards, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("doc_start")).alias("start"), "n_tokens",
                    F.coalesce("crc32", F.crc32(joined)).alias("ids_crc32")))
