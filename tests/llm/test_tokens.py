"""Encodings and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from faceoff.llm import queries
from faceoff.llm.token_files import TextEncoder, from_planes, to_planes, token_file_digests, write_token_files
from faceoff.llm.word_bpe import WordEncoder, encode_documents
from faceoff.sources.tables import run_folder
from tests.conftest import data_root

ODD = ["", " ", "  a  b ", "a\n b\n\n c", "don't stop'll 's", "Straße ΟΔΟΣ İ é e\u0301", "日本語 テキスト", "a\x1cb\x85c\xa0d\u2003e", "x" * 3000,
       "<|endoftext|>a<|startoftext|> b<|endoftext|>", "\t\ttabs\r\nlines", "12345 6 7", "🙂🙂 ok", " \u0301x", "\x00 \x01", "abababab" * 50,
       "word <|endoftext|> word"]


def random_texts(seed=5, n=3000):
    rng = random.Random(seed)
    signs = "aaabcdeehinorstt'  \n.,1Éß-"
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return lambda name: Tokenizer.from_file(queries.vocabulary(name))


def test_word_encodings_equal_the_library(library):
    tokenizer = library("word_bpe_49k.json")
    with open(queries.vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = ODD + random_texts()
    for text, (n, ids, decoded) in zip(texts, encoder.encode_texts(texts)):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert (n, ids, decoded) == (len(want), " ".join(map(str, want)), tokenizer.decode(want, skip_special_tokens=False)), text


def test_encoded_documents(spark, library):
    folder, tokenizer = os.path.join(data_root(), "sf0.01"), library("word_bpe_49k.json")
    got = {r.doc_id: r for r in queries.encoded_documents(spark, folder).collect()}
    for doc in queries.documents(spark, folder).collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        own = got.pop(doc.doc_id)
        assert own.n_tokens == len(ids)
        assert own.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert not got


def test_encoding_empty_tables_and_nulls(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a", "y"), (2, "", None), (2, "", None)], "doc_id long, text string, ids string")
    rows = encode_documents(docs, queries.vocabulary("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 1), (1, 0), (2, 0), (2, 0)]
    assert encode_documents(docs.limit(0), queries.vocabulary("word_bpe_49k.json")).collect() == []


def test_pieces_encode_like_whole_texts(library):
    with open(queries.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    tokenizer, texts = library("byte_bpe_50k.json"), ODD + random_texts(6)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_texts_encoded_together_equal_the_library(library):
    with open(queries.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    # Made-up texts of characters that touch in every way where parts start and end.
    rng, signs = random.Random(8), "aasstÉßİ\u0131×÷ė1²٣''’.,(<|—     \n\n\t\r\x1c\x7f\x85\xa0\u2003\u3000\u0301日🙂"
    texts = ODD + random_texts(9) + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(20000)]
    tokenizer, found = library("byte_bpe_50k.json"), list(encoder.encode_together([t.encode() for t in texts]))
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert list(encoder.encode_together([])) == [] and list(encoder.encode_together([b"", b""])) == [b"", b""]


def test_repeated_words_are_looked_up_once():
    class Memory(dict):
        asked = 0

        def get(self, part):
            self.asked += 1
            return super().get(part)

    with open(queries.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    encoder.known = Memory()
    assert len(set(encoder.encode_together([b"one two, one two, one two."] * 1000))) == 1
    assert encoder.known.asked < 20


def test_planes_round_trip():
    for ids in (np.arange(0, 70000, 7, dtype="<u4"), np.array([2**32 - 1, 0], "<u4"), np.empty(0, "<u4")):
        assert (from_planes(to_planes(ids)) == ids).all()


@pytest.mark.parametrize("block_ids", [5, 1 << 16])
def test_token_files(spark, library, block_ids):
    tokenizer = library("byte_bpe_50k.json")
    rows = [(i * 3 % 101, t) for i, t in enumerate(ODD + random_texts(7, 80))] + [(500, None)]
    path = run_folder(spark, "test_token_files")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), queries.vocabulary("byte_bpe_50k.json"), path, block_ids=block_ids)
    start, want = 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_file_digests(spark, path).collect()) == want


def test_token_files_of_an_empty_table(spark):
    path = run_folder(spark, "test_token_files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), queries.vocabulary("byte_bpe_50k.json"), path)
    assert token_file_digests(spark, path).collect() == []
