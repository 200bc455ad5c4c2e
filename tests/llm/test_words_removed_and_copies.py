"""Passage removal, exact copies and near copies against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import pytest

from faceoff.llm import queries
from faceoff.llm.components import components
from faceoff.llm.digest_index import DigestIndex
from faceoff.llm.ngram_join import bands_for, similar_documents
from faceoff.llm.substring_dedup import COVERS, remove_repeated_passages
from faceoff.sources.tables import run_folder
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, digest string, bucket int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def texts_of(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def expected_removal(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("period", COVERS)
def test_covers_hold_every_difference(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("size", [2, 7, 50])
def test_passages_of_made_up_texts(spark, size):
    rng = random.Random(size)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    passages = [[word() for _ in range(rng.randint(size - 1, size + 9))] for _ in range(6)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randint(1, 40))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    rows += [(100, None), (101, ""), (102, "\x1c\x85\xa0 " + " ".join(passages[0]))]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(frame(spark, rows), min_words=size).collect()}
    assert got == expected_removal(rows, size)


def test_passages_of_the_collection(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, folder).collect()}
    assert got == expected_removal(texts_of(spark, folder), 50)
    assert sum(r[1] for r in got.values())


def test_passages_with_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = remove_repeated_passages(frame(spark, [(None, text), (1, text), (1, text), (2, text + " end")])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_exact_copies(spark):
    folder = os.path.join(data_root(), "sf0.01")
    groups = defaultdict(list)
    for i, t in texts_of(spark, folder):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_copies(spark, folder).collect()} == want


FIRST_LOAD = """
import sys
from pyspark.sql import SparkSession
from faceoff.llm.digest_index import DigestIndex
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "3").getOrCreate()
rows = [(5, "a  b"), (7, "a b"), (8, None)]
DigestIndex(spark, sys.argv[1]).add(spark.createDataFrame(rows, "doc_id long, text string"))
"""


def test_digest_index_survives_a_restart(spark, tmp_path):
    path = run_folder(spark, "test_digests")
    subprocess.run([sys.executable, "-c", FIRST_LOAD, path], cwd=tmp_path, check=True,
                   env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    index = DigestIndex(spark, path)
    assert index.buckets == 3 and index.read().count() == 2
    second = frame(spark, [(1, "a\nb"), (2, "c"), (3, "c"), (4, ""), (None, "d")])
    index.add(second)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.judge(second).collect()}
    assert got == {(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False), (4, 8, 1, False), (None, None, 1, False)}
    index.forget_table()
    again = DigestIndex(spark, path)
    again.add(second)
    assert again.read().count() == 4
    assert again.judge(second.limit(0)).count() == 0


def expected_classes(rows, n=5, similarity=0.8):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().split()
        sets[i] = frozenset(tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()
    by_gram, links = defaultdict(set), defaultdict(set)
    for i, s in sets.items():
        for g in s:
            by_gram[g].add(i)
    for i, s in sets.items():
        for j, common in Counter(j for g in s for j in by_gram[g] if j != i).items():
            if common / (len(s) + len(sets[j]) - common) >= similarity:
                links[i].add(j)
    root = {}
    for i in sorted(sets):
        if i not in root:
            todo = [i]
            while todo:
                if (j := todo.pop()) not in root:
                    root[j] = i
                    todo += links[j]
    return {i: (root[i], len(links[i])) for i in sets}


def test_similar_documents_of_the_collection(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.doc_id: (r.class_id, r.n_links) for r in queries.similar_documents(spark, folder).collect()}
    want = expected_classes(texts_of(spark, folder))
    assert len(got) == len(want)
    assert sum(got[i] != want[i] for i in want) <= 0.002 * sum(n > 0 for _, n in want.values())


def test_large_group_of_near_copies(spark):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 999)}" for _ in range(120)]
    rows = []
    for i in range(700):
        words = list(base)
        words[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000, " ".join(base)), (1001, " ".join(base)), (1002, "short text"), (1003, "short text"), (1004, None)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(frame(spark, rows)).collect()}
    want = expected_classes(rows)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}
    assert sum(n for _, n in got.values()) >= 0.998 * sum(n for _, n in want.values())
    assert all(got[i][1] <= want[i][1] for i in want)


def test_band_choice():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (1.0, 0.999)):
        bands, rows = bands_for(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    got = {r.node: r.root for r in components(links, run_folder(spark, "test_components")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
