"""The dataset manifest against a hash tree built level by level in plain Python."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from faceoff.llm import merkle, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root and every leaf's neighbours, each with the side it stands on."""
    beside, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 2):
            pair = nodes[at:at + 2]
            for side in range(len(pair)):
                for leaf in members[at + side]:
                    beside[leaf].append((side == 1, pair[1 - side]) if len(pair) == 2 else None)
            above.append(h(*pair))
            joined.append([leaf for group in members[at:at + 2] for leaf in group])
        nodes, members = above, joined
    return nodes[0], beside


def expected(rows):
    """Per (doc_id, source, lang, n_chars, text) row what the manifest query returns."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), r[0])):
        groups.setdefault(row[2], []).append(row)
    built = {lang: tree([h(*map(field, r)) for r in members]) for lang, members in groups.items()}
    root, tops = tree([subroot for subroot, _ in built.values()])
    out = []
    for (lang, members), top in zip(groups.items(), tops):
        for row, beside in zip(members, built[lang][1]):
            beside = [b for b in beside + top]
            seen = list(row)
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                seen[3] += 1
            node = h(*map(field, seen))
            for b in beside:
                node = h(node) if b is None else h(b[1], node) if b[0] else h(node, b[1])
            out.append((row[0], h(*map(field, row)), built[lang][0], root, h(*[b[1] for b in beside if b]), node, node == root))
    return sorted(out)


def made_up_documents():
    sizes = {None: 1, "": 2, "de": 3, "en": 37, "ü": 8, "zz": 16}
    ids = iter(random.Random(3).sample(range(1000), sum(sizes.values())))
    return [(i := next(ids), None if i % 5 == 0 else "wéb", lang, None if i % 11 == 0 else i * 3, None if i % 13 == 0 else "täxt " * (i % 9))
            for lang, n in sizes.items() for _ in range(n)]


def test_documents_in_groups_of_all_sizes(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert {r.verified for r in got} == {True, False}


@pytest.mark.parametrize("height", [1, 2])
def test_the_block_size_changes_nothing(spark, height):
    rows = made_up_documents()
    leaves = spark.createDataFrame([(r[0], r[2], h(*map(field, r))) for r in rows], "doc_id long, lang string, leaf string")
    got = merkle.build_manifest(leaves, "lang", "doc_id", block_height=height)
    got = got.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest(got.witness), merkle.folded(got.leaf, got.witness) == got.root)
    assert sorted(map(tuple, got.collect())) == [(*r[:5], True) for r in expected(rows)]


def test_given_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        columns = ("doc_id", "source", "lang", "n_chars", "text")
        rows = list(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select(*columns).collect()))
        if len({r[0] for r in rows}) == len(rows):
            assert sorted(map(tuple, queries.dataset_manifest(spark, folder).collect())) == expected(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, grp string, leaf string, root int"
    rows = [(1, "a", h("x"), 5), (1, "a", h("x"), 5), (None, "a", h("y"), None), (1, "a", h("w"), 7)]
    got = merkle.build_manifest(spark.createDataFrame(rows, schema).drop("root"), "grp", "doc_id").collect()
    nodes = [h("y"), *sorted([h("x"), h("x"), h("w")])]
    assert len(got) == 4 and {r.root for r in got} == {h(h(*nodes[:2]), h(*nodes[2:]))}
    assert merkle.build_manifest(spark.createDataFrame([], schema).drop("root"), "grp", "doc_id").count() == 0
