"""The whole pipeline on a small folder: given documents, and made-up rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline
from faceoff.sources.tables import run_folder


def test_every_stage_decides_and_odd_rows_are_defined(spark, small_dir):
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()
    good = given.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi").where("n_chars between 400 and 4000").orderBy("doc_id").first()
    row = lambda doc_id, text: {**good.asDict(), "doc_id": doc_id, "text": text}
    text = " ".join(w[::-1] for w in good.text.split())  # made up: known to no other document
    extra = [row(10_001, text), row(10_001, text), row(10_002, text + "\n"), row(None, "Only " + text), row(None, "Only " + text),
             row(10_003, good.text[:300] + " " + item.text), row(10_004, None)]
    folder = run_folder(spark, "test_pipeline")
    given.unionByName(spark.createDataFrame(extra, given.schema)).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == given.columns
        docs = spark.createDataFrame(kept.collect(), given.schema)
        seen[name] = [r.doc_id for r in docs.collect()]
    exact, near, clean = seen.values()
    assert exact.count(10_001) == 1 and 10_002 in exact and exact.count(None) == 1
    assert 10_002 not in near and 10_001 in near and None in near
    assert 10_003 in near and 10_003 not in clean

    result = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in result]
    assert 0 < len(ids) == len(set(ids)) < len(exact) and 10_003 not in ids
    assert all(r.n_tokens == len(r.ids.split()) for r in result)
