"""The whole pipeline over stored documents and over odd ones."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, corpus_dir).toArrow())
        if name != "packing":
            assert docs.columns == columns
            assert 0.5 * left < docs.count() <= left
            left = docs.count()
        now = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert now <= ids
        ids = now
    assert len(ids) == left


def test_stages_with_odd_documents(spark, corpus_dir, odd_docs):
    """Nulls, repeated rows and clashing names pass every stage."""
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd_docs, corpus_dir)
        assert out.count() > 0 and (name == "packing" or out.columns == odd_docs.columns)
        assert stage(spark, odd_docs.limit(0), corpus_dir).count() == 0


def test_documents_without_an_id_are_judged(spark, corpus_dir):
    """Made-up documents: copies and benchmark text without an id go like any others."""
    item = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").where("size(split(text, ' ')) > 20").first().text
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (7, text + " end"), (None, "other words"), (8, "more words"), (None, ""), (None, ""), (None, None)]
    stages = dict(corpus_pipeline.STAGES)
    left = stages["near copies"](spark, spark.createDataFrame(rows, "doc_id long, text string"), corpus_dir)
    want = [(None, text), (None, "other words"), (8, "more words"), (None, ""), (None, ""), (None, None)]
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(want, key=repr)
    docs = spark.createDataFrame([(None, item), (None, text), (None, text), (1, item), (2, text)], "doc_id long, text string")
    left = stages["benchmark decontamination"](spark, docs, corpus_dir)
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([(None, text), (None, text), (2, text)], key=repr)


def test_documents_of_repeated_passages_alone_go(spark, corpus_dir):
    """Made-up documents: a whole copy goes with the line stage, blank ones stay."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text), (3, ""), (4, None), (5, f"{text}\nmore")], "doc_id long, text string")
    left = dict(corpus_pipeline.STAGES)["line dedup"](spark, docs, corpus_dir)
    assert sorted(map(tuple, left.collect())) == [(1, text), (3, ""), (4, None), (5, "more")]
