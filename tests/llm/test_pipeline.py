"""The corpus pipeline over a small table."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from rinkflow.llm.worker_memory import BATCH_BYTES, BATCH_SETTING, send_small_batches


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        assert after.columns == docs.columns
        if name in ("language", "near duplicates", "repeated passages"):
            assert after.count() >= 0.85 * docs.count()
            assert after.select("doc_id").distinct().count() == after.count()
        docs = after
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert ids.count() == docs.count()


def test_null_and_repeated_ids_pass_every_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 200").orderBy("doc_id").limit(120)
    rows = [tuple(row) for row in docs.collect()]
    # three rows occur three times, and ten have no doc_id
    rows = [(None, *row[1:]) if i % 12 == 5 else row for i, row in enumerate(rows)] + 2 * rows[:3]
    table = corpus_pipeline.stored(spark.createDataFrame(rows, docs.schema).repartition(3), "test-rows")
    stages = dict(corpus_pipeline.STAGES)

    def after(name, held):
        return corpus_pipeline.stored(stages[name](spark, held, sf001), "test-stage")

    texts = Counter((row[0], row[1]) for row in rows)
    found = after("language", table)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == texts
    single = after("near duplicates", found)
    left = Counter((r.doc_id, r.text) for r in single.collect())
    assert max(left.values()) == 1 and left.keys() <= texts.keys()
    assert sum(doc is None for doc, _ in left) >= 5 and len(left) >= 0.8 * len(texts)
    passages = after("repeated passages", found)
    assert {n for doc, n in Counter(r.doc_id for r in passages.collect()).items() if doc == rows[0][0]} == {3}
    assert passages.where("doc_id is null").count() == 10
    taken = {}
    for row in corpus_pipeline.source_mix.mix_sources(single).where("taken > 0").collect():
        taken.setdefault(row.doc_id, []).append(-(-row.taken // row.size))
    mixed = Counter(r.doc_id for r in after("source mix", single).collect())
    assert mixed == {doc: sum(copies) for doc, copies in taken.items()} and mixed[None] > 0
    again = Counter((r.doc_id, r.text) for r in after("source mix", found).collect())
    assert all(n <= 2 * texts[key] for key, n in again.items())
    assert stages["token ids"](spark, found, sf001).count() == len(rows)


def test_stages_take_clashing_columns_and_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    clash = docs.selectExpr("*", *(f"'clash' as {name}" for name in (
        "host", "declared", "language", "kept", "_name", "_end", "_copies", "_row", "_part", "row", "part", "n_words", "ids")))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, clash, sf001)
        assert after.count() > 0 and (name == "token ids" or after.columns == docs.columns)
        assert stage(spark, clash.limit(0), sf001).count() == 0


def test_batches_are_limited_unless_the_session_sets_less(spark):
    before = spark.conf.get(BATCH_SETTING)
    try:
        for given, expected in (("64m", str(BATCH_BYTES)), ("1m", "1m"), ("2048b", "2048b")):
            spark.conf.set(BATCH_SETTING, given)
            send_small_batches(spark)
            assert spark.conf.get(BATCH_SETTING) == expected
    finally:
        spark.conf.set(BATCH_SETTING, before)
