"""The corpus pipeline stage by stage on a small table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from cabtrace.llm import queries


def test_stages_keep_clean_documents(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    source = queries.read(spark, root, "documents")
    first = source.where("n_chars > 2000").orderBy("doc_id").first()
    item = queries.read(spark, root, "benchmark").first().text
    # Made-up rows: a text without letters, a copy, a near copy, a benchmark passage, and odd ones.
    words = first.text.split(" ")
    added = [(10**9, "123 456 !"), (10**9 + 1, first.text), (10**9 + 2, " ".join([*words[:200], "another", *words[201:]])), (10**9 + 3, f"see {item}"), (10**9 + 4, None), (10**9 + 5, "")]
    # A made-up mixture of all languages, in equal parts.
    longest = source.groupBy("lang").agg(F.max_by("text", "n_chars").alias("text")).orderBy("lang").collect()
    added.append((10**9 + 6, " ".join(" ".join(r.text.split()[:60]) for r in longest)))
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in added]
    docs = source.union(spark.createDataFrame(rows, source.schema))
    kept = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, root)
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "pieces":
            assert docs.schema == source.schema
    language, copies, near, benchmark, pieces = (a - b for a, b in zip(kept, kept[1:]))
    assert language == {10**9, 10**9 + 4, 10**9 + 5}
    assert first.doc_id in copies and 10**9 + 1 not in copies
    assert 10**9 + 3 in benchmark and not pieces
    texts = source.select("doc_id", source.text.alias("original"))
    assert docs.join(texts, "doc_id").where("text <> original").isEmpty()


def test_no_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = queries.read(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).collect() == []
