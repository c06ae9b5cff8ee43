"""The corpus pipeline on documents made up for the test, with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from capindex.llm.texts import stored
from capindex.session import work_dir


def test_filters_work_without_usable_ids(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    toxic = lambda: " ".join(w for word in words(40) for w in (word, "grumbus")[: 1 + (rng.random() < 0.3)])
    item, copied = [f"q{i}" for i in range(30)], words(60)
    clean = [" ".join(words(60)) for _ in range(5)]
    near = [" ".join(copied), " ".join([*copied, "more"])]
    rows = [(None, text) for text in [*clean[:3], *near, toxic(), " ".join(words(20) + item)]]
    rows += [(7, clean[3]), (7, clean[4]), (7, toxic())]
    rows += [(100 + i, toxic() if i % 2 else " ".join(words(60))) for i in range(200)]
    path = work_dir(spark, "test")
    # Names that the stages use themselves.
    clashing = ["row_key", "copy", "copies", "mix_size", "full", "before", "kept", "component_id"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in clashing)
    docs = spark.createDataFrame([(i, text, "a", *clashing) for i, text in rows], schema)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(100 + i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    kept = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stored(stage(spark, kept, path), name)
    texts = [r.text for r in kept.filter("doc_id is null or doc_id = 7").collect()]
    assert len(texts) == 6 and set(clean) < set(texts) and set(texts) - set(clean) < set(near)
    assert kept.filter("doc_id >= 100").count() == 100
    mixed = corpus_pipeline.mix(spark, kept, path)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(clashing)}
