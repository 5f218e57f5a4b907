"""The corpus pipeline over the smallest tables and documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_copies_and_contaminated_documents_go_and_clean_ones_stay(spark, data_root, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    source = os.path.join(data_root, "sf0.001")
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abdeilnorstu", k=rnd.randint(2, 8))) for _ in range(900)]
    clean = ["\n".join(" ".join(rnd.choices(words, k=14)) for _ in range(9)) for _ in range(30)]
    item = spark.read.parquet(f"{source}/benchmark.parquet").orderBy("item_id").first().text
    planted = {900_000 + i: t for i, t in enumerate(clean)}
    planted |= {910_000 + i: t for i, t in enumerate(clean[:8])}  # exact copies
    planted |= {920_000 + i: t.replace("\n", " also\n", 1) for i, t in enumerate(clean[8:16])}  # one line edited
    planted |= {930_000 + i: " ".join(t.split()) + " also" for i, t in enumerate(clean[16:24])}  # one line in all
    planted |= {940_000 + i: f"{' '.join(rnd.choices(words, k=60))} {item} {' '.join(rnd.choices(words, k=60))}" for i in range(3)}
    documents = spark.read.parquet(f"{source}/documents.parquet")
    rows = spark.createDataFrame(list(planted.items()), "doc_id long, text string")
    documents.unionByName(rows, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{source}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in encoded}
    # The toxicity model learns from few labels here and may refuse a made-up text or two.
    assert kept & set(planted) <= {900_000 + i for i in range(30)} and len(kept & set(planted)) >= 28
    blank = {r.doc_id for r in documents.collect() if not (r.text or "").strip()}
    assert {r.doc_id for r in encoded if not r.piece_ids} <= blank
