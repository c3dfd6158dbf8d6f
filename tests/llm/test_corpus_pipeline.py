"""Stages of the corpus pipeline on small documents, made up for the tests."""

import random

import corpus_pipeline


def test_quality_model_learns_from_documents_that_earlier_stages_dropped(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne") for b in ("ra", "te", "su", "vo")]
    texts = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randrange(60, 90))]
        texts.append((i, " ".join(text + ["###"] * 20 if i % 2 else text)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1 - i % 2) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    # No document labelled as poor is left, but unlabelled poor ones are.
    left = docs.where("doc_id % 2 = 0 or doc_id >= 300")
    kept = corpus_pipeline.apply_quality_model(spark, left, str(tmp_path))
    assert {row["doc_id"] for row in kept.collect()} == set(range(0, 400, 2))
