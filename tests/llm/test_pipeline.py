import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_drop_what_they_find(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    n = len(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left = docs.count()
        assert n // 2 < left <= n, name
        n = left
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.count() == n
    row = encoded.join(docs, "doc_id").select(F.sha2("text", 256).alias("want"), "decoded_sha256")
    assert row.where("want <> decoded_sha256").count() == 0
