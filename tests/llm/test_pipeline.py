import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_their_columns_and_pack_what_is_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("Score", F.col("doc_id") * 2)
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, folder))
        assert docs.columns == columns, name
        left = {r[0] for r in docs.filter("Score = doc_id * 2").select("doc_id").collect()}
        assert left
        assert left <= ids
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == ids
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)


def test_whole_run_over_odd_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).count() > 0
