"""The corpus pipeline from end to end."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from ledgerqc.session import stage


def test_documents_that_lose_all_lines_go(spark):
    rows = [(1, "one two three four five six\nend", 31), (2, "one two three four five six\n\nend", 32), (3, "end\nnew", 7), (4, "", 0), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    result = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted(map(tuple, result.collect())) == [(1, rows[0][1], 31), (3, "new", 3), (4, "", 0), (5, None, None)]


def test_every_stage_keeps_columns_and_works_on_the_last_result(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tables_dir)
    assert result.columns == [*docs.columns, "token_ids", "decodes_back"]
    assert 0 < result.count() < docs.count()
    assert result.filter("NOT decodes_back").isEmpty()


def test_encoding_and_decoding_never_hold_two_python_workers_per_task(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, ""), (3, None)], "doc_id bigint, text string")
    result = corpus_pipeline.encode(spark, docs, "")
    assert result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r["doc_id"], len(r["token_ids"]) > 0, r["decodes_back"]) for r in result.orderBy("doc_id").collect()] == [
        (1, True, True), (2, False, True), (3, False, True)
    ]


def test_staged_tables_pass_python_a_few_megabytes_at_a_time(spark):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = stage(texts.select(batch_bytes("text").alias("size")), "batch-sizes")
    assert sizes.agg(F.max("size")).first()[0] < 8 << 20
