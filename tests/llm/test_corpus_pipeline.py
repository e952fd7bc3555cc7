"""The stages of the corpus pipeline, one after the other, on documents made up for this test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from txrisk.llm import pieces
from txrisk.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_come_out_clean_and_encoded(spark, tmp_path):
    rng = random.Random(9)
    words = "amber basil cedar delta ember fjord grove heron inlet jetty kelp lilac mango north ocean".split()
    texts = [" ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(120)) for _ in range(30)]
    secret = "password=hunter2hunter2"  # invented
    texts[3] += f" {secret}"
    rows = [*enumerate(texts), (100, texts[5]), (101, texts[5]), (102, "too short"), (103, None), (104, ""), (105, "again " * 200)]
    spark.createDataFrame([(i, t, None, f"s{i % 2}" if i % 5 else None, None) for i, t in rows], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids"]
    out = found.select("doc_id", pieces.decode(F.col("ids"), piece_model()).alias("text")).collect()
    clean = {i: t and t.replace(secret, "[secret]") for i, t in rows}
    assert out and all(r.text == clean[r.doc_id] for r in out)
    ids = {r.doc_id for r in out}
    assert not ids & {102, 103, 104, 105} and len(ids & {5, 100, 101}) <= 1 and len(ids) > 15


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
