"""The corpus pipeline as a whole, on a small corpus with awkward columns and rows. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_llm import sentence

SPECIAL = ("kept_id", "good_id", "found_id", "mixed_copies", "vertex")


def test_whole_run(spark, tmp_path):
    rng = random.Random(21)
    item = sentence(rng, 30)
    clean = [sentence(rng, 80) for _ in range(60)]
    texts = [*clean, clean[0], clean[1] + " more", sentence(rng, 20) + " " + item, "%% ## $$ " * 60, None, ""]
    rows = [(i, t, "en", "ab"[i % 2], 0) for i, t in enumerate(texts)] + [(None, sentence(rng, 80), "en", None, 0), (5, clean[5], "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.lit("clash") for name in SPECIAL})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    held, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        held = stage(spark, held, str(tmp_path))
        kept[name] = {r["doc_id"] for r in held.select("doc_id").collect()}
        assert name == "mix" or held.columns == docs.columns
    everything = {None, *range(66)}
    assert kept["language"] >= everything - {63, 64, 65}
    assert kept["quality"] == everything - {63, 64, 65}
    assert kept["near copies"] == kept["quality"] - {60, 61}
    assert kept["benchmark"] == kept["near copies"] - {62}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.select("doc_id").distinct().collect()} == kept["mix"] == kept["benchmark"]
