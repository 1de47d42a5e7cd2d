"""The corpus pipeline on a table with nulls and repeated rows, and on an empty one."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_columns_and_fills_shards(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(7)).union(docs.limit(1).selectExpr("null", "null", "null", "null", "null"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 100 < len(ids) < 200
    for _, stage in corpus_pipeline.STAGES[3:]:
        kept = stage(spark, kept, folder)
    sizes = [n for _, n in kept.groupBy("shard").count().collect()]
    assert len(sizes) == corpus_pipeline.SHARDS and max(sizes) - min(sizes) <= 1


def test_pipeline_on_an_empty_table(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_a_corpus_without_languages_keeps_its_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(20)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 20


def test_one_of_each_group_of_copies_stays_whatever_their_ids(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words[:59 + i % 2] + ["x"] * (i % 3)) for i in range(6)]
    rows = [(None, text) for text in near] + [(7, " ".join(reversed(words))), (7, " ".join(reversed(words)) + " more")]
    rows += [(9, "a text of its own that nothing repeats"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(9, rows[8][1]), (None, None)} < set(kept)
    assert {doc_id for doc_id, _ in kept} == {None, 7, 9}


def test_columns_with_the_names_of_added_ones(spark):
    names = ["_part", "_row", "_start", "kept", "keep_id", "group_size", "rate", "copy", "shuffle_key"]
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                  F.lit("s").alias("source"), *[F.lit(f"own {n}").alias(n) for n in names])
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix, corpus_pipeline.shard):
        found = stage(spark, docs, "")
        assert found.columns[:len(docs.columns)] == docs.columns
        assert {tuple(r) for r in found.select(*names).distinct().collect()} == {tuple(f"own {n}" for n in names)}
