"""Corpus preparation: from raw documents to training shards.

Five stages run in order.  Each takes the documents that the stage before kept
and returns those it keeps, with the same columns; the last adds shard and slot.
Every stage's result is written as Parquet and read back, so a lost executor or
a restart costs one stage at most.

All stages accept nulls in any column, repeated rows, empty texts and empty
tables.  Rows are told apart by a hash of id and text, so two texts with one id
are judged separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, mixing, near_dedup, sharding
from tillroll.llm.tables import read_table, small_side, stored

SHARDS = 8


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is in ``keys`` (column row_key)."""
    keys = small_side(stored(keys.select(F.col("row_key").alias("_row_key")), "dropped-rows"))
    kept = docs.withColumn("_row_key", row_key()).join(keys, "_row_key", "left_anti")
    return kept.select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is one of those the corpus names.

    The languages are learned from the rows that have one.  Texts without a
    letter go, and those whose two likeliest languages compress about equally well, as texts
    in other languages do.  If no row has a language, nothing tells which ones
    belong, and all documents stay.
    """
    model = language_id.learn_languages(docs)
    if not model.samples:
        return docs
    found = docs.withColumn("_language", language_id.identify_languages(docs, model))
    return found.where("_language.reliable").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Where that id is missing or stands at several texts, the smallest row key decides.
    """
    rows = stored(near_dedup.near_duplicates(docs), "near-duplicates")
    tied = rows.where("kept and component is not null").groupBy("component").agg(
        F.min("row_key").alias("first"), F.max("row_key").alias("last")).where("first != last")
    spare = rows.where("kept").join(stored(tied, "tied-rows"), "component").where("row_key != first")
    rows = rows.join(small_side(stored(spare.select("row_key").distinct(), "spare-rows")).withColumn("spare", F.lit(True)),
                     "row_key", "left").withColumn("kept", F.expr("kept and spare is null"))
    once = without(docs, rows.where("not kept").select("row_key").distinct())
    # The kept text itself may stand in several equal rows.
    repeated = stored(rows.where("kept").groupBy("row_key").count().where("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return once
    copies = docs.withColumn("_row_key", row_key()).join(
        repeated.select(F.col("row_key").alias("_row_key")), "_row_key", "left_semi")
    return without(once, repeated).unionByName(copies.dropDuplicates(["_row_key"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no ten words in a row of a benchmark item."""
    rows, matches = decontamination.find_contamination(
        docs.select(row_key().alias("doc_id"), "text"), read_table(spark, folder, "benchmark"), slack=None)
    found = rows.join(matches.select("row").distinct(), "row", "left_semi")
    return without(docs, found.select(F.col("doc_id").alias("row_key")).distinct())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin large sources, repeat small ones, and shuffle."""
    # Columns of the documents keep their values also where the mixing adds some of the same name.
    own = {c: f"_own_{c}" for c in docs.columns if c in ("rate", "copy", "shuffle_key")}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own))
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into shards of equal row counts."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
