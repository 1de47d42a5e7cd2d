"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, exact_dedup, importance, language_id, mixing, near_dedup, periodic_runs, phrases, secret_scan,
    sharding, simhash_dedup, token_counts, toxicity)
from tillroll.llm.tables import read_table

SHARDS = 8
TARGET_TEXTS = 20_000


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, from which no labels are learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       language_id.identify_languages(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """All documents ranked by likeness to good ones; as large a share is selected as is labelled good.

    The target model is counted over up to TARGET_TEXTS documents labelled as of
    good quality, the raw model over all documents.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where("quality is not null")
    good = (labels.where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS))
    keep = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return importance.resample(docs, good, 1.0 if keep is None else keep)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    terms, examples = toxicity.learn_toxicity(docs, labels)
    found = docs.select("doc_id", held_out().alias("held_out"),
                        toxicity.score_toxicity(docs, terms, examples).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles; one of each stays."""
    docs = read_table(spark, folder, "documents")
    return near_dedup.near_duplicates(docs, words=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which ones."""
    found = decontamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def document_secrets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Counts and places of credentials in every document."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.find_secrets(docs, vocabulary).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 4,096.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model, limit=4096)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with large sources thinned and small ones repeated, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and the row that stays for each."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.sha2(exact_dedup.normalized("text"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles, and its group of close fingerprints."""
    found = simhash_dedup.simhash_duplicates(read_table(spark, folder, "documents"), words=3)
    return found.select("doc_id", simhash_dedup.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the one repeated most often, and checksums.

    ``runs_sha256`` covers a line of start, length and period for every run,
    ``collapsed_sha256`` the text with every run reduced to its first period.
    Of runs repeated equally often, the one that starts first counts.
    """
    found = docs.select("doc_id", periodic_runs.find_runs(docs).alias("found")).select("doc_id", "found.*")
    most = F.get(F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]), F.lit(0.0)),
        F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)),
        F.signum(a["period"] - b["period"])).cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 firmest phrases of two to four words."""
    return phrases.collocations(read_table(spark, folder, "documents"))
