"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over the
target texts, one over the whole raw corpus.  A document's importance is the
ratio of its likelihoods.  Adding Gumbel noise to the log ratio and keeping the
largest k draws documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import numbered, stored
from tillroll.session import ship_code_with_tasks

# Words, and runs of other signs, as bytes of UTF-8.
_WORDS = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\x09-\x0D\x20]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class NgramBuckets:
    """Buckets of a text's words and neighbouring pairs."""

    def __init__(self, buckets: int, most_words: int = 500_000):
        self.buckets, self.most_words, self.known = np.uint64(buckets), most_words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = _WORDS.findall((text or "").lower().encode("utf-8", "replace"))
        known = self.known
        if len(known) > self.most_words:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        pairs = (hashes[:-1] * _PAIR) ^ (hashes[1:] >> np.uint64(7))
        return (np.concatenate((hashes, pairs)) % self.buckets).astype(np.int64)


def log_ratios(docs: DataFrame, target_ids: DataFrame, buckets: int) -> np.ndarray:
    """Log of target over raw probability for every bucket, counted over all documents."""
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, raw, target = NgramBuckets(buckets), np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, wanted in zip(batch.text, batch.target):
                found = np.bincount(split(text), minlength=buckets)
                raw += found
                if wanted is True:
                    target += found
        yield pd.DataFrame({"bucket": np.arange(buckets), "raw": raw, "target": target})

    rows = (marked.select("text", "target").mapInPandas(count, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toPandas().sort_values("bucket"))  # one row per bucket
    if rows.empty or not rows.target.sum():
        return np.zeros(buckets)
    raw, target = rows.raw.to_numpy() + 1.0, rows.target.to_numpy() + 1.0
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def resample(docs: DataFrame, target_ids: DataFrame, keep: float, buckets: int = 10_000,
             seed: int = 29) -> DataFrame:
    """Rank all documents and mark the first ``keep`` (a share) of them as ``selected``.

    ``target_ids`` has the distinct doc_ids of the target texts and must be small
    enough to broadcast.  Returns doc_id, ``log_ratio``, ``sample_key`` (with the
    noise, drawn from doc_id and text), ``rank`` from 0, and ``selected``.  Empty
    and null texts have ratio 0.  With no target text all ratios are 0, which
    makes a plain random sample.
    """
    ship_code_with_tasks()
    ratios = log_ratios(docs, target_ids, buckets)

    @F.pandas_udf("double")
    def log_ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split = NgramBuckets(buckets)
        for batch in batches:
            yield pd.Series([float(ratios[split(text)].sum()) for text in batch], dtype="float64")

    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = stored(docs.select("doc_id", log_ratio("text").alias("log_ratio"),
                                (-F.log(-F.log(uniform))).alias("_noise")), "importance")
    scored = scored.select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("_noise")).alias("sample_key"))
    kept = round(keep * scored.count())
    return numbered(scored, [F.desc("sample_key"), F.asc("doc_id")], "rank").withColumn(
        "selected", F.col("rank") < kept)
