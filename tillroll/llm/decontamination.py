"""Benchmark passages in training texts, by a distributed positional inverted index.

The index is cut into segments, each over some neighbouring documents: for every
term that the benchmark uses, the sorted positions where it stands.  A passage
is looked up from its rarest term: that term's positions, less its offset in the
passage, are the possible starts, and every further term's list strikes out
those where it does not follow.  What is left are exact phrases.  Near misses,
where all terms stand close together in any order, are found from the same lists.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.session import ship_code_with_tasks

# Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
NO_ID = "\0"  # stands for a missing item id during the search
SEGMENT_WORDS = 1_000_000
SEGMENT_SCHEMA = ("doc_ids array<long>, rows array<long>, n_words array<long>, starts array<long>, "
                  "ends array<long>, positions array<int>")
MATCH_SCHEMA = "row long, item string, start long, end long, exact boolean"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORDS).split()


def windows_of(items: list[tuple[str, str | None]], size: int) -> tuple[dict[bytes, int], dict[tuple, set]]:
    """Numbers for all item words, and the items of every window of ``size`` words.

    An item with fewer words is one window; one without words has none.
    """
    terms: dict[bytes, int] = {}
    windows = defaultdict(set)
    for item, text in items:
        ids = tuple(terms.setdefault(w, len(terms)) for w in words_of(text))
        for i in range(max(1, len(ids) - size + 1) if ids else 0):
            windows[ids[i:i + size]].add(item)
    return terms, dict(windows)


class Segment:
    """Postings of some documents; ``lists[t]`` has the sorted positions of term t."""

    def __init__(self, ends: np.ndarray, positions: np.ndarray):
        self.lists = np.split(positions.astype(np.int64), ends[:-1])

    def phrase(self, window: tuple[int, ...]) -> np.ndarray:
        """All positions where the window's terms follow each other."""
        order = sorted(range(len(window)), key=lambda i: len(self.lists[window[i]]))
        starts = self.lists[window[order[0]]] - order[0]
        for i in order[1:]:
            if not len(starts):
                break
            others = self.lists[window[i]]
            at = np.searchsorted(others, starts + i)
            starts = starts[others[np.minimum(at, len(others) - 1)] == starts + i]
        return starts

    def close(self, window: tuple[int, ...], stretch: int) -> np.ndarray:
        """Starts of stretches that hold all of the window's terms, at most one for each of the rarest.

        Each starts at one of the terms, and so inside the document that holds them.
        """
        lists = sorted((self.lists[t] for t in set(window)), key=len)
        anchors = lists[0]
        for others in lists[1:]:  # a first sieve: every term near the rarest one
            if not len(anchors):
                return anchors
            at = np.searchsorted(others, anchors - stretch + 1)
            anchors = anchors[(at < len(others)) & (others[np.minimum(at, len(others) - 1)] < anchors + stretch)]
        found = []
        for anchor in anchors:
            starts = np.arange(anchor - stretch + 1, anchor + 1)
            for others in lists[1:]:
                at = np.searchsorted(others, starts)
                starts = starts[(at < len(others)) & (others[np.minimum(at, len(others) - 1)] < starts + stretch)]
            found += starts[-1:].tolist()
        return np.array(found, dtype=np.int64)


def build_index(docs: DataFrame, terms: dict[bytes, int], gap: int) -> DataFrame:
    """One row per segment.  ``gap`` free positions after each document keep matches inside one."""
    ship_code_with_tasks()
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # one block of the benchmark

    def segment(rows: list[tuple], parts: list[np.ndarray]) -> dict:
        counts = np.array([len(p) for p in parts])
        starts = np.concatenate(([0], np.cumsum(counts + gap)))[:-1]
        ids = np.concatenate(parts)
        known = np.flatnonzero(ids >= 0)
        places = known + np.repeat(starts - np.concatenate(([0], np.cumsum(counts)))[:-1], counts)[known]
        order = np.argsort(ids[known], kind="stable")
        ends = np.cumsum(np.bincount(ids[known], minlength=len(shared.value)))
        return {"doc_ids": [r[0] for r in rows], "rows": [r[1] for r in rows], "n_words": counts,
                "starts": starts, "ends": ends, "positions": places[order].astype(np.int32)}

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, parts, size = shared.value, [], [], 0
        for batch in batches:
            for doc_id, row, text in zip(batch.doc_id.astype("Int64"), batch.row, batch.text):
                words = words_of(text)
                rows.append((None if doc_id is pd.NA else doc_id, row))
                parts.append(np.fromiter((number.get(w, -1) for w in words), dtype=np.int64, count=len(words)))
                size += len(words) + gap
                if size >= SEGMENT_WORDS:
                    yield pd.DataFrame([segment(rows, parts)])
                    rows, parts, size = [], [], 0
        if rows:
            yield pd.DataFrame([segment(rows, parts)])

    return docs.select("doc_id", "row", "text").mapInPandas(segments, SEGMENT_SCHEMA)


def search_index(index: DataFrame, windows: dict[tuple, set], size: int, slack: int | None) -> DataFrame:
    """Matches as (row, item, start, end, exact) in words; overlapping ones of one item are joined.

    With ``slack``, an item without an exact match in a document may have near
    ones there: all terms of a full window within ``size + slack`` words.
    """
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                segment, found = Segment(s.ends, s.positions), []
                for window, items in shared.value.items():
                    spans = [(p, p + len(window), True) for p in segment.phrase(window)]
                    if slack is not None and len(window) == size:
                        spans += [(p, p + size + slack, False) for p in segment.close(window, size + slack)]
                    found += [(item, not exact, a, b) for a, b, exact in spans for item in items]
                rows, exact = [], set()
                for item, near, a, b in sorted(found):
                    doc = int(np.searchsorted(s.starts, max(a, 0), side="right")) - 1
                    if near and (item, doc) in exact:
                        continue
                    a, b = max(a - s.starts[doc], 0), min(b - s.starts[doc], s.n_words[doc])
                    if not near:
                        exact.add((item, doc))
                    if rows and rows[-1][:2] == [s.rows[doc], item] and rows[-1][4] != near and a <= rows[-1][3]:
                        rows[-1][3] = max(b, rows[-1][3])
                    else:
                        rows.append([s.rows[doc], item, a, b, not near])
                yield pd.DataFrame(rows, columns=["row", "item", "start", "end", "exact"])

    return index.mapInPandas(search, MATCH_SCHEMA)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int | None = 3,
                       block_bytes: int = 64 << 20) -> tuple[DataFrame, DataFrame]:
    """All documents as (row, doc_id, n_words), and the benchmark matches in them.

    ``benchmark`` has item_id and text.  It is searched in blocks of about
    ``block_bytes`` of text, so that a block's words fit in every task; each
    block is looked up in all documents.  Null and empty texts have no words and
    match nothing.  Repeated rows are rows of their own, told apart by ``row``.
    Repeated items count once.  Items without an id are searched as well; their
    matches have a null ``item``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit(NO_ID)).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    if blocks > 1:
        docs = stored(docs, "numbered-documents")
    rows, matches = None, []
    gap = size + (slack or 0)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        terms, windows = windows_of([tuple(r) for r in part.collect()], size)  # at most about block_bytes
        index = stored(build_index(docs, terms, gap), "positional-index")
        matches.append(search_index(index, windows, size, slack))
        if rows is None:
            rows = index.select(F.inline(F.arrays_zip("rows", "doc_ids", "n_words"))).toDF("row", "doc_id", "n_words")
    found = matches[0]
    for more in matches[1:]:
        found = found.unionByName(more)
    return rows, stored(found.withColumn("item", F.nullif("item", F.lit(NO_ID))), "benchmark-matches")


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int | None = 3) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (sorted), ``near_items``.

    Words that match an item without an id count as hit, though no item is listed for them.
    """
    rows, matches = find_contamination(docs, benchmark, size, slack)
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("start", "end"))))
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("hit"))

    def add(done, span):
        upto = F.greatest(done["upto"], span["end"])
        return F.struct(upto.alias("upto"), (done["hit"] + upto - F.greatest(done["upto"], span["start"])).alias("hit"))

    hits = matches.groupBy("row").agg(
        spans.alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item")))).alias("near_items"),
    ).withColumn("n_hit", F.aggregate("spans", start, add, lambda done: done["hit"])).drop("spans")
    none = F.array().cast("array<string>")
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
