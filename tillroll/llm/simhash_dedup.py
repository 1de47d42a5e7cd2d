"""Near duplicates by SimHash fingerprints, compared one bit plane at a time.

Two fingerprints that differ in two bits at most agree in two of their four
16-bit groups.  So each distinct fingerprint is filed under its six pairs of
groups, and only those filed together are compared.  Where more than ``CROWD``
lie together, as texts with one long passage in common do, they are filed again
under all choices of six of the eight bytes: no more than 65,536 can agree in
six bytes, and nothing is left out.

A block of fingerprints is stored as 64 bit planes with a lane for each
fingerprint.  Differences are added up in all lanes at once, and a block's rows
are abandoned as soon as every lane is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import small_side, stored
from tillroll.session import ship_code_with_tasks

RADIUS = 2
CROWD = 4096  # fingerprints under one key, beyond which they are filed more finely
BLOCK = 1024  # fingerprints compared together at least; small keys share a block
SEED = 42
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def agreeing_bytes(groups: int, agreeing: int) -> list[int]:
    """Masks over every choice of ``agreeing`` of the ``groups`` equal groups of bits, as signed longs."""
    width = 64 // groups
    masks = [sum(((1 << width) - 1) << width * g for g in chosen) for chosen in combinations(range(groups), agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def simhash(text: str | None, words: int) -> int:
    """The bits set in over half of the hashes of a text's word shingles, repeated ones included."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(1, len(tokens) - words + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, len(tokens)) - 1:].tolist())],
                      dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        votes += bits_of(hashes[i:i + 65_536]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """A row of 64 bits for every value, lowest first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def close_pairs(fingerprints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i before j, of all fingerprints that differ in at most ``radius`` bits."""
    n = len(fingerprints)
    bits = np.zeros((-(-n // 64) * 64, 64), dtype=np.uint8)
    bits[:n] = bits_of(fingerprints)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    order = np.argsort(np.abs(2 * bits[:n].sum(axis=0, dtype=np.int64) - n))  # the most telling planes first
    digits = radius.bit_length()
    found = []
    for first in range(0, n, 256):
        rows = np.arange(first, min(first + 256, n))
        lanes = planes[:, first // 64:]  # earlier lanes have been compared with these rows
        place = np.arange(lanes.shape[1] * 64) + first // 64 * 64
        over = np.packbits((place <= rows[:, None]) | (place >= n), axis=1, bitorder="little").view("<u8")
        # Counters start so high that the first difference beyond the radius carries out of them.
        start = (1 << digits) - 1 - radius
        counters = [np.full(over.shape, _ALL if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
        for step, plane in enumerate(order):
            own = np.where(bits[rows, plane], _ALL, np.uint64(0))
            carry = lanes[plane] ^ own[:, None]
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            over |= carry
            if step % 8 == 7:
                open_rows = (over != _ALL).any(axis=1)
                if not open_rows.all():
                    rows, over = rows[open_rows], over[open_rows]
                    counters = [counter[open_rows] for counter in counters]
                if not len(rows):
                    break
        near = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")) if len(rows) else ([], [])
        if len(near[0]):
            found.append((rows[near[0]], place[near[1]]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def connecting(count: int, left: np.ndarray, right: np.ndarray) -> list[int]:
    """Which of the pairs join positions that earlier ones have not joined."""
    parent, kept = list(range(count)), []

    def top(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for at, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = top(a), top(b)
        if a != b:
            parent[b] = a
            kept.append(at)
    return kept


def compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within lists of fingerprints.  Short lists are put together into one block."""

    def links(lists: list[np.ndarray]) -> pd.DataFrame:
        block = np.unique(np.concatenate(lists)).view(np.uint64)
        left, right = close_pairs(block)
        kept = connecting(len(block), left, right)
        nodes = block.view(np.int64)
        return pd.DataFrame({"a": nodes[left[kept]], "b": nodes[right[kept]]})

    held, size = [], 0
    for batch in batches:
        for fingerprints in batch.fingerprints:
            held.append(np.asarray(fingerprints, dtype=np.int64))
            size += len(held[-1])
            if size >= BLOCK:
                yield links(held)
                held, size = [], 0
    if held:
        yield links(held)


def filed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Every fingerprint under its bits in each mask."""
    mask = F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks]))
    return prints.select("fingerprint", mask.alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def similar_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other."""

    def met(candidates: DataFrame, most: int | None) -> tuple[DataFrame, DataFrame]:
        sizes = stored(candidates.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key-sizes")
        shared = candidates.join(small_side(sizes), ["mask", "key"])
        small = shared if most is None else shared.where(F.col("n") <= most)
        lists = small.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("fingerprints"))
        return lists.select("fingerprints").mapInPandas(compare_blocks, "a long, b long"), shared.where(F.col("n") > (most or 0))

    links, crowded = met(filed(prints, agreeing_bytes(4, 2)), crowd)
    crowded = stored(crowded.select("fingerprint").distinct(), "crowded-fingerprints")
    if not crowded.isEmpty():
        links = links.union(met(filed(crowded, agreeing_bytes(8, 6)), None)[0])
    return links


def simhash_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Every row's ``fingerprint`` (a long) and ``component_id``, with doc_id.

    ``component_id`` is the smallest doc_id that can be reached over texts whose
    fingerprints differ in two bits at most.  A text with fewer than ``words``
    words is one shingle.  Null and blank texts have the fingerprint zero and
    are linked like any other.  Rows without an id get the id of their component,
    which is null if no row of it has one.
    """
    ship_code_with_tasks()

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, words) for text in texts], dtype=np.uint64).view(np.int64))

    rows = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected_components(stored(similar_fingerprints(prints), "fingerprint-links"))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "rooted-fingerprints")
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(rooted.join(names, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(small_side(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: str) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(F.col(fingerprint)), 16, "0"))
