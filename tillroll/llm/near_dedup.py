"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Sixty-four hash tables are keyed by pairs: each combines one of eight short
bands from a first collection of minhashes with one of eight from a second.  So
48 minhashes do the work of 384.  Texts with a similarity of 0.8 share a table
with a chance of 0.994, closer ones almost surely.

Texts that share a key are candidates.  They are not compared all with all:

1. Texts with equal shingle sets are one class from the start.
2. Each class is compared with the leading class it shares a key with, the one
   with most copies.  Most copies are linked here, by one comparison each.
3. A class that shares a key with a component but is not in it is compared with
   that component's members and with the others left beside it.  The comparisons
   are made in blocks, and only links leave a task.

After that, any two classes that share a key are in one component or were
compared.  No bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import small_side, stored
from tillroll.session import ship_code_with_tasks

BANDS = 8  # in each of the two collections
ROWS = 3  # minhashes in a band
BLOCK = 400  # texts on either side of one block of comparisons
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, size=2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Sorted distinct hashes of a text's word shingles.  A-Z count as a-z; ASCII white space splits words."""

    def __init__(self, words: int, most_words: int = 500_000):
        self.words, self.most_words, self.known = words, most_words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(words) < self.words:
            return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
        known = self.known
        if len(known) > self.most_words:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        count = len(words) - self.words + 1
        mixed = np.zeros(count, dtype=np.uint64)
        for i in range(self.words):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + hashes[i:i + count]
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bands of both collections, from one minhash for each factor."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i:i + 4096, None] * _FACTORS).min(axis=0))
    keys = np.arange(1, 2 * BANDS + 1, dtype=np.uint64)
    for column in least.reshape(2 * BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(31))) * _STEP + column
    return keys.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, set hash (null if empty) and bands of every row's shingle set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            rows = []
            for text in batch.text:
                shingles = shingler(text)
                if len(shingles):
                    keys = band_keys(shingles)
                    rows.append((len(shingles), xxhash.xxh3_128_hexdigest(shingles.tobytes()), keys[:BANDS], keys[BANDS:]))
                else:
                    rows.append((0, None, None, None))
            found = pd.DataFrame(rows, columns=["n_shingles", "shingle_set", "left", "right"])
            yield pd.concat([batch[["doc_id", "row_key"]].reset_index(drop=True), found], axis=1)

    return docs.select("doc_id", "row_key", "text").mapInPandas(
        sketch, "doc_id long, row_key long, n_shingles long, shingle_set string, left array<long>, right array<long>")


def confirmed_links(groups: DataFrame, texts: DataFrame, words: int, percent: int, joined: bool) -> DataFrame:
    """Links (a, b) that connect each group's probes with all members they are similar to.

    ``groups`` has group, node and probe.  Large groups are dealt into blocks of
    probes by blocks of members, each compared in one task.  A link between texts
    that the block has connected already is left out, as are all but one from a
    probe to the other members if these are ``joined`` in one component.
    """
    sizes = groups.groupBy("group").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("member_blocks"),
        F.ceil(F.sum(F.col("probe").cast("int")) / BLOCK).alias("probe_blocks"))
    dealt = groups.join(stored(sizes, "group-sizes"), "group")
    place = F.xxhash64("node")
    members = dealt.select("group", "node", F.lit(False).alias("probe"), (~F.col("probe")).alias("inside"),
                           F.pmod(place, "member_blocks").alias("m"),
                           F.explode(F.expr("sequence(0L, probe_blocks - 1)")).alias("p"))
    probes = dealt.where("probe").select("group", "node", F.lit(True).alias("probe"), F.lit(False).alias("inside"),
                                         F.explode(F.expr("sequence(0L, member_blocks - 1)")).alias("m"),
                                         F.pmod(place, "probe_blocks").alias("p"))
    sides = stored(members.union(probes), "comparisons").join(texts, "node")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        shingler = Shingler(words)
        sets = [shingler(text) for text in block.text]
        nodes, size = block.node.to_numpy(), np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate(([0], np.cumsum(size)))[:-1]
        probe = block.probe.to_numpy()
        part = np.unique(nodes, return_inverse=True)[1]  # what is connected so far
        if joined and block.inside.any():
            part[block.inside.to_numpy()] = -1
        found = []
        for i in np.flatnonzero(probe):
            mark = np.zeros(ids.max() + 1, dtype=np.int64)
            mark[ids[starts[i]:starts[i] + size[i]]] = 1
            shared = np.add.reduceat(mark[ids], starts)
            linked = np.flatnonzero((100 * shared >= percent * (size + size[i] - shared)) & ~probe & (part != part[i]))
            for other, first in zip(*np.unique(part[linked], return_index=True)):
                found.append((nodes[i], nodes[linked[first]]))
                part[part == other] = part[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sides.groupBy("group", "m", "p").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's ``n_shingles``, ``component_id`` and ``kept``, with doc_id, ``row_key`` and ``component``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    doc_id that links lead to, and the row with that id is kept.  A text with
    fewer words is one shingle.  Null and blank texts are linked with nothing.
    Rows without an id are kept only where their component has no id at all.
    ``row_key`` is a hash of id and text; repeated rows share it.  ``component``
    numbers the components of texts with words, as ids may be null or repeated.
    """
    ship_code_with_tasks()
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = stored(sketches(docs, words), "sketches")
    classes = rows.where("shingle_set is not null").groupBy("shingle_set").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"),
        F.first("left").alias("left"), F.first("right").alias("right"))
    # Numbered by falling count of copies, so that the smallest node leads a bucket.
    classes = stored(classes.orderBy(F.desc("copies"), "shingle_set")
                     .withColumn("node", F.monotonically_increasing_id()), "classes")
    keys = (classes.select("node", F.explode("left").alias("left"), "right")
            .select("node", "left", F.explode("right").alias("right"))
            .select("node", F.xxhash64("left", "right").alias("key")))
    leads = stored(keys.groupBy("key").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "buckets")
    shared = stored(keys.join(leads, "key").where("node != lead").select("lead", "node").distinct(), "candidates")
    involved = shared.select("node").union(shared.select("lead")).distinct()
    chosen = stored(classes.join(involved, "node", "left_semi").select("node", "row_key"), "candidate-rows")
    texts = stored(docs.select("row_key", "text").join(small_side(chosen), "row_key").dropDuplicates(["node"])
                   .select("node", "text"), "candidate-texts")

    first = shared.groupBy("node").agg(F.min("lead").alias("group"))
    leaders = first.select("group").distinct().select("group", F.col("group").alias("node"), F.lit(True).alias("probe"))
    stars = stored(first.select("group", "node", F.lit(False).alias("probe")).union(leaders), "first-groups")
    links = stored(confirmed_links(stars, texts, words, percent, joined=False), "first-links")
    roots = connected_components(links)

    def root_of(node: str):
        return roots.select(F.col("node").alias(node), F.col("root").alias(f"{node}_root"))

    placed = (shared.join(first.select("node", F.col("group").alias("first_lead")), "node")
              .join(root_of("lead"), "lead", "left").join(root_of("node"), "node", "left"))
    placed = stored(placed.select(
        "lead", "node", (F.col("lead") != F.col("first_lead")).alias("later"),
        F.coalesce("lead_root", "lead").alias("group"),
        (F.coalesce("lead_root", "lead") != F.coalesce("node_root", "node")).alias("probe")), "placed")
    members = placed.select("group", "node", "probe").union(
        placed.select("group", F.col("lead").alias("node"), F.lit(False).alias("probe"))).distinct()
    # A single text left beside a single leader has been compared with it only if that was its first one.
    unmet = placed.where("probe and later").select("group").distinct()
    crowded = members.groupBy("group").agg(
        F.max("probe").alias("open"), F.count(F.lit(1)).alias("n")).where("open and n > 2").select("group")
    open_groups = unmet.union(crowded).distinct()
    rest = stored(members.join(stored(open_groups, "open-groups"), "group", "left_semi"), "second-groups")
    more = confirmed_links(rest, texts, words, percent, joined=True)
    links = stored(links.union(more), "all-links")
    roots = connected_components(links)

    named = stored(classes.select("node", "doc_id", "shingle_set").join(roots, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")), "rooted-classes")
    names = stored(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-names")
    named = stored(named.join(names, "root").select(
        "shingle_set", "component_id", F.col("root").alias("component")), "named-classes")
    full = rows.where("shingle_set is not null").join(named, "shingle_set")
    blank = rows.where("shingle_set is null").withColumns(
        {"component_id": F.col("doc_id"), "component": F.lit(None).cast("bigint")})
    columns = ["doc_id", "row_key", "n_shingles", "component_id", "component"]
    return full.select(columns).union(blank.select(columns)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
