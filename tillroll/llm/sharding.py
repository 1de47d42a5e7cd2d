"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of 64-bit hashes.  A row belongs to the
next point clockwise from the hash of its id.  Each shard takes its fair share
of rows and no more: rows over that share continue clockwise to the next shard
with room.  So shard sizes differ by at most one row, and when shards are added
most rows stay where they were.

The overflow is worked out on row counts per arc of the ring, a table whose
size is the number of points, not the number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import numbered
from tillroll.session import ship_code_with_tasks


def ring_points(shards: int, points_per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ring positions and the shard that owns each."""
    owner = np.repeat(np.arange(shards), points_per_shard)
    place = np.array([xxhash.xxh64_intdigest(f"{s}/{i}") for s in range(shards)
                      for i in range(points_per_shard)], dtype=np.uint64).view(np.int64)
    order = np.lexsort((owner, place))
    return place[order], owner[order]


def fill_plan(arc_rows: np.ndarray, owner: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """Runs (first row, shard, first slot) over all rows in ring order.

    Rows first stay with the shard that owns their arc while it has room; the
    rest of each arc continues clockwise.
    """
    total = int(arc_rows.sum())
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    used = np.zeros(shards, dtype=np.int64)
    start = np.concatenate(([0], np.cumsum(arc_rows)))[:-1]
    runs, over = [], []
    for arc, rows in enumerate(arc_rows):
        shard = owner[arc]
        stay = min(int(rows), int(room[shard] - used[shard]))
        if stay:
            runs.append((int(start[arc]), int(shard), int(used[shard])))
            used[shard] += stay
        if stay < rows:
            over.append((arc, int(start[arc]) + stay, int(rows) - stay))
    for arc, row, rows in over:
        step = arc
        while rows:
            step = (step + 1) % len(owner)
            shard = owner[step]
            take = min(rows, int(room[shard] - used[shard]))
            if take:
                runs.append((row, int(shard), int(used[shard])))
                used[shard] += take
                row, rows = row + take, rows - take
    return sorted(runs)


def assign_shards(docs: DataFrame, shards: int, points_per_shard: int = 128,
                  id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are kept as they are, repeated rows and null ids included; rows with one
    id are neighbours on the ring.  Existing columns named ``shard``, ``slot`` or
    ``_ring*`` are replaced.  An empty table gives an empty one.
    """
    ship_code_with_tasks()
    place, owner = ring_points(shards, points_per_shard)

    @F.pandas_udf("int")
    def arc_of(ring: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(place, ring.to_numpy()) % len(place)).astype("int32")

    docs = docs.drop("shard", "slot")
    ringed = docs.withColumn("_ring", F.xxhash64(F.col(id_col))).withColumn("_ring_arc", arc_of("_ring"))
    # The last key lets an id that many rows share be sorted in several tasks.
    ringed = ringed.withColumn("_ring_row", F.monotonically_increasing_id())
    placed = numbered(ringed, [F.col("_ring_arc"), F.col("_ring"), F.col("_ring_row")], "_ring_position")
    arc_rows = np.zeros(len(place), dtype=np.int64)
    for arc, rows in placed.groupBy("_ring_arc").count().collect():  # one row per ring point at most
        arc_rows[arc] = rows
    runs = np.array(fill_plan(arc_rows, owner, shards) or [(0, 0, 0)], dtype=np.int64)

    @F.pandas_udf("shard int, slot long")
    def slot_of(position: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(runs[:, 0], position.to_numpy(), side="right") - 1]
        return pd.DataFrame({"shard": run[:, 1].astype("int32"),
                             "slot": run[:, 2] + position.to_numpy() - run[:, 0]})

    return (placed.withColumn("_ring_slot", slot_of("_ring_position"))
            .select(*docs.columns, "_ring_slot.shard", "_ring_slot.slot"))
