"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space.  Most texts differ from all others in length or
in their first characters already, so the full hash is taken only where both
agree with another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

PREFIX_CHARS = 128


def normalized(text: str) -> Column:
    """The text with white-space runs as single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row; the text itself is left out.

    Of equal texts one row stays, that with the smallest id; of repeated rows
    with that id, one.  Null and empty texts are equal to each other.  A null id
    stays only if its whole group has none.  An empty table gives an empty one.
    Existing columns with the added names are replaced.  All others are passed
    through, so their names must not start with ``_dup``.
    """
    others = [c for c in docs.columns if c not in (text_col, "keep_id", "group_size", "kept")]
    text = normalized(text_col)
    rows = docs.select(*others, text.alias("_dup_text")).withColumns({
        "_dup_length": F.octet_length("_dup_text"),
        "_dup_prefix": F.xxhash64(F.substring("_dup_text", 1, PREFIX_CHARS)),
    })
    shapes = stored(
        rows.groupBy("_dup_length", "_dup_prefix").agg(F.count(F.lit(1)).alias("_dup_n")), "shapes")
    # Lengths are compared first: a prefix matters only where the length repeats.
    lengths = shapes.groupBy("_dup_length").agg(F.sum("_dup_n").alias("_dup_rows"))
    repeated = stored(
        shapes.where("_dup_n > 1")
        .join(lengths.where("_dup_rows > 1"), "_dup_length", "left_semi")
        .select("_dup_length", "_dup_prefix", F.lit(True).alias("_dup_check")), "repeated-shapes")
    full = F.when(F.col("_dup_check"), F.sha2(F.col("_dup_text"), 256))
    checked = stored(
        rows.join(repeated, ["_dup_length", "_dup_prefix"], "left")
        .select(*others, full.alias("_dup_hash"), F.monotonically_increasing_id().alias("_dup_row")),
        "full-hashes")
    single = checked.where("_dup_hash is null").select(
        *others, F.col(id_col).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"))
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("_dup_row").alias("row")))
    groups = stored(
        checked.where("_dup_hash is not null").groupBy("_dup_hash")
        .agg(first.alias("_dup_first"), F.count(F.lit(1)).alias("group_size")), "equal-texts")
    # Both sides are stored, so adaptive execution can split a text that many rows share.
    grouped = checked.where("_dup_hash is not null").join(groups, "_dup_hash").select(
        *others, F.col("_dup_first.id").alias("keep_id"), "group_size",
        (F.col("_dup_row") == F.col("_dup_first.row")).alias("kept"))
    return single.unionByName(grouped)
