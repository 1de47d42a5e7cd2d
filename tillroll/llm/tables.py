"""Reading inputs, and working with stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import stored

BROADCAST_ROWS = 1_000_000  # of two or three numbers each: some tens of MB in memory
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_side(keys: DataFrame) -> DataFrame:
    """A stored table of keys, marked for broadcast if it has at most BROADCAST_ROWS rows.

    Joined with whole texts, it then spares their shuffle.  A larger table is
    left to Spark, which shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a gapless 0-based position by ``order``, without sorting in one task.

    The rows are range-partitioned, sorted and stored; each partition's row
    count gives the next one its start.  Only those counts are broadcast.  Other
    columns must not have names that start with ``name``.
    """
    row_col, part_col, start_col = f"{name}_row", f"{name}_part", f"{name}_start"
    tagged = stored(df.orderBy(*order).withColumn(row_col, F.monotonically_increasing_id()), name)
    part = F.shiftright(row_col, _ROW_BITS)
    counts = tagged.groupBy(part.alias(part_col)).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(part_col, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(start_col))
    row = F.col(row_col).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(starts), part == F.col(part_col))
            .withColumn(name, F.col(start_col) + row).drop(row_col, part_col, start_col))
