"""Box-plot statistics, outliers and equal-width histograms.

Exact quartiles use linear interpolation between order statistics: the
p-quantile sits at zero-based position p*(n-1) of the sorted values.  The values
are never sorted.  They are counted in ranges, and the range that holds a wanted
position is divided again, until all values in it are the same.  Each pass sends
a few thousand counts at most, however many values are equal.

Fences are Q1 - 1.5*IQR and Q3 + 1.5*IQR.  Whiskers are the most extreme values
inside the fences; outliers lie strictly outside.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
RANGES = 1000  # into which a range of values is divided in one pass
BOX_COLUMNS = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"]


def order_statistics(values: DataFrame, col: str, positions: set[int], ranges: int = RANGES) -> dict[int, float]:
    """The values at some zero-based positions of the sorted column, which holds finite doubles."""
    v = F.col(col)
    low, high = values.agg(F.min(v), F.max(v)).first()
    found = {}
    open_ranges = [(low, high, 0, sorted(positions))]  # with the number of values below, and the positions inside
    while open_ranges:
        place = F.lit(None).cast("bigint")
        for i, (low, high, _, _) in enumerate(open_ranges):
            # Halves keep the width of any range finite.
            share = (v / 2 - F.lit(low / 2)) / F.lit(high / 2 - low / 2)
            part = F.least(F.floor(share * ranges), F.lit(ranges - 1))
            place = F.when((v >= low) & (v <= high), F.lit(i * ranges) + part if low < high else F.lit(i * ranges)).otherwise(place)
        parts = values.groupBy(place.alias("place")).agg(
            F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).where("place is not null").collect()
        divided = []
        for i, (_, _, below, wanted) in enumerate(open_ranges):
            for part in sorted((p for p in parts if p.place // ranges == i), key=lambda p: p.place):
                inside = [position for position in wanted if below <= position < below + part.n]
                if inside and part.low == part.high:
                    found.update(dict.fromkeys(inside, part.low))
                elif inside:
                    divided.append((part.low, part.high, below, inside))
                below += part.n
        open_ranges = divided
    return found


def exact_quartiles(values: DataFrame, col: str) -> tuple[float, float, float] | None:
    """q1, median and q3 by linear interpolation; None without values.

    ``values`` is read once for every pass, so it should be stored.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = v.count()
    if not n:
        return None
    places = [(n - 1) * p for p in QUARTILES]
    found = order_statistics(v, "v", {f(place) for place in places for f in (math.floor, math.ceil)})
    return tuple(found[math.floor(p)] + (found[math.ceil(p)] - found[math.floor(p)]) * (p - math.floor(p)) for p in places)


def approx_quartiles(values: DataFrame, col: str, accuracy: int = 10000) -> tuple[float, float, float] | None:
    """q1, median and q3 from Spark's streaming quantile summary; None without values.

    Each returned value is an input value whose rank is within n/accuracy of
    the exact position.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", list(QUARTILES), accuracy)
    found = v.agg(q).first()[0]
    return tuple(found) if found else None


def _fences(quartiles: tuple[float, float, float] | None, whis: float):
    """Quartiles and fences as literals."""
    q1, median, q3 = quartiles or (None,) * 3
    low = high = None
    if quartiles:
        low, high = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
    return [F.lit(x).cast("double") for x in (q1, median, q3, low, high)]


def box_stats(values: DataFrame, col: str, quartiles: tuple[float, float, float] | None, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``col`` given its quartiles."""
    q1, median, q3, low, high = _fences(quartiles, whis)
    x = F.col(col).cast("double")
    inside = (x >= low) & (x <= high)
    stats = values.agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        F.count_if((x < low) | (x > high)).cast("bigint").alias("outlier_count"),
    )
    return stats.select(
        q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        "lower_whisker", "upper_whisker",
        F.coalesce("outlier_count", F.lit(0).cast("bigint")).alias("outlier_count"),
    )


def outliers(values: DataFrame, col: str, quartiles: tuple[float, float, float] | None, whis: float = 1.5) -> DataFrame:
    """Rows of ``values`` strictly outside the fences, with side 'low' or 'high'."""
    _, _, _, low, high = _fences(quartiles, whis)
    x = F.col(col).cast("double")
    side = F.when(x < low, F.lit("low")).when(x > high, F.lit("high"))
    return values.withColumn("side", side).where(F.col("side").isNotNull())


def equal_width_histogram(values: DataFrame, value_col: str, keys: list[str], bins: int = 20) -> DataFrame:
    """Counts of ``value_col`` in ``bins`` equal-width bins per key group.

    Each group spans its own minimum to maximum (widened by 0.5 each way when
    they are equal).  Bins are half-open except the last, which also holds the
    maximum.  Every bin appears, empty ones with count 0.
    """
    x = F.col(value_col).cast("double")
    bounds = values.groupBy(*keys).agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    # Bin index from the value's offset, clamped so the maximum falls in the last bin.
    index = F.least(F.floor((x - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    counted = (values.join(bounds, keys).where(x.isNotNull())
               .groupBy(*keys, index.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (grid.join(counted, [*keys, "bin"], "left")
            .select(*keys, "bin",
                    (F.col("lo") + F.col("bin") * w).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.col("hi"))
                    .otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


__all__ = ["exact_quartiles", "approx_quartiles", "box_stats", "outliers", "equal_width_histogram",
           "BOX_COLUMNS"]
