"""Dates for invoices whose date text is ambiguous or unreadable, taken from their neighbours.

Invoice numbers rise with time, so the certain dates just before and after an
invoice, in number order, tell when it was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import DATE_LAYOUTS, read_layout
from tillroll.operators.ordering import with_position
from tillroll.session import stored

NEIGHBOURS = 5
BLOCK = 100_000  # rows that one window sorts, more than NEIGHBOURS


def number_order(invoice: str) -> list[Column]:
    """Sorts texts by the number their digits form, however long; a text without digits counts as 0."""
    digits = F.coalesce(F.regexp_replace(F.regexp_replace(invoice, "[^0-9]", ""), "^0+", ""), F.lit(""))
    return [F.length(digits), digits]


def repaired_invoice_dates(lines: DataFrame) -> DataFrame:
    """One row per invoice and date text, with the date it most likely means."""
    readings = F.array_distinct(F.array_compact(F.array(*[
        read_layout("invoice_date_raw", pattern, shape) for pattern, shape in DATE_LAYOUTS])))
    pairs = lines.select("invoice", "invoice_date_raw").distinct().withColumn("_readings", readings)
    order = [*number_order("invoice"), F.asc_nulls_first("invoice"), F.asc_nulls_first("invoice_date_raw")]
    numbered = with_position(pairs, order).withColumns({
        "_certain": F.size("_readings") == 1, "_block": F.floor(F.col("position") / BLOCK)})

    # How many certain dates there are up to each pair: counted per block, then within it.
    blocks = numbered.groupBy("_block").agg(F.count_if("_certain").alias("_n"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.count_if("_certain").over(Window.partitionBy("_block").orderBy("position"))
    counted = stored(numbered.join(offsets, "_block").select(
        "invoice", "invoice_date_raw", "_readings", "_certain", (F.col("_offset") + within).alias("_seen")), "invoice-dates")

    expected = _expected_dates(counted.where("_certain").select("_seen", F.get("_readings", F.lit(0)).alias("_date")))
    placed = counted.join(expected, "_seen", "left").withColumn(
        "expected_date", F.when(F.col("_certain"), F.col("_among_others")).otherwise(F.col("_between")))
    first, second = F.get("_readings", F.lit(0)), F.get("_readings", F.lit(1))

    def distance(date: Column) -> Column:
        return F.abs(F.datediff(date, "expected_date"))

    return placed.select(
        "invoice", "invoice_date_raw", F.size("_readings").alias("reading_count"), "expected_date",
        F.when(distance(second) < distance(first), second).otherwise(F.coalesce(first, "expected_date")).alias("invoice_date"))


def _expected_dates(certain: DataFrame) -> DataFrame:
    """The middle date around each certain one, without it, and around the gap that follows it.

    Dates near a block's edge are copied into the next block, so that blocks are
    sorted apart from each other.  Number 0 stands for the gap before the first.
    """
    start = certain.sparkSession.range(1).select(F.col("id").alias("_seen"), F.lit(None).cast("date").alias("_date"))
    block = F.floor(F.col("_seen") / BLOCK)
    reach = [F.floor((F.col("_seen") + shift) / BLOCK) for shift in (-NEIGHBOURS, 0, NEIGHBOURS)]
    copied = certain.unionByName(start).withColumn("_block", F.explode(F.array_distinct(F.array(*reach))))
    order = Window.partitionBy("_block").orderBy("_seen")

    def dates(first: int, last: int) -> Column:
        return F.collect_list("_date").over(order.rowsBetween(first, last))

    def middle(before: Column) -> Column:
        around = F.array_sort(F.concat(before, dates(1, NEIGHBOURS)))
        return F.get(around, F.floor((F.size(around) - 1) / 2).cast("int"))

    return copied.select("_seen", "_block", middle(dates(-NEIGHBOURS, -1)).alias("_among_others"),
                         middle(dates(1 - NEIGHBOURS, 0)).alias("_between")).where(F.col("_block") == block).drop("_block")
