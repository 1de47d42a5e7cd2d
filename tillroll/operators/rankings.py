"""Top-k lists and first-n slices.

Ranked lists use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition; the full table is never
sorted.  Ties always break on the ascending key so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column first.

    The numbering window runs over the k kept rows only.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_products_by_demand(dated: DataFrame, k: int = 10) -> DataFrame:
    """Products with the most units over dated lines; ties to the smaller code."""
    totals = dated.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return top_products(totals, k)


def top_products(totals: DataFrame, k: int = 10) -> DataFrame:
    return top_k(totals, [F.desc("total_quantity"), F.asc("stock_code")], k)


def top_customers_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, [F.desc("total_sales"), F.asc("customer_id")], k)


def top_items_by_quantity(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, [F.desc("total_quantity"), F.asc("stock_code")], k)


def top_items_by_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, [F.desc("total_sales"), F.asc("stock_code")], k)


def top_sales_share(top_items: DataFrame) -> DataFrame:
    """Each listed product's percent of the listed products' combined sales.

    Rounded half up to one decimal; null for every row when the total is zero.
    The window spans only the already-limited list.
    """
    total = F.sum("total_sales").over(Window.partitionBy())
    share = F.try_divide(F.col("total_sales") * F.lit(100), F.nullif(total, F.lit(0)))
    return top_items.select(
        "stock_code", "total_sales", F.round(share, 1).cast("double").alias("percent"))


def first_n_by_key(summary: DataFrame, key: str, n: int = 10, position_col: str = "position") -> DataFrame:
    """The ``n`` rows with the smallest keys, numbered in key order."""
    ranked = top_k(summary, [F.asc(key)], n, rank_col=position_col)
    return ranked.select(*summary.columns, position_col)


def best_line_per_product(lines: DataFrame) -> DataFrame:
    """Each product's highest-revenue line.

    ``max_by`` keeps one struct per product in the aggregation buffer, so
    partial aggregation collapses a popular product's lines before the shuffle.
    """
    value_cols = [c for c in lines.columns if c != "stock_code"]
    best = lines.groupBy("stock_code").agg(
        F.max_by(F.struct(*value_cols), F.col("revenue")).alias("_best"))
    return best.select("stock_code", *[F.col(f"_best.{c}").alias(c) for c in value_cols])
