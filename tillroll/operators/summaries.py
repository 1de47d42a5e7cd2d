"""Per customer, product and invoice summaries of the consolidated lines.

Gross summaries follow the summary report: positive measures, repeated lines
counted, and a "total price" that adds unit prices without weighting by
quantity.  Net summaries follow the SQL summaries: repeats removed, signs kept,
sales = price * quantity in exact decimal.

Distinct invoice counts are planned by Spark as a two-level aggregation (first
by key and invoice, then by key), so a customer with a large share of all
invoices is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import line_revenue


def _units():
    return F.sum("quantity").cast("bigint").alias("total_quantity")


def _sales():
    return F.sum(line_revenue()).alias("total_sales")


def _invoices(name):
    return F.count_distinct("invoice").cast("bigint").alias(name)


def gross_customer_summary(gross: DataFrame) -> DataFrame:
    return gross.groupBy("customer_id").agg(
        _units(), F.sum("price").alias("total_price"), _invoices("num_transactions"))


def gross_item_summary(gross: DataFrame) -> DataFrame:
    avg_price = (F.sum("price").cast("double") / F.count(F.lit(1))).alias("avg_price")
    return gross.groupBy("stock_code").agg(_units(), avg_price)


def gross_invoice_summary(gross: DataFrame) -> DataFrame:
    return gross.groupBy("invoice").agg(_units(), F.sum("price").alias("total_price"))


def net_customer_summary(net: DataFrame) -> DataFrame:
    return net.groupBy("customer_id").agg(_invoices("total_transactions"), _units(), _sales())


def net_item_summary(net: DataFrame) -> DataFrame:
    return net.groupBy("stock_code").agg(_invoices("total_transactions"), _units(), _sales())


def net_invoice_summary(net: DataFrame) -> DataFrame:
    return net.groupBy("invoice").agg(
        F.min("invoice_date_raw").alias("invoice_date_raw"),
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        _units(),
        _sales(),
    )


def approx_customer_summary(net: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Net customer summary with a HyperLogLog++ estimate of distinct invoices.

    Avoids the second shuffle of the exact distinct count; units and sales stay
    exact.  With ``rsd=0.02`` nearly all estimates fall within 5% and the
    estimate is never below 1.
    """
    estimate = F.greatest(F.approx_count_distinct("invoice", rsd), F.lit(1)).cast("bigint")
    return net.groupBy("customer_id").agg(estimate.alias("total_transactions"), _units(), _sales())


def country_sales_summary(net: DataFrame) -> DataFrame:
    """Sales per country; letter case and surrounding spaces do not tell countries apart."""
    edges = r"^[\s\u00A0]+|[\s\u00A0]+$"
    name = F.regexp_replace(F.lower("country"), edges, "")
    named = net.withColumn("country", F.when(name != "", name))
    return named.groupBy("country").agg(_invoices("total_transactions"), _units(), _sales())


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Share of each product's lines and units that are returns (negative quantity)."""
    returned, units = F.col("quantity") < 0, F.abs("quantity")
    counts = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(returned).alias("return_line_count"),
        F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("unit_count"),
        F.coalesce(F.sum(F.when(returned, units)), F.lit(0)).cast("bigint").alias("return_unit_count"))
    return counts.withColumns({
        "return_line_share": F.col("return_line_count") / F.col("line_count"),
        "return_unit_share": F.try_divide("return_unit_count", "unit_count").cast("double")})
