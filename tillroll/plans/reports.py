"""Summary reports: gross and net summaries, rankings, slices and box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import consolidate as C
from tillroll.operators import distribution as D
from tillroll.operators import rankings as R
from tillroll.operators import summaries as S
from tillroll.plans.consolidation import DATED_LINES_SQL, GROSS_LINES_SQL, NET_LINES_SQL, RAW_LINES_SQL
from tillroll.session import stored
from tillroll.sources.catalog import create_table_as, new_database, row_count_frame
from tillroll.sources.retail import load_inputs


def _gross(spark, folder):
    return C.gross_lines(load_inputs(spark, folder))


def _net(spark, folder):
    return C.net_lines(load_inputs(spark, folder))


def gross_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.gross_customer_summary(_gross(spark, folder))


def gross_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.gross_item_summary(_gross(spark, folder))


def gross_invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.gross_invoice_summary(_gross(spark, folder))


def net_customer_summary(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The summary, created once as table ``customer_summary`` in ``database`` (a fresh one when omitted)."""
    return create_table_as(S.net_customer_summary(_net(spark, folder)), "customer_summary", database or new_database(spark, "retail_sql"))


def net_item_summary(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The summary, created once as table ``item_summary`` in ``database`` (a fresh one when omitted)."""
    return create_table_as(S.net_item_summary(_net(spark, folder)), "item_summary", database or new_database(spark, "retail_sql"))


def net_invoice_summary(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The summary, created once as table ``transaction_summary`` in ``database`` (a fresh one when omitted)."""
    return create_table_as(S.net_invoice_summary(_net(spark, folder)), "transaction_summary", database or new_database(spark, "retail_sql"))


def country_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, units and sales value per country, for regional reports."""
    return S.country_sales_summary(_net(spark, folder))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product comes back, over all exported lines that match a product."""
    inputs = load_inputs(spark, folder)
    return S.product_return_rates(C.join_products(C.raw_lines(inputs), inputs.products))


def first_ten_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_n_by_key(S.gross_customer_summary(_gross(spark, folder)), "customer_id")


def first_ten_items(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_n_by_key(S.gross_item_summary(_gross(spark, folder)), "stock_code")


def first_ten_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_n_by_key(S.gross_invoice_summary(_gross(spark, folder)), "invoice")


def top_products_by_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's product list: ten products with the most units on dated lines."""
    return R.top_products_by_demand(C.dated_lines(load_inputs(spark, folder)))


def approx_top_products_by_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Top products for very large inputs.

    Per-product unit totals are a combinable sum, so partial aggregation
    shrinks each task's lines to one row per product before the shuffle; the
    totals are therefore exact (zero count error) at no extra cost, and the
    top-k merge moves only k rows per partition.
    """
    return R.top_products_by_demand(C.dated_lines(load_inputs(spark, folder)))


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_customers_by_sales(S.net_customer_summary(_net(spark, folder)))


def top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_items_by_quantity(S.net_item_summary(_net(spark, folder)))


def top_items_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_items_by_sales(S.net_item_summary(_net(spark, folder)))


def top_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_sales_share(R.top_items_by_sales(S.net_item_summary(_net(spark, folder))))


def approx_customer_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_customer_summary(_net(spark, folder))


def _invoice_sales(spark, folder):
    """Sales per invoice, stored, as box statistics read them several times."""
    return stored(S.net_invoice_summary(_net(spark, folder)).select("invoice", "total_sales"), "invoice-sales")


def sales_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of sales per invoice."""
    sales = _invoice_sales(spark, folder)
    return D.box_stats(sales, "total_sales", D.exact_quartiles(sales, "total_sales"))


def approx_sales_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics from approximate quartiles (rank error at most n/10000)."""
    sales = _invoice_sales(spark, folder)
    return D.box_stats(sales, "total_sales", D.approx_quartiles(sales, "total_sales"))


def sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose sales fall strictly outside the box-plot fences."""
    sales = _invoice_sales(spark, folder)
    return D.outliers(sales, "total_sales", D.exact_quartiles(sales, "total_sales"))


def summary_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summary report: gross lines, three summaries and their first-ten slices.

    Gross lines are computed once and persisted; each result is materialised
    and counted.  Returns one row per result with its row count.
    """
    gross = _gross(spark, folder).persist()
    customers = S.gross_customer_summary(gross).persist()
    items = S.gross_item_summary(gross).persist()
    invoices = S.gross_invoice_summary(gross).persist()
    results = [
        ("gross_lines", gross),
        ("gross_customer_summary", customers),
        ("gross_item_summary", items),
        ("gross_invoice_summary", invoices),
        ("first_ten_customers", R.first_n_by_key(customers, "customer_id")),
        ("first_ten_items", R.first_n_by_key(items, "stock_code")),
        ("first_ten_invoices", R.first_n_by_key(invoices, "invoice")),
    ]
    counts = [(name, df.count()) for name, df in results]
    for df in (invoices, items, customers, gross):
        df.unpersist()
    return row_count_frame(spark, counts, "result")


# Reference SQL (DuckDB) for the report queries, over the four inputs
# registered as views under their table names.  Used by the tests.

GROSS_CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS DECIMAL(24,4)) AS total_price,
       CAST(count(DISTINCT invoice) AS BIGINT) AS num_transactions
FROM ({GROSS_LINES_SQL}) g GROUP BY customer_id
"""

GROSS_ITEM_SUMMARY_SQL = f"""
SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM ({GROSS_LINES_SQL}) g GROUP BY stock_code
"""

GROSS_INVOICE_SUMMARY_SQL = f"""
SELECT invoice, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) AS DECIMAL(24,4)) AS total_price
FROM ({GROSS_LINES_SQL}) g GROUP BY invoice
"""

NET_CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_sales
FROM ({NET_LINES_SQL}) n GROUP BY customer_id
"""

COUNTRY_SALES_SUMMARY_SQL = f"""
SELECT nullif(regexp_replace(lower(country), '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g'), '') AS country,
       CAST(count(DISTINCT invoice) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_sales
FROM ({NET_LINES_SQL}) n GROUP BY 1
"""

PRODUCT_RETURN_RATES_SQL = f"""
SELECT *, return_line_count / line_count AS return_line_share,
       return_unit_count / nullif(unit_count, 0) AS return_unit_share
FROM (SELECT l.stock_code, count(*) AS line_count, count(*) FILTER (WHERE quantity < 0) AS return_line_count,
             CAST(coalesce(sum(abs(quantity)), 0) AS BIGINT) AS unit_count,
             CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS return_unit_count
      FROM ({RAW_LINES_SQL}) l JOIN product_info p ON l.stock_code = p.stock_code GROUP BY l.stock_code) t
"""

NET_ITEM_SUMMARY_SQL = f"""
SELECT stock_code, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_sales
FROM ({NET_LINES_SQL}) n GROUP BY stock_code
"""

NET_INVOICE_SUMMARY_SQL = f"""
SELECT invoice, min(invoice_date_raw) AS invoice_date_raw, CAST(count(*) AS BIGINT) AS item_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_sales
FROM ({NET_LINES_SQL}) n GROUP BY invoice
"""


def _first_ten_sql(summary_sql: str, key: str) -> str:
    return f"""
SELECT *, CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS position
FROM ({summary_sql}) s ORDER BY {key} LIMIT 10
"""


FIRST_TEN_CUSTOMERS_SQL = _first_ten_sql(GROSS_CUSTOMER_SUMMARY_SQL, "customer_id")
FIRST_TEN_ITEMS_SQL = _first_ten_sql(GROSS_ITEM_SUMMARY_SQL, "stock_code")
FIRST_TEN_INVOICES_SQL = _first_ten_sql(GROSS_INVOICE_SUMMARY_SQL, "invoice")

TOP_PRODUCTS_BY_DEMAND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS rank,
       stock_code, total_quantity
FROM (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM ({DATED_LINES_SQL}) d GROUP BY stock_code) t
ORDER BY total_quantity DESC, stock_code LIMIT 10
"""


def _top_sql(summary_sql: str, order: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, *
FROM ({summary_sql}) s ORDER BY {order} LIMIT 10
"""


TOP_CUSTOMERS_BY_SALES_SQL = _top_sql(NET_CUSTOMER_SUMMARY_SQL, "total_sales DESC, customer_id")
TOP_ITEMS_BY_QUANTITY_SQL = _top_sql(NET_ITEM_SUMMARY_SQL, "total_quantity DESC, stock_code")
TOP_ITEMS_BY_SALES_SQL = _top_sql(NET_ITEM_SUMMARY_SQL, "total_sales DESC, stock_code")

TOP_SALES_SHARE_SQL = f"""
SELECT stock_code, total_sales,
       CAST(round(100 * total_sales / nullif(sum(total_sales) OVER (), 0), 1) AS DOUBLE) AS percent
FROM ({TOP_ITEMS_BY_SALES_SQL}) t
"""

_INVOICE_SALES_SQL = f"SELECT invoice, total_sales FROM ({NET_INVOICE_SUMMARY_SQL}) i"

_QUARTILES_SQL = f"""
SELECT quantile_cont(CAST(total_sales AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(total_sales AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(total_sales AS DOUBLE), 0.75) AS q3
FROM ({_INVOICE_SALES_SQL}) s
"""

SALES_BOX_STATS_SQL = f"""
WITH s AS ({_INVOICE_SALES_SQL}), q AS ({_QUARTILES_SQL}),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3,
       min(CAST(s.total_sales AS DOUBLE)) FILTER (WHERE s.total_sales >= f.lo AND s.total_sales <= f.hi) AS lower_whisker,
       max(CAST(s.total_sales AS DOUBLE)) FILTER (WHERE s.total_sales >= f.lo AND s.total_sales <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE s.total_sales < f.lo OR s.total_sales > f.hi) AS BIGINT) AS outlier_count
FROM f LEFT JOIN s ON TRUE GROUP BY f.q1, f.median, f.q3
"""

SALES_OUTLIERS_SQL = f"""
WITH s AS ({_INVOICE_SALES_SQL}), q AS ({_QUARTILES_SQL}),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT s.invoice, s.total_sales,
       CASE WHEN CAST(s.total_sales AS DOUBLE) < f.lo THEN 'low' ELSE 'high' END AS side
FROM s, f WHERE CAST(s.total_sales AS DOUBLE) < f.lo OR CAST(s.total_sales AS DOUBLE) > f.hi
"""

SUMMARY_REPORT_JOB_SQL = f"""
SELECT 'gross_lines' AS result, CAST(count(*) AS BIGINT) AS row_count FROM ({GROSS_LINES_SQL}) g
UNION ALL SELECT 'gross_customer_summary', CAST(count(*) AS BIGINT) FROM ({GROSS_CUSTOMER_SUMMARY_SQL}) c
UNION ALL SELECT 'gross_item_summary', CAST(count(*) AS BIGINT) FROM ({GROSS_ITEM_SUMMARY_SQL}) i
UNION ALL SELECT 'gross_invoice_summary', CAST(count(*) AS BIGINT) FROM ({GROSS_INVOICE_SUMMARY_SQL}) v
UNION ALL SELECT 'first_ten_customers', CAST(count(*) AS BIGINT) FROM ({FIRST_TEN_CUSTOMERS_SQL}) a
UNION ALL SELECT 'first_ten_items', CAST(count(*) AS BIGINT) FROM ({FIRST_TEN_ITEMS_SQL}) b
UNION ALL SELECT 'first_ten_invoices', CAST(count(*) AS BIGINT) FROM ({FIRST_TEN_INVOICES_SQL}) d
"""
