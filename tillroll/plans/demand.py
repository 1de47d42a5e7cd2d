"""Weekly demand queries: weekly totals, modal weeks, product panels, folds, correlograms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date_multi, parse_date_strict
from tillroll.operators import autocorrelation as AC
from tillroll.operators import consolidate as C
from tillroll.operators import rankings as R
from tillroll.operators import summaries as S
from tillroll.operators import timeseries as TS
from tillroll.operators.demand_model import shared_forecasts
from tillroll.operators.level_shifts import level_shifts
from tillroll.plans.consolidation import DATED_LINES_SQL, PARSED_DATE_SQL
from tillroll.plans.reports import NET_INVOICE_SUMMARY_SQL, TOP_PRODUCTS_BY_DEMAND_SQL
from tillroll.session import stored
from tillroll.sources.retail import RetailInputs, load_inputs


def week_totals(inputs: RetailInputs) -> DataFrame:
    """Totals per week and product, stored: the one pass over the lines that all weekly results share."""
    return stored(TS.week_code_totals(C.dated_lines(inputs)), "week-totals")


def demand_frames(inputs: RetailInputs) -> dict[str, DataFrame]:
    """Week totals per product, weekly demand, the top-product list and the modal weeks."""
    totals = week_totals(inputs)
    weekly = TS.weeks_from_code_totals(totals)
    top = R.top_products(TS.product_totals(totals))
    return {"totals": totals, "weekly": weekly, "top": top, "modal": TS.modal_weeks(weekly, top)}


def default_code(top: DataFrame) -> Column:
    """The rank-1 product code, as a scalar subquery."""
    return top.where(F.col("rank") == 1).select("stock_code").scalar()


def history_of(modal: DataFrame, code: Column | str) -> DataFrame:
    """Modal-week rows of one product code (exact text), weeks left irregular."""
    code = F.lit(code) if isinstance(code, str) else code
    return modal.where(F.col("stock_code") == code)


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue and units over all products with the week's modal product."""
    return TS.weekly_demand(C.dated_lines(load_inputs(spark, folder)))


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per calendar month over all products, for seasonal charts."""
    return TS.monthly_demand(C.dated_lines(load_inputs(spark, folder)))


def modal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose modal product is one of the ten best sellers."""
    return demand_frames(load_inputs(spark, folder))["modal"]


def selected_product_history(spark: SparkSession, folder: str, code: str | None = None) -> DataFrame:
    """Modal-week history of one top product (default: the best seller)."""
    frames = demand_frames(load_inputs(spark, folder))
    return history_of(frames["modal"], code if code is not None else default_code(frames["top"]))


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly invoice sums, reading invoice dates in the single 'd-M-yyyy' layout."""
    invoices = S.net_invoice_summary(C.net_lines(load_inputs(spark, folder)))
    return TS.weekly_invoice_sales(invoices, parse_date_strict("invoice_date_raw"))


def weekly_sales_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly invoice sums, reading invoice dates under all six layouts."""
    invoices = S.net_invoice_summary(C.net_lines(load_inputs(spark, folder)))
    return TS.weekly_invoice_sales(invoices, parse_date_multi("invoice_date_raw"))


def product_week_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free weekly units and revenue for every product, one common last week."""
    return TS.product_week_panel(week_totals(load_inputs(spark, folder)))


def demand_level_shifts(spark: SparkSession, folder: str, last_week: date = date(2023, 12, 24),
                        min_weeks: int = 15) -> DataFrame:
    """When each product's weekly demand changed level most, to choose the history that its forecast learns from.

    Weeks after ``last_week`` are left out, as mistyped dates lie there.  Each side
    of the change has ``min_weeks`` weeks at least.
    """
    panel = TS.product_week_panel(week_totals(load_inputs(spark, folder)))
    return level_shifts(panel.where(F.col("week") <= F.lit(last_week)), min_weeks)


def demand_model_job(spark: SparkSession, folder: str, origin: date = date(2022, 9, 4)) -> DataFrame:
    """Fifteen weeks of units for every product from one shared model, beside the weeks held back."""
    return shared_forecasts(TS.product_week_panel(week_totals(load_inputs(spark, folder))), origin)


def top_product_week_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The product panel restricted to the ten best sellers."""
    frames = demand_frames(load_inputs(spark, folder))
    top = F.broadcast(frames["top"].select("stock_code"))  # ten codes
    return TS.product_week_panel(frames["totals"]).join(top, "stock_code", "left_semi")


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five expanding train/test folds over the distinct modal weeks."""
    return TS.time_series_folds(modal_weeks(spark, folder))


def acf_modal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation of modal-week units with its 95% band."""
    cg = AC.correlogram(modal_weeks(spark, folder), "quantity")
    return cg.select("lag", "acf", F.col("acf_band").alias("band"))


def pacf_modal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Partial autocorrelation of modal-week units with its 95% band."""
    cg = AC.correlogram(modal_weeks(spark, folder), "quantity")
    return cg.select("lag", "pacf", F.col("pacf_band").alias("band"))


def product_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """ACF and PACF of every product's gap-free weekly units."""
    return AC.correlogram(product_week_panel(spark, folder), "quantity", keys=["stock_code"])


# Reference SQL (DuckDB) for the demand queries, over the four inputs
# registered as views under their table names.  Used by the tests.

def _week_sql(d: str) -> str:
    return f"CAST(date_trunc('week', {d}) + INTERVAL 6 DAY AS DATE)"


WEEKLY_DEMAND_SQL = f"""
WITH d AS ({DATED_LINES_SQL}),
w AS (SELECT {_week_sql('invoice_date')} AS week, stock_code, count(*) AS n,
             min(invoice_date) AS first_day, sum(revenue) AS r, sum(quantity) AS q
      FROM d GROUP BY 1, 2),
m AS (SELECT week, stock_code,
             row_number() OVER (PARTITION BY week ORDER BY n DESC, first_day, stock_code) AS rn FROM w),
wk AS (SELECT week, sum(r) AS revenue, sum(q) AS quantity FROM w GROUP BY week),
cal AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM wk)
SELECT cal.week, m.stock_code, CAST(coalesce(wk.revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(wk.quantity, 0) AS BIGINT) AS quantity
FROM cal LEFT JOIN wk ON wk.week = cal.week LEFT JOIN m ON m.week = cal.week AND m.rn = 1
"""

MODAL_WEEKS_SQL = f"""
SELECT week, stock_code, revenue, quantity FROM ({WEEKLY_DEMAND_SQL}) w
WHERE stock_code IN (SELECT stock_code FROM ({TOP_PRODUCTS_BY_DEMAND_SQL}) t)
"""

SELECTED_PRODUCT_HISTORY_SQL = f"""
SELECT * FROM ({MODAL_WEEKS_SQL}) m
WHERE stock_code = (SELECT stock_code FROM ({TOP_PRODUCTS_BY_DEMAND_SQL}) t WHERE rank = 1)
"""


def _weekly_sales_sql(date_sql: str) -> str:
    return f"""
WITH i AS (SELECT *, {_week_sql(date_sql)} AS week FROM ({NET_INVOICE_SUMMARY_SQL}) s),
k AS (SELECT week, sum(item_count) AS item_count, sum(total_quantity) AS total_quantity,
             sum(total_sales) AS total_sales FROM i WHERE week IS NOT NULL GROUP BY week),
cal AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM k)
SELECT cal.week, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count,
       CAST(coalesce(total_quantity, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(total_sales, 0) AS DECIMAL(38,4)) AS total_sales
FROM cal LEFT JOIN k ON k.week = cal.week
"""


WEEKLY_SALES_SQL = _weekly_sales_sql(
    "CASE WHEN regexp_full_match(invoice_date_raw, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
    "THEN CAST(try_strptime(invoice_date_raw, '%d-%m-%Y') AS DATE) END")

WEEKLY_SALES_ALL_LAYOUTS_SQL = _weekly_sales_sql(PARSED_DATE_SQL.format(t="invoice_date_raw"))

PRODUCT_WEEK_PANEL_SQL = f"""
WITH d AS ({DATED_LINES_SQL}),
pw AS (SELECT stock_code, {_week_sql('invoice_date')} AS week, sum(quantity) AS q, sum(revenue) AS r
       FROM d GROUP BY 1, 2),
b AS (SELECT stock_code, min(week) AS first_week FROM pw GROUP BY 1),
l AS (SELECT max(week) AS last_week FROM pw),
cal AS (SELECT b.stock_code,
               CAST(unnest(generate_series(b.first_week, l.last_week, INTERVAL 7 DAY)) AS DATE) AS week
        FROM b CROSS JOIN l)
SELECT cal.stock_code, cal.week, CAST(coalesce(pw.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(pw.r, 0) AS DECIMAL(38,4)) AS revenue
FROM cal LEFT JOIN pw ON pw.stock_code = cal.stock_code AND pw.week = cal.week
"""

TOP_PRODUCT_WEEK_PANEL_SQL = f"""
SELECT * FROM ({PRODUCT_WEEK_PANEL_SQL}) p
WHERE stock_code IN (SELECT stock_code FROM ({TOP_PRODUCTS_BY_DEMAND_SQL}) t)
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH w AS (SELECT DISTINCT week FROM ({MODAL_WEEKS_SQL}) m),
p AS (SELECT week, row_number() OVER (ORDER BY week) - 1 AS pos, count(*) OVER () AS n FROM w),
f AS (SELECT unnest(range(5)) AS fold)
SELECT CAST(fold AS INTEGER) AS fold, week,
       CASE WHEN pos < n - (5 - fold) * (n // 6) THEN 'train' ELSE 'test' END AS role
FROM p CROSS JOIN f WHERE n >= 6 AND pos < n - (4 - fold) * (n // 6)
"""

ACF_MODAL_WEEKS_SQL = f"""
WITH x AS (SELECT row_number() OVER (ORDER BY week) - 1 AS t, CAST(quantity AS DOUBLE) AS v
           FROM ({MODAL_WEEKS_SQL}) m),
s AS (SELECT count(*) AS n, avg(v) AS mu FROM x),
d AS (SELECT t, v - mu AS e FROM x CROSS JOIN s),
den AS (SELECT nullif(sum(e * e), 0) AS dd FROM d),
lags AS (SELECT unnest(range(0, (SELECT n FROM s) // 2)) AS k),
r AS (SELECT k, sum(a.e * b.e) / (SELECT dd FROM den) AS acf
      FROM lags JOIN d a ON TRUE JOIN d b ON b.t = a.t + k GROUP BY k)
SELECT CAST(k AS INTEGER) AS lag,
       CASE WHEN k = 0 THEN 1.0 ELSE acf END AS acf,
       CASE WHEN k = 0 THEN NULL ELSE 1.959964 * sqrt((1 + 2 * (sum(acf * acf) OVER (
            ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1)) / (SELECT n FROM s)) END AS band
FROM r
"""

MONTHLY_DEMAND_SQL = f"""
WITH m AS (SELECT date_trunc('month', invoice_date) AS start, sum(revenue) AS revenue, sum(quantity) AS quantity
           FROM ({DATED_LINES_SQL}) l GROUP BY 1),
span AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM m)
SELECT last_day(CAST(span.start AS DATE)) AS month, CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(quantity, 0) AS BIGINT) AS quantity
FROM span LEFT JOIN m ON span.start = m.start
"""
