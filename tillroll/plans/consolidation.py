"""Line-table queries: unions, consolidations, audits and ordered listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import consolidate as C
from tillroll.operators.date_repair import repaired_invoice_dates
from tillroll.operators.ordering import with_position
from tillroll.operators.rankings import best_line_per_product as best_lines
from tillroll.operators.rankings import top_k
from tillroll.sources.catalog import create_table_as, new_database, save_table
from tillroll.sources.csv import load_csv_inputs
from tillroll.sources.retail import load_inputs

GROSS_TABLE = "gross_lines"
FACT_TABLE = "sales_facts"
NET_TABLE = "transaction_customer_data_customer_demographics_product"
BEST_LINE_COLUMNS = ["stock_code", "invoice", "quantity", "price", "revenue", "invoice_date_raw",
                     "customer_id", "description"]


def raw_lines_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports appended; every row and every repeat kept."""
    return C.raw_lines(load_inputs(spark, folder))


def raw_lines_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw line of both exports once."""
    return C.raw_lines_distinct(load_inputs(spark, folder))


def gross_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Gross line table, stored as table ``gross_lines`` (replacing an older one)."""
    return save_table(C.gross_lines(load_inputs(spark, folder)), GROSS_TABLE)


def gross_lines_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Gross line table over a folder of CSV exports."""
    return C.gross_lines(load_csv_inputs(spark, folder))


def invoice_date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct invoice date text reads under the six-layout rule."""
    return C.invoice_date_parse_audit(load_inputs(spark, folder))


def dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated lines with parsed dates, unreadable dates dropped."""
    return C.dated_lines(load_inputs(spark, folder))


def net_lines(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Deduplicated star-joined line table, created once as a stored table.

    The table is created in ``database`` (a fresh database when omitted);
    creating it where it already exists fails.
    """
    database = database or new_database(spark, "retail_sql")
    return create_table_as(C.net_lines(load_inputs(spark, folder)), NET_TABLE, database)


def consolidation_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.consolidation_row_counts(load_inputs(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return C.rejected_lines(load_inputs(spark, folder))


def negative_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.negative_value_counts(load_inputs(spark, folder))


def export_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much the two exports overlap each month, which gross figures count twice."""
    return C.export_overlap_audit(load_inputs(spark, folder))


def sales_fact_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """All sales as table ``sales_facts``, which overlapping exports and repeated dimension rows don't inflate."""
    return save_table(C.sales_facts(load_inputs(spark, folder)), FACT_TABLE)


def invoice_date_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """A date for every invoice, judged by its neighbours where the text is ambiguous or unreadable."""
    return repaired_invoice_dates(C.raw_lines(load_inputs(spark, folder)))


def tie_order(lines: DataFrame, key: str) -> list[Column]:
    """The other columns, so that lines with one frequent key value are sorted in several tasks."""
    return [F.asc(c) for c in lines.columns if c != key]


def lines_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gross lines numbered from highest to lowest revenue."""
    gross = C.gross_lines(load_inputs(spark, folder))
    numbered = with_position(gross, [F.desc("revenue"), *tie_order(gross, "revenue")])
    return numbered.select("position", *C.GROSS_COLUMNS)


def lines_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lines numbered from earliest to latest invoice date."""
    dated = C.dated_lines(load_inputs(spark, folder))
    numbered = with_position(dated, [F.asc("invoice_date"), *tie_order(dated, "invoice_date")])
    return numbered.select("position", *C.DATED_COLUMNS)


def _best_lines(spark: SparkSession, folder: str) -> DataFrame:
    return best_lines(C.positive_lines(load_inputs(spark, folder))).select(BEST_LINE_COLUMNS)


def best_line_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's highest-revenue exported line (guest lines included)."""
    return _best_lines(spark, folder)


def top_best_lines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products whose best line earned the most."""
    return top_k(_best_lines(spark, folder), [F.desc("revenue"), F.asc("stock_code")], k)


# Reference SQL (DuckDB) stating what the line-table queries return, with the
# four inputs registered as views under their table names.  Used by the tests.

RAW_LINES_SQL = """
SELECT invoice, stock_code, quantity, invoice_date_raw, price, customer_id FROM retail_txn_01
UNION ALL
SELECT invoice, stock_code, quantity, invoice_date_raw, price, customer_id FROM retail_txn_02
"""

# The six-layout invoice date rule, each layout guarded by its exact shape.
PARSED_DATE_SQL = """CAST(COALESCE(
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN try_strptime({t}, '%d %B %Y') END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y') END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%d-%m-%Y') END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({t}, '%m-%d-%Y') END
) AS DATE)"""

LAYOUT_INDEX_SQL = """CAST(CASE
  WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') AND try_strptime({t}, '%d %B %Y') IS NOT NULL THEN 0
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL THEN 1
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({t}, '%d/%m/%Y') IS NOT NULL THEN 2
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL THEN 3
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime({t}, '%d-%m-%Y') IS NOT NULL THEN 4
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime({t}, '%m-%d-%Y') IS NOT NULL THEN 5
END AS INTEGER)"""

RAW_LINES_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({RAW_LINES_SQL}) u"

GROSS_LINES_SQL = f"""
SELECT l.invoice, l.stock_code, coalesce(p.description, 'unknown') AS description,
       abs(l.quantity) AS quantity, abs(l.price) AS price,
       CAST(abs(l.quantity) * abs(l.price) AS DECIMAL(35,4)) AS revenue,
       l.invoice_date_raw, l.customer_id, c.country
FROM ({RAW_LINES_SQL}) l
JOIN product_info p ON l.stock_code = p.stock_code
JOIN customer_demo c ON l.customer_id = c.customer_id
"""

DATED_LINES_SQL = f"""
SELECT l.customer_id, c.country, l.stock_code, p.description,
       abs(l.quantity) AS quantity, abs(l.price) AS price,
       CAST(abs(l.quantity) * abs(l.price) AS DECIMAL(35,4)) AS revenue,
       {PARSED_DATE_SQL.format(t='l.invoice_date_raw')} AS invoice_date
FROM ({RAW_LINES_SQL}) l
JOIN product_info p ON l.stock_code = p.stock_code
JOIN customer_demo c ON l.customer_id = c.customer_id
WHERE {PARSED_DATE_SQL.format(t='l.invoice_date_raw')} IS NOT NULL
"""

NET_LINES_SQL = f"""
SELECT c.customer_id, c.country, l.invoice, l.invoice_date_raw, l.quantity, l.price,
       l.stock_code, p.description
FROM ({RAW_LINES_DISTINCT_SQL}) l
JOIN customer_demo c ON l.customer_id = c.customer_id
JOIN product_info p ON l.stock_code = p.stock_code
"""

INVOICE_DATE_PARSE_AUDIT_SQL = f"""
SELECT invoice_date_raw,
       {PARSED_DATE_SQL.format(t='invoice_date_raw')} AS parsed_date,
       {LAYOUT_INDEX_SQL.format(t='invoice_date_raw')} AS layout_index,
       CAST(count(*) AS BIGINT) AS line_count
FROM ({RAW_LINES_SQL}) l GROUP BY invoice_date_raw
"""

CONSOLIDATION_ROW_COUNTS_SQL = f"""
SELECT 'union_all' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM ({RAW_LINES_SQL}) a
UNION ALL SELECT 'union_distinct', CAST(count(*) AS BIGINT) FROM ({RAW_LINES_DISTINCT_SQL}) b
UNION ALL SELECT 'gross', CAST(count(*) AS BIGINT) FROM ({GROSS_LINES_SQL}) c
UNION ALL SELECT 'dated', CAST(count(*) AS BIGINT) FROM ({DATED_LINES_SQL}) d
UNION ALL SELECT 'net', CAST(count(*) AS BIGINT) FROM ({NET_LINES_SQL}) e
"""

REJECTED_LINES_SQL = f"""
SELECT * FROM (
  SELECT l.*, CASE
    WHEN l.stock_code NOT IN (SELECT stock_code FROM product_info) THEN 'unknown_product'
    WHEN l.customer_id IS NULL OR l.customer_id NOT IN (SELECT customer_id FROM customer_demo)
      THEN 'unknown_customer'
    WHEN {PARSED_DATE_SQL.format(t='l.invoice_date_raw')} IS NULL THEN 'bad_date'
  END AS reason
  FROM ({RAW_LINES_SQL}) l
) r WHERE reason IS NOT NULL
"""

NEGATIVE_VALUE_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE l.price < 0) AS BIGINT) AS negative_price_count,
       CAST(count(*) FILTER (WHERE l.quantity < 0) AS BIGINT) AS negative_quantity_count
FROM ({RAW_LINES_SQL}) l JOIN product_info p ON l.stock_code = p.stock_code
"""

EXPORT_OVERLAP_AUDIT_SQL = f"""
WITH c AS (
  SELECT invoice, stock_code, quantity, invoice_date_raw, price, customer_id,
         count(*) FILTER (side = 1) AS n1, count(*) FILTER (side = 2) AS n2
  FROM (SELECT *, 1 AS side FROM retail_txn_01 UNION ALL BY NAME SELECT *, 2 AS side FROM retail_txn_02) u
  GROUP BY ALL)
SELECT last_day({PARSED_DATE_SQL.format(t="invoice_date_raw")}) AS month, CAST(sum(n1) AS BIGINT) AS lines_01,
       CAST(sum(n2) AS BIGINT) AS lines_02, CAST(sum(least(n1, n2)) AS BIGINT) AS shared_lines,
       CAST(sum(least(n1, n2) * abs(quantity) * abs(price)) AS DECIMAL(38,4)) AS shared_revenue
FROM c GROUP BY 1
"""

SALES_FACTS_SQL = f"""
WITH c AS (
  SELECT invoice, stock_code, quantity, invoice_date_raw, price, customer_id,
         greatest(count(*) FILTER (side = 1), count(*) FILTER (side = 2)) AS copies
  FROM (SELECT *, 1 AS side FROM retail_txn_01 UNION ALL BY NAME SELECT *, 2 AS side FROM retail_txn_02) u
  GROUP BY ALL)
SELECT invoice, c.stock_code, quantity, invoice_date_raw, price, c.customer_id,
       {PARSED_DATE_SQL.format(t="invoice_date_raw")} AS invoice_date, CAST(quantity * price AS DECIMAL(35,4)) AS sales,
       p.description, d.country
FROM (SELECT *, unnest(range(copies)) FROM c) c
LEFT JOIN (SELECT stock_code, min(description) AS description FROM product_info GROUP BY 1) p USING (stock_code)
LEFT JOIN (SELECT customer_id, min(country) AS country FROM customer_demo GROUP BY 1) d USING (customer_id)
"""
