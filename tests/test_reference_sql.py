"""Relational queries agree with their reference SQL run in DuckDB.

Run on the small tables and on the copy with nulls, repeated rows and repeated
keys.
"""

import pytest

from tests.frames import assert_same_rows, data_dir, duck
from tillroll.plans import consolidation as LC
from tillroll.plans import reports as RP
from tillroll.sources.catalog import TableExistsError, new_database

CASES = [
    ("raw_lines_union_all", LC.raw_lines_union_all, LC.RAW_LINES_SQL),
    ("raw_lines_union_distinct", LC.raw_lines_union_distinct, LC.RAW_LINES_DISTINCT_SQL),
    ("gross_lines", LC.gross_lines, LC.GROSS_LINES_SQL),
    ("dated_lines", LC.dated_lines, LC.DATED_LINES_SQL),
    ("net_lines", LC.net_lines, LC.NET_LINES_SQL),
    ("invoice_date_parse_audit", LC.invoice_date_parse_audit, LC.INVOICE_DATE_PARSE_AUDIT_SQL),
    ("consolidation_row_counts", LC.consolidation_row_counts, LC.CONSOLIDATION_ROW_COUNTS_SQL),
    ("sales_fact_load_job", LC.sales_fact_load_job, LC.SALES_FACTS_SQL),
    ("rejected_lines", LC.rejected_lines, LC.REJECTED_LINES_SQL),
    ("negative_value_counts", LC.negative_value_counts, LC.NEGATIVE_VALUE_COUNTS_SQL),
    ("gross_customer_summary", RP.gross_customer_summary, RP.GROSS_CUSTOMER_SUMMARY_SQL),
    ("gross_item_summary", RP.gross_item_summary, RP.GROSS_ITEM_SUMMARY_SQL),
    ("gross_invoice_summary", RP.gross_invoice_summary, RP.GROSS_INVOICE_SUMMARY_SQL),
    ("net_customer_summary", RP.net_customer_summary, RP.NET_CUSTOMER_SUMMARY_SQL),
    ("net_item_summary", RP.net_item_summary, RP.NET_ITEM_SUMMARY_SQL),
    ("net_invoice_summary", RP.net_invoice_summary, RP.NET_INVOICE_SUMMARY_SQL),
    ("country_sales_summary", RP.country_sales_summary, RP.COUNTRY_SALES_SUMMARY_SQL),
    ("product_return_rates", RP.product_return_rates, RP.PRODUCT_RETURN_RATES_SQL),
    ("first_ten_customers", RP.first_ten_customers, RP.FIRST_TEN_CUSTOMERS_SQL),
    ("first_ten_items", RP.first_ten_items, RP.FIRST_TEN_ITEMS_SQL),
    ("first_ten_invoices", RP.first_ten_invoices, RP.FIRST_TEN_INVOICES_SQL),
    ("top_products_by_demand", RP.top_products_by_demand, RP.TOP_PRODUCTS_BY_DEMAND_SQL),
    ("top_customers_by_sales", RP.top_customers_by_sales, RP.TOP_CUSTOMERS_BY_SALES_SQL),
    ("top_items_by_quantity", RP.top_items_by_quantity, RP.TOP_ITEMS_BY_QUANTITY_SQL),
    ("top_items_by_sales", RP.top_items_by_sales, RP.TOP_ITEMS_BY_SALES_SQL),
    ("top_sales_share", RP.top_sales_share, RP.TOP_SALES_SHARE_SQL),
    ("sales_box_stats", RP.sales_box_stats, RP.SALES_BOX_STATS_SQL),
    ("sales_outliers", RP.sales_outliers, RP.SALES_OUTLIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("query", [RP.net_customer_summary, RP.net_item_summary, RP.net_invoice_summary])
def test_net_summaries_are_created_once(spark, query):
    database = new_database(spark, "once")
    query(spark, data_dir("sf0.001"), database)
    with pytest.raises(TableExistsError):
        query(spark, data_dir("sf0.001"), database)


@pytest.mark.parametrize("query,source,key,falling", [
    (LC.lines_by_revenue, LC.gross_lines, "revenue", True), (LC.lines_by_date, LC.dated_lines, "invoice_date", False)])
def test_numbered_lines_are_all_there_in_order(spark, query, source, key, falling):
    folder = data_dir("sf0.001")
    rows = query(spark, folder).orderBy("position").collect()
    values = [row[key] for row in rows if row[key] is not None]
    assert [row.position for row in rows] == list(range(1, source(spark, folder).count() + 1))
    assert values == sorted(values, reverse=falling)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_best_lines_earn_each_products_maximum(spark, scale):
    con = duck(data_dir(scale))
    lines = f"""SELECT l.*, p.description, abs(quantity) * abs(price) AS revenue
                FROM ({LC.RAW_LINES_SQL}) l JOIN product_info p USING (stock_code)"""
    most = dict(con.execute(f"SELECT stock_code, max(revenue) FROM ({lines}) GROUP BY 1").fetchall())
    known = set(con.execute(f"SELECT stock_code, invoice, abs(quantity), revenue, customer_id FROM ({lines})").fetchall())
    best = LC.best_line_per_product(spark, data_dir(scale)).collect()
    assert {r.stock_code: r.revenue for r in best} == most and len(best) == len(most)
    assert {(r.stock_code, r.invoice, r.quantity, r.revenue, r.customer_id) for r in best} <= known
    top = LC.top_best_lines(spark, data_dir(scale)).collect()
    expected = sorted(most.items(), key=lambda item: (-item[1], item[0]))[:10]
    assert [(r.rank, r.stock_code, r.revenue) for r in top] == [(i, *item) for i, item in enumerate(expected, 1)]
