"""The SQL summary path: stored raw tables, a create-once line table and summaries.

Raw inputs are stored with replacement, so rerunning refreshes them.  The
derived tables are created once: creating one that already exists fails, so a
second run into the same database stops unless the derived tables were removed
first.  The registered entry points run each time in a fresh database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import consolidate as C
from tillroll.operators import summaries as S
from tillroll.plans.consolidation import NET_LINES_SQL
from tillroll.plans.reports import (NET_CUSTOMER_SUMMARY_SQL, NET_INVOICE_SUMMARY_SQL,
                                    NET_ITEM_SUMMARY_SQL)
from tillroll.sources import catalog as K
from tillroll.sources.retail import RetailInputs, load_inputs

# Stored names of the four raw inputs, in the order they are stored.
RAW_TABLES = {
    "customers": "customer_demographics",
    "lines_01": "transactional_data_retail_01",
    "lines_02": "transactional_data_retail_02",
    "products": "productinfo",
}
NET_TABLE = "transaction_customer_data_customer_demographics_product"
SUMMARY_TABLES = {
    "customer_summary": S.net_customer_summary,
    "item_summary": S.net_item_summary,
    "transaction_summary": S.net_invoice_summary,
}
ALL_TABLES = [*RAW_TABLES.values(), NET_TABLE, *SUMMARY_TABLES]


def store_inputs(inputs: RetailInputs, database: str | None = None) -> RetailInputs:
    """Store the four inputs unchanged (replacing old copies) and read them back."""
    stored = {attr: K.save_table(getattr(inputs, attr), name, database)
              for attr, name in RAW_TABLES.items()}
    return RetailInputs(**stored)


def run_sql_summaries(spark: SparkSession, inputs: RetailInputs, database: str | None = None) -> dict:
    """Store raw inputs, create the line table and three summaries, read summaries back."""
    raw = store_inputs(inputs, database)
    net = K.create_table_as(C.net_lines(raw), NET_TABLE, database)
    summaries = {name: K.create_table_as(build(net), name, database)
                 for name, build in SUMMARY_TABLES.items()}
    tables = {RAW_TABLES[a]: getattr(raw, a) for a in RAW_TABLES}
    tables[NET_TABLE] = net
    tables.update({name: K.read_table(spark, name, database) for name in summaries})
    return tables


def store_raw_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Store the four inputs as named tables; one row per table with its row count."""
    raw = store_inputs(load_inputs(spark, folder), database)
    counts = [(RAW_TABLES[a], getattr(raw, a).count()) for a in RAW_TABLES]
    return K.row_count_frame(spark, counts, "table_name")


def sql_summary_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The SQL summary run; one row per stored table with its row count.

    Runs in ``database`` when given (failing if its derived tables exist),
    otherwise in a fresh database.
    """
    database = database or K.new_database(spark, "retail_sql")
    tables = run_sql_summaries(spark, load_inputs(spark, folder), database)
    return K.row_count_frame(spark, [(n, tables[n].count()) for n in ALL_TABLES], "table_name")


def saved_table_catalog(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Column names, in stored order, of the eight tables the SQL summary run stores."""
    database = database or K.new_database(spark, "retail_sql")
    run_sql_summaries(spark, load_inputs(spark, folder), database)
    own = {name.lower() for name in ALL_TABLES}
    listed = [name for (name,) in K.list_tables(spark, database).collect() if name.lower() in own]
    frames = [K.describe_table(spark, name, database) for name in listed]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB) for the storage queries, over the four inputs
# registered as views under their table names.  Used by the tests.

STORE_RAW_TABLES_SQL = """
SELECT 'customer_demographics' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_demo
UNION ALL SELECT 'transactional_data_retail_01', CAST(count(*) AS BIGINT) FROM retail_txn_01
UNION ALL SELECT 'transactional_data_retail_02', CAST(count(*) AS BIGINT) FROM retail_txn_02
UNION ALL SELECT 'productinfo', CAST(count(*) AS BIGINT) FROM product_info
"""

SQL_SUMMARY_JOB_SQL = f"""
{STORE_RAW_TABLES_SQL}
UNION ALL SELECT '{NET_TABLE}', CAST(count(*) AS BIGINT) FROM ({NET_LINES_SQL}) n
UNION ALL SELECT 'customer_summary', CAST(count(*) AS BIGINT) FROM ({NET_CUSTOMER_SUMMARY_SQL}) c
UNION ALL SELECT 'item_summary', CAST(count(*) AS BIGINT) FROM ({NET_ITEM_SUMMARY_SQL}) i
UNION ALL SELECT 'transaction_summary', CAST(count(*) AS BIGINT) FROM ({NET_INVOICE_SUMMARY_SQL}) t
"""

# Stored column order of each table the SQL summary run writes.
STORED_COLUMNS = {
    "customer_demographics": ["customer_id", "country"],
    "transactional_data_retail_01": ["invoice", "stock_code", "quantity", "invoice_date_raw", "price",
                                     "customer_id"],
    "transactional_data_retail_02": ["invoice", "stock_code", "quantity", "invoice_date_raw", "price",
                                     "customer_id"],
    "productinfo": ["stock_code", "description"],
    NET_TABLE: ["customer_id", "country", "invoice", "invoice_date_raw", "quantity", "price",
                "stock_code", "description"],
    "customer_summary": ["customer_id", "total_transactions", "total_quantity", "total_sales"],
    "item_summary": ["stock_code", "total_transactions", "total_quantity", "total_sales"],
    "transaction_summary": ["invoice", "invoice_date_raw", "item_count", "total_quantity",
                            "total_sales"],
}

SAVED_TABLE_CATALOG_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', {i + 1}, '{c}')" for t, cols in STORED_COLUMNS.items() for i, c in enumerate(cols)
) + ") AS v(table_name, position, column_name)"
