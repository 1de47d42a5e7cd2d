"""Streaming jobs end where the batch queries are; backtests keep their fold rules.

Each streaming query reads the exports as arriving files and returns its stored
table once every file is processed; it must equal the batch reference SQL.
"""

import shutil
from decimal import Decimal

import pytest

from tests.frames import assert_same_rows, data_dir, duck
from tillroll.plans import consolidation as LC
from tillroll.plans import demand as DM
from tillroll.plans import reports as RP
from tillroll.schemas import CUSTOMER_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA
from tillroll.streaming import jobs as SJ

STREAM_CASES = [
    ("stream_gross_lines", SJ.stream_gross_lines, LC.GROSS_LINES_SQL),
    ("stream_net_lines", SJ.stream_net_lines, LC.NET_LINES_SQL),
    ("stream_rejected_lines", SJ.stream_rejected_lines, LC.REJECTED_LINES_SQL),
    ("stream_customer_summary", SJ.stream_customer_summary, RP.NET_CUSTOMER_SUMMARY_SQL),
    ("stream_item_summary", SJ.stream_item_summary, RP.NET_ITEM_SUMMARY_SQL),
    ("stream_invoice_summary", SJ.stream_invoice_summary, RP.NET_INVOICE_SUMMARY_SQL),
    ("stream_weekly_demand", SJ.stream_weekly_demand, DM.WEEKLY_DEMAND_SQL),
    ("stream_top_products", SJ.stream_top_products, RP.TOP_PRODUCTS_BY_DEMAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_ends_at_batch_result(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("query,sql", [
    (SJ.stream_net_lines, LC.NET_LINES_SQL), (SJ.stream_customer_summary, RP.NET_CUSTOMER_SUMMARY_SQL),
    (SJ.stream_item_summary, RP.NET_ITEM_SUMMARY_SQL), (SJ.stream_weekly_demand, DM.WEEKLY_DEMAND_SQL)])
def test_a_stream_carries_on_with_new_files(spark, tmp_path, query, sql):
    folder, storage = tmp_path / "exports", str(tmp_path / "storage")
    folder.mkdir()

    def arrive(*names):
        for name in names:
            shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", folder)

    arrive("product_info", "customer_demo", "retail_txn_01")
    assert query(spark, str(folder), storage=storage).count() > 0
    arrive("retail_txn_02")
    after = query(spark, str(folder), storage=storage)
    assert_same_rows(after, duck(str(folder)), sql)


def test_a_batch_stores_only_the_keys_it_changes(spark, tmp_path):
    """Two files share an invoice and a line; the second file has customer 1 only."""
    folder, storage = str(tmp_path / "exports"), str(tmp_path / "storage")

    def export(name, rows):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None)], PRODUCT_SCHEMA).write.parquet(f"{folder}/product_info.parquet")
    spark.createDataFrame([(1, "UK"), (2, "UK")], CUSTOMER_SCHEMA).write.parquet(f"{folder}/customer_demo.parquet")
    line = ("i1", "a", 2, "2023-01-02", Decimal("1.5"), 1)
    export("retail_txn_01", [line, ("i2", "b", 1, "2023-01-02", Decimal("4"), 2)])
    paths = SJ.StreamPaths(storage)
    SJ.stream_keyed_summary_into(spark, f"{folder}/retail_txn_01.parquet", folder, paths, "customer_id")
    export("retail_txn_02", [line, ("i1", "b", 3, "2023-01-03", Decimal("1"), 1), (None, "b", 1, None, Decimal("1"), 1)])
    log = SJ.stream_keyed_summary_into(spark, f"{folder}/retail_txn_0*.parquet", folder, paths, "customer_id")
    rows = {(r.batch_id, r.customer_id): (r.total_transactions, r.total_quantity, r.total_sales)
            for r in log.read_all(spark).collect()}
    assert rows == {(0, 1): (1, 4, 6), (0, 2): (1, 1, 4), (1, 1): (1, 8, 10)}


def test_many_small_files_share_a_batch(spark, tmp_path):
    folder = str(tmp_path / "exports")
    lines = [(f"i{i}", "unlisted", 1, "2023-01-02", Decimal("1.5"), 1) for i in range(6)]
    spark.createDataFrame(lines, LINE_SCHEMA).repartition(6).write.parquet(f"{folder}/retail_txn_01.parquet")
    spark.createDataFrame([("a", "x")], PRODUCT_SCHEMA).write.parquet(f"{folder}/product_info.parquet")
    spark.createDataFrame([(1, "UK")], CUSTOMER_SCHEMA).write.parquet(f"{folder}/customer_demo.parquet")
    source = f"{folder}/retail_txn_01.parquet"
    log = SJ.stream_rejected_lines_into(spark, source, folder, SJ.StreamPaths(str(tmp_path / "storage")))
    assert sorted((r.invoice, r.batch_id) for r in log.read_all(spark).collect()) == [(f"i{i}", 0) for i in range(6)]


def test_streaming_state_is_kept_outside_memory(tmp_path, spark):
    """Also in a session that names no state store, which is left as it was."""
    session = spark.newSession()
    chosen = []
    rates = session.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    session.conf.unset(SJ.STATE_PROVIDER)
    before = session.conf.get(SJ.STATE_PROVIDER)
    SJ.run_stream(rates, lambda batch, _: chosen.append(batch.sparkSession.conf.get(SJ.STATE_PROVIDER)),
                  SJ.StreamPaths(str(tmp_path)))
    assert "RocksDB" in chosen[0]
    assert session.conf.get(SJ.STATE_PROVIDER) == before
