"""Lines meet their product and customer without a shuffle, and their repeats in one."""

from decimal import Decimal

import pytest

from tillroll.operators import consolidate as C
from tillroll.operators import summaries as S
from tillroll.schemas import CUSTOMER_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA


@pytest.fixture
def tables(spark):
    """Above the session's own threshold, with a repeated line, a repeated product and a null description."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    line = ("i1", "a", 2, "2023-01-02", Decimal("1.5"), 1)
    lines = spark.createDataFrame([line, line, ("i1", "b", 1, None, Decimal("4"), 1), ("i2", "c", 1, None, Decimal("4"), None)], LINE_SCHEMA)
    yield (lines, spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], PRODUCT_SCHEMA),
           spark.createDataFrame([(1, "UK")], CUSTOMER_SCHEMA))
    spark.conf.set(threshold, before)


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_dimensions_are_broadcast_by_their_measured_size(tables, capsys, monkeypatch):
    lines, products, customers = tables
    joined = C.gross_lines_of(lines, products, customers)
    plan = plan_of(joined, capsys)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
    rows = sorted(joined.collect(), key=str)
    monkeypatch.setattr(C, "BROADCAST_BYTES", 10)
    large = C.gross_lines_of(lines, products, customers)
    assert "BroadcastHashJoin" not in plan_of(large, capsys)
    assert sorted(large.collect(), key=str) == rows and len(rows) == 5


def test_repeats_and_invoice_totals_take_one_shuffle(tables, capsys):
    lines, products, customers = tables
    summary = S.net_invoice_summary(C.net_lines_of(C.union_distinct(lines, lines), products, customers))
    assert plan_of(summary, capsys).count("hashpartitioning") == 1
    assert [(r.invoice, r.item_count, r.total_quantity, r.total_sales) for r in summary.collect()] == [("i1", 3, 5, 10)]
