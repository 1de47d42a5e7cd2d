"""Approximate reports stay inside their stated error bounds of the exact answers.

Exact answers come from the reference SQL run in DuckDB over the same tables.
"""

import pytest

from tests.frames import data_dir, duck
from tillroll.plans import consolidation as LC
from tillroll.plans import reports as RP

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_products_within_count_error(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).execute(
        f"SELECT stock_code, sum(quantity) FROM ({LC.DATED_LINES_SQL}) d GROUP BY stock_code").fetchall())
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[9] if len(ranked) >= 10 else None
    eleventh = ranked[10] if len(ranked) >= 11 else None
    got = RP.approx_top_products_by_demand(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, min(10, len(exact)) + 1))
    assert [r.total_quantity for r in got] == sorted((r.total_quantity for r in got), reverse=True)
    returned = {r.stock_code for r in got}
    for r in got:
        assert abs(r.total_quantity - exact[r.stock_code]) <= 0.001 * total
        if tenth is not None:
            assert exact[r.stock_code] >= tenth - 0.002 * total
    if eleventh is not None:
        must = {c for c, q in exact.items() if q > eleventh + 0.002 * total}
        assert must <= returned


@pytest.mark.parametrize("scale", SCALES)
def test_approx_invoice_counts_within_relative_error(spark, scale):
    folder = data_dir(scale)
    exact = {r[0]: r[1:] for r in duck(folder).execute(
        f"SELECT customer_id, count(DISTINCT invoice), sum(quantity), sum(price * quantity) "
        f"FROM ({LC.NET_LINES_SQL}) n GROUP BY customer_id").fetchall()}
    got = RP.approx_customer_invoice_counts(spark, folder).collect()
    assert len(got) == len(exact)
    within_5 = 0
    for r in got:
        invoices, units, sales = exact[r.customer_id]
        assert r.total_quantity == units and r.total_sales == sales
        assert r.total_transactions >= 1
        err = abs(r.total_transactions - invoices) / invoices
        assert err <= 0.20
        within_5 += err <= 0.05
    assert within_5 >= 0.95 * len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_box_stats_quartile_ranks(spark, scale):
    folder = data_dir(scale)
    values = sorted(float(v) for (v,) in duck(folder).execute(
        f"SELECT total_sales FROM ({RP.NET_INVOICE_SUMMARY_SQL}) s").fetchall())
    n = len(values)
    row = RP.approx_sales_box_stats(spark, folder).collect()[0]
    for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks, f"{q} is not an input value"
        assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n
    iqr = row.q3 - row.q1
    low, high = row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr
    inside = [v for v in values if low <= v <= high]
    assert row.lower_whisker == pytest.approx(min(inside))
    assert row.upper_whisker == pytest.approx(max(inside))
    assert row.outlier_count == sum(1 for v in values if v < low or v > high)
