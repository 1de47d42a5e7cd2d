"""Weekly series: week totals, the modal product, gap filling, product panels, folds.

A week runs Monday to Sunday and is labelled by its Sunday.  Every series is
aggregated per (key, week) first, so a product that sits on a large share of
all lines is collapsed by partial aggregation before any shuffle; everything
downstream works on at most one row per product and week.

Calendars are generated with ``sequence`` between each series' first and last
week.  Their length is bounded by the calendar span of the data, not by the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_ending


def with_week(df: DataFrame, date_col: str = "invoice_date", week_col: str = "week") -> DataFrame:
    return df.withColumn(week_col, week_ending(date_col))


def most_common(value: str, count_col: str, first_col: str) -> Column:
    """Aggregate picking the value with the most rows, then the earliest first row, then the smallest value."""
    return F.min_by(F.col(value), F.struct(-F.col(count_col), F.col(first_col), F.col(value)))


def fill_week_gaps(df: DataFrame, fills: dict[str, Column], keys: list[str] = (),
                   week_col: str = "week", last_week: Column | None = None) -> DataFrame:
    """Add the missing weeks between each series' first and last week.

    ``fills`` maps a column to the value it takes in an added week.  When
    ``last_week`` is given, every series runs to that week instead of its own
    last one.  Each row adds the weeks up to the next row, so the series is read
    once.
    """
    keys = list(keys)
    following = F.lead(week_col).over(Window.partitionBy(*keys).orderBy(week_col))
    last = F.col(week_col) if last_week is None else last_week
    spread = df.withColumn("_until", F.coalesce(F.date_sub(following, 7), last)).withColumn(
        "_week", F.explode(F.sequence(week_col, "_until", F.expr("INTERVAL 7 DAYS"))))
    observed = F.col("_week") == F.col(week_col)
    return spread.select(*keys, F.col("_week").alias(week_col), *[
        (F.coalesce(F.when(observed, F.col(c)), fills[c]) if c in fills else F.when(observed, F.col(c))).alias(c)
        for c in df.columns if c not in keys and c != week_col
    ])


def weekly_demand(dated: DataFrame) -> DataFrame:
    """Weekly revenue and units over all products, with the week's modal product.

    The modal product is the code on the most rows; ties go to the code whose
    first row that week is earlier, then to the smaller code.  Empty weeks
    between the first and last week carry zero totals and no code.
    """
    return weeks_from_code_totals(week_code_totals(dated))


def week_code_totals(dated: DataFrame) -> DataFrame:
    """Per (week, product): rows, first date, revenue and units.  Combinable across batches."""
    return with_week(dated).groupBy("week", "stock_code").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("invoice_date").alias("_first"),
        F.sum("revenue").alias("_revenue"),
        F.sum("quantity").alias("_quantity"),
    )


def modal_of_weeks(per_code: DataFrame) -> DataFrame:
    """Weekly totals and modal product from per (week, product) totals, without gap filling."""
    return per_code.groupBy("week").agg(
        most_common("stock_code", "_rows", "_first").alias("stock_code"),
        F.sum("_revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("_quantity").cast("bigint").alias("quantity"),
    )


def fill_demand_gaps(weeks: DataFrame) -> DataFrame:
    return fill_week_gaps(weeks, {
        "revenue": F.lit(0).cast("decimal(38,4)"),
        "quantity": F.lit(0).cast("bigint"),
    })


def weeks_from_code_totals(per_code: DataFrame) -> DataFrame:
    """Gap-filled weekly demand from per (week, product) totals."""
    return fill_demand_gaps(modal_of_weeks(per_code))


def monthly_demand(dated: DataFrame) -> DataFrame:
    """Revenue and units per calendar month, labelled by its last day, empty months included."""
    months = dated.groupBy(F.last_day("invoice_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"))
    following = F.lead("month").over(Window.orderBy("month"))  # one row per month
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    spread = months.withColumn("_until", F.last_day(until)).withColumn("_month", F.explode(F.sequence(
        F.trunc("month", "month"), F.trunc("_until", "month"), F.expr("INTERVAL 1 MONTH"))))
    observed = F.last_day("_month") == F.col("month")
    return spread.select(F.last_day("_month").alias("month"), *[
        F.when(observed, F.col(c)).otherwise(F.lit(0).cast(months.schema[c].dataType)).alias(c)
        for c in ("revenue", "quantity")])


def modal_weeks(weekly: DataFrame, top: DataFrame) -> DataFrame:
    """Weeks whose modal product is in ``top`` (a bounded top-k list, broadcast)."""
    codes = F.broadcast(top.select("stock_code"))
    return weekly.join(codes, "stock_code", "left_semi").select("week", "stock_code", "revenue", "quantity")


def product_totals(per_code: DataFrame) -> DataFrame:
    """Units of each product over all weeks, from per (week, product) totals."""
    return per_code.groupBy("stock_code").agg(F.sum("_quantity").cast("bigint").alias("total_quantity"))


def product_week_panel(per_code: DataFrame) -> DataFrame:
    """Gap-free weekly units and revenue per product, all ending on the last week of the data.

    ``per_code`` holds the totals of ``week_code_totals``.  They are read twice,
    for the last week and for the panel, so they should be stored.
    """
    per_week = per_code.select("stock_code", "week", F.col("_quantity").cast("bigint").alias("quantity"),
                               F.col("_revenue").cast("decimal(38,4)").alias("revenue"))
    last_week = per_week.select(F.max("week")).scalar()
    return fill_week_gaps(per_week, {
        "quantity": F.lit(0).cast("bigint"),
        "revenue": F.lit(0).cast("decimal(38,4)"),
    }, keys=["stock_code"], last_week=last_week)


def weekly_invoice_sales(invoices: DataFrame, date: Column) -> DataFrame:
    """Weekly sums of the invoice summary's measures for invoices with a readable date."""
    dated = invoices.withColumn("week", week_ending(date)).where(F.col("week").isNotNull())
    weeks = dated.groupBy("week").agg(
        F.sum("item_count").cast("bigint").alias("item_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(38,4)").alias("total_sales"),
    )
    return fill_week_gaps(weeks, {
        "item_count": F.lit(0).cast("bigint"),
        "total_quantity": F.lit(0).cast("bigint"),
        "total_sales": F.lit(0).cast("decimal(38,4)"),
    })


def time_series_folds(series: DataFrame, time_col: str = "week", n_splits: int = 5) -> DataFrame:
    """Expanding-window train and test sets over the distinct times of ``series``.

    With n distinct times and t = n // (n_splits + 1), fold f tests positions
    [n - (n_splits - f) * t, n - (n_splits - 1 - f) * t) and trains on every
    earlier position.  Fewer than n_splits + 1 times gives no rows.  The
    numbering window runs over distinct weeks, whose count is bounded by the
    calendar span.
    """
    times = series.select(time_col).distinct()
    numbered = times.select(
        time_col,
        (F.row_number().over(Window.orderBy(time_col)) - 1).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    t = F.floor(F.col("_n") / (n_splits + 1))
    folds = numbered.where(F.col("_n") >= n_splits + 1).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * t
    end = F.col("_n") - (F.lit(n_splits - 1) - F.col("fold")) * t
    role = (F.when(F.col("_pos") < start, F.lit("train"))
            .when(F.col("_pos") < end, F.lit("test")))
    return (folds.withColumn("role", role).where(F.col("role").isNotNull())
            .select(F.col("fold").cast("int").alias("fold"), time_col, "role"))
