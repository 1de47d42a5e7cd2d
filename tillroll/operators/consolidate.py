"""Consolidate invoice-line exports with the product and customer files.

Two consolidations exist side by side:

* gross lines keep every exported row (repeats included) and turn quantities
  and prices positive, so returns count as sales volume;
* net lines remove repeated raw rows first and keep signs, so returns offset
  sales.

Both joins are inner equi-joins on exact text or id.  A key that occurs k times
in a dimension multiplies its lines k times, as a relational join does.  The
dimension files are small next to the lines, so they are broadcast up to
``BROADCAST_BYTES``.  Larger ones are joined as Spark plans it, with adaptive
execution splitting the partition of the one very popular product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_layout_index, parse_date_multi
from tillroll.functions.measures import abs_measures, fill_description, line_revenue
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.retail import RetailInputs

GROSS_COLUMNS = ["invoice", "stock_code", "description", "quantity", "price", "revenue",
                 "invoice_date_raw", "customer_id", "country"]
DATED_COLUMNS = ["customer_id", "country", "stock_code", "description", "quantity", "price",
                 "revenue", "invoice_date"]
NET_COLUMNS = ["customer_id", "country", "invoice", "invoice_date_raw", "quantity", "price",
               "stock_code", "description"]

# Reasons a line cannot be used for demand work, in the order they are checked.
REJECT_REASONS = ("unknown_product", "unknown_customer", "bad_date")

BROADCAST_BYTES = 256 << 20  # of a dimension in memory; one executor holds a copy of each


def union_all(*shards: DataFrame) -> DataFrame:
    """Append shards by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), shards)


def by_invoice(lines: DataFrame) -> DataFrame:
    """Lines dealt by invoice, to find repeated ones.

    Few lines repeat, so looking for repeats before the shuffle only fills memory
    and disk.  Lines of one invoice are much alike and compress well together.
    """
    return lines.repartition("invoice")


def union_distinct(*shards: DataFrame) -> DataFrame:
    """Each distinct raw line once, across and within shards (nulls compare equal)."""
    return by_invoice(union_all(*shards)).distinct()


def for_join(dimension: DataFrame) -> DataFrame:
    """``dimension``, marked for broadcast where its rows take up to ``BROADCAST_BYTES``.

    Spark's own threshold is meant for any table and so low that a middling
    product file would send every line through a shuffle.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in dimension.dtypes if kind == "string"]
    row = sum(texts, F.lit(32 + 16 * len(dimension.columns)))
    return F.broadcast(dimension) if (dimension.agg(F.sum(row)).first()[0] or 0) <= BROADCAST_BYTES else dimension


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(for_join(products), "stock_code", "inner")


def join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return lines.join(for_join(customers), "customer_id", "inner")


def raw_lines(inputs: RetailInputs) -> DataFrame:
    """Both exports appended, every row kept."""
    return union_all(*inputs.line_shards).select(LINE_COLUMNS)


def raw_lines_distinct(inputs: RetailInputs) -> DataFrame:
    """Both exports with repeated raw lines removed."""
    return union_distinct(*inputs.line_shards).select(LINE_COLUMNS)


def positive_lines_of(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to products, with absolute measures and revenue."""
    joined = join_products(lines, products)
    return abs_measures(joined).withColumn("revenue", line_revenue())


def positive_lines(inputs: RetailInputs) -> DataFrame:
    return positive_lines_of(raw_lines(inputs), inputs.products)


def gross_lines_of(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines with product and customer data, positive measures, filled descriptions."""
    joined = join_customers(positive_lines_of(lines, products), customers)
    return joined.withColumn("description", fill_description()).select(GROSS_COLUMNS)


def gross_lines(inputs: RetailInputs) -> DataFrame:
    """Every exported line with product and customer data, positive measures."""
    return gross_lines_of(raw_lines(inputs), inputs.products, inputs.customers)


def dated_lines_of(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Consolidated lines with readable dates, for demand work (descriptions keep nulls).

    The date is read on the raw lines, before the joins, so unreadable lines
    never enter a shuffle.
    """
    lines = (lines
             .withColumn("invoice_date", parse_date_multi("invoice_date_raw"))
             .where(F.col("invoice_date").isNotNull())
             .drop("invoice", "invoice_date_raw"))
    joined = positive_lines_of(lines, products)
    return join_customers(joined, customers).select(DATED_COLUMNS)


def dated_lines(inputs: RetailInputs) -> DataFrame:
    return dated_lines_of(raw_lines(inputs), inputs.products, inputs.customers)


def net_lines_of(distinct_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Already-distinct raw lines star-joined to customers and products, signs kept."""
    joined = join_products(join_customers(distinct_lines, customers), products)
    return joined.select(NET_COLUMNS)


def net_lines(inputs: RetailInputs) -> DataFrame:
    """Distinct raw lines star-joined to customers and products, signs kept."""
    return net_lines_of(raw_lines_distinct(inputs), inputs.products, inputs.customers)


def rejected_lines(inputs: RetailInputs) -> DataFrame:
    """Every exported line that yields no dated line, with its first failing check."""
    return rejected_lines_of(raw_lines(inputs), inputs.products, inputs.customers)


def rejected_lines_of(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines that yield no dated line, each with the first check it fails."""
    codes = products.select("stock_code").distinct().withColumn("_product", F.lit(True))
    ids = customers.select("customer_id").distinct().withColumn("_customer", F.lit(True))
    flagged = lines.join(for_join(codes), "stock_code", "left").join(for_join(ids), "customer_id", "left")
    reason = (F.when(F.col("_product").isNull(), F.lit(REJECT_REASONS[0]))
              .when(F.col("_customer").isNull(), F.lit(REJECT_REASONS[1]))
              .when(parse_date_multi("invoice_date_raw").isNull(), F.lit(REJECT_REASONS[2])))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*LINE_COLUMNS, "reason"))


def invoice_date_parse_audit(inputs: RetailInputs) -> DataFrame:
    """How each distinct date text reads under the six-layout rule, with its line count.

    Texts are counted first and parsed afterwards, so each distinct text is
    parsed once however many lines carry it.
    """
    counts = raw_lines(inputs).groupBy("invoice_date_raw").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(
        "invoice_date_raw",
        parse_date_multi("invoice_date_raw").alias("parsed_date"),
        date_layout_index("invoice_date_raw").alias("layout_index"),
        "line_count",
    )


def negative_value_counts(inputs: RetailInputs) -> DataFrame:
    """Negative prices and quantities among lines that match a product."""
    joined = join_products(raw_lines(inputs), inputs.products)
    return joined.agg(
        F.count_if(F.col("price") < 0).cast("bigint").alias("negative_price_count"),
        F.count_if(F.col("quantity") < 0).cast("bigint").alias("negative_quantity_count"),
    )


def consolidation_row_counts(inputs: RetailInputs) -> DataFrame:
    """Rows left after each consolidation stage, without making the joins.

    A line matches as many joined rows as its product and its customer have rows,
    so the stages' sizes follow from counts per key.  Each export is read once.
    """
    lines, distinct = F.col("_lines"), F.col("_distinct")
    per_line = by_invoice(raw_lines(inputs)).groupBy(LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_line.groupBy(
        "stock_code", "customer_id", parse_date_multi("invoice_date_raw").isNotNull().alias("_dated")).agg(
        F.sum("_copies").alias("_lines"), F.count(F.lit(1)).alias("_distinct"))
    weighted = (per_key.join(for_join(key_counts(inputs.products, "stock_code", "_products")), "stock_code", "left")
                .join(for_join(key_counts(inputs.customers, "customer_id", "_customers")), "customer_id", "left"))
    matches = F.coalesce(F.col("_products") * F.col("_customers"), F.lit(0))
    sizes = {"union_all": lines, "union_distinct": distinct, "gross": lines * matches,
             "dated": F.when(F.col("_dated"), lines * matches), "net": distinct * matches}
    totals = weighted.agg(*[F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias(name) for name, size in sizes.items()])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("row_count")) for name in sizes])))


def key_counts(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """How many rows a dimension has for each key, which is how often a join repeats a line."""
    return dimension.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def counts_per_export(inputs: RetailInputs) -> DataFrame:
    """Each distinct raw line with the number of times it stands in either export, ``_n1`` and ``_n2``."""
    sides = [lines.select(*LINE_COLUMNS, F.lit(i).alias("_side")) for i, lines in enumerate(inputs.line_shards)]
    return by_invoice(union_all(*sides)).groupBy(LINE_COLUMNS).agg(
        F.count_if(F.col("_side") == 0).alias("_n1"), F.count_if(F.col("_side") == 1).alias("_n2"))


def sales_facts(inputs: RetailInputs) -> DataFrame:
    """Every sale once: the exports' overlap is not counted twice, and no line is lost.

    A line stands as often as in the export that has it more often.  Products and
    customers with several rows give their smallest text, and unknown ones none.
    """
    per_step = 10_000  # bounds the arrays that repeat a line
    step = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / per_step)))
    rest = F.least(F.lit(per_step), F.col("_copies") - F.col("_step") * per_step)
    lines = (counts_per_export(inputs).withColumn("_copies", F.greatest("_n1", "_n2")).withColumn("_step", step)
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), rest.cast("int")))))
    descriptions = inputs.products.groupBy("stock_code").agg(F.min("description").alias("description"))
    countries = inputs.customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    return lines.join(for_join(descriptions), "stock_code", "left").join(for_join(countries), "customer_id", "left").select(
        *LINE_COLUMNS, parse_date_multi("invoice_date_raw").alias("invoice_date"),
        (F.col("quantity") * F.col("price")).cast("decimal(35,4)").alias("sales"), "description", "country")


def export_overlap_audit(inputs: RetailInputs) -> DataFrame:
    """Per month: lines of each export, lines that both hold, and the revenue these count twice.

    A line that stands several times in both exports is shared as often as in
    the one that has it less often.
    """
    counted = counts_per_export(inputs)
    shared = F.least("_n1", "_n2")
    value = F.abs("quantity") * F.abs("price") * shared
    return counted.groupBy(F.last_day(parse_date_multi("invoice_date_raw")).alias("month")).agg(
        F.sum("_n1").alias("lines_01"), F.sum("_n2").alias("lines_02"), F.sum(shared).alias("shared_lines"),
        F.sum(value).cast("decimal(38,4)").alias("shared_revenue"))
