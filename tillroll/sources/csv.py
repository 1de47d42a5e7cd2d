"""CSV exports with a header row, read by column name into a fixed schema.

Exports come from spreadsheets: the customer file starts with a byte-order mark,
headers may carry spaces ("Customer ID"), and ids may be written as "3.0".
Text is kept exactly as it is, line breaks in quotes included; a field that
consists of a missing-value marker is null.  A number that cannot be read, or
would lose digits, stops the job.

A line break in quotes does not end a row, so whether a line starts a row depends
on all lines before it.  Large files are still read by several tasks.  One look at
their lines shows whether any leaves a quote open; where none does, every line is a
row and Spark's reader splits the files.  Otherwise each line tells whether it leaves
a quote open, from either state before it.  Every block of a file combines its lines,
and one small row per block gives each block its first state.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CUSTOMER_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources.retail import CUSTOMERS, LINES_01, LINES_02, PRODUCTS, RetailInputs

# Fields that stand for a missing value.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

CSV_OPTIONS = {"escape": '"', "multiLine": "true"}
# A line that, read from outside quotes, ends within them: whole fields, then an opening quote that stays open.
OPEN_QUOTE = (r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+'
              r'"[^"]*+(?:""[^"]*+)*+$')


def header_key(name: str) -> str:
    """Normalise a header to snake_case: 'Customer ID' -> 'customer_id'."""
    name = name.replace("﻿", "").strip()
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()


def _typed(text: Column, field: T.StructField) -> Column:
    cleaned = F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(field.dataType, T.StringType):
        return cleaned
    exact = cleaned.try_cast(T.DecimalType(38, 12))
    value = exact.try_cast(field.dataType)
    problem = F.raise_error(F.concat(F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), cleaned))
    return F.when(cleaned.isNull() | (value == exact), value).otherwise(problem.cast(field.dataType))


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
             aliases: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files, each by its own header, and return ``schema``'s columns by name.

    A file without one of the columns is an error.

    ``aliases`` maps a schema column to a header spelling that does not
    normalise to it (for example ``{"stock_code": "StockCode"}`` is not needed,
    because 'StockCode' normalises to 'stock_code').
    """
    tables = [_read_one(spark, path, schema, aliases or {})
              for path in ([paths] if isinstance(paths, str) else paths)]
    return reduce(DataFrame.unionByName, tables)


def _read_one(spark: SparkSession, path: str, schema: T.StructType, aliases: dict[str, str]) -> DataFrame:
    # Without enforceSchema, a folder's files must all have the header of the first one, or the job stops.
    reader = spark.read.options(header=True, encoding="UTF-8", escape='"', enforceSchema=False)
    raw = reader.option("multiLine", True).csv(path)
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    if largest > split_bytes(spark):
        lines_are_rows = not has_breaks_in_rows(spark, path)
        raw = reader.option("multiLine", False).csv(path) if lines_are_rows else read_in_blocks(spark, path, raw.columns)
    by_key = {header_key(c): c for c in raw.columns}
    columns = []
    for field in schema.fields:
        # A column kept as raw text, such as invoice_date_raw, has the plain name in exports.
        source = aliases.get(field.name) or by_key.get(field.name) or by_key.get(field.name.removesuffix("_raw"))
        if source is None:
            raise ValueError(f"{path} has no column for {field.name}; its header is {raw.columns}")
        columns.append(_typed(F.col(f"`{source}`"), field).alias(field.name))
    return raw.select(columns)


def split_bytes(spark: SparkSession) -> int:
    """The size above which Spark splits a file."""
    return int(spark.sql("SET spark.sql.files.maxPartitionBytes").first().value.lower().removesuffix("b"))


def has_breaks_in_rows(spark: SparkSession, path: str) -> bool:
    """Whether a line leaves a quote open, or holds a carriage return that ends no line."""
    line = F.col("value")
    breaks = (line.contains('"') & line.rlike(OPEN_QUOTE)) | line.rlike(r"\r(?!\z)")
    return not spark.read.text(path, lineSep="\n").where(breaks).isEmpty()


def read_in_blocks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The same table as Spark's reader gives, with large files read by several tasks."""
    header = [*spark.read.options(**CSV_OPTIONS).csv(path).first(), None]
    layout = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = csv_rows(spark, path).withColumn("_row", F.from_csv("text", F.lit(layout), CSV_OPTIONS))
    same = reduce(Column.__and__, [F.col(f"_row.c{i}").eqNullSafe(F.lit(name)) for i, name in enumerate(header)])
    problem = F.raise_error(F.concat(F.lit(f"{path} has files with another header than {header[:-1]}: "), "text"))
    is_data = F.when(~F.col("is_header"), True).when(same, False).otherwise(problem.cast("boolean"))
    return rows.where(is_data).select([F.col(f"_row.c{i}").alias(name) for i, name in enumerate(columns)])


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of CSV files: ``text`` with its line breaks in quotes, and ``is_header`` for the first row of each file.

    Rows end with a line feed, or a carriage return and a line feed; in a file whose
    first line ends in both, such breaks in quotes become line feeds, as in Spark's
    reader.  Empty rows are left out.  Only rows of several lines are shuffled to be
    put together.
    """
    line = F.col("text")
    in_block, in_file = Window.partitionBy("file", "block").orderBy("line"), Window.partitionBy("file").orderBy("block")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        F.col("value").rlike(OPEN_QUOTE).alias("_if_closed"),
        F.concat(F.lit('"'), "value").rlike(OPEN_QUOTE).alias("_if_open"))
    lines = _with_quote_state(lines, in_block).withColumns({
        "_anchor_before": F.lag("_anchor").over(in_block), "_odd_before": F.lag("_odd", 1, False).over(in_block)})

    def open_before(start: Column) -> Column:
        return F.coalesce("_anchor_before", start) != F.col("_odd_before")

    def last_row(start: bool) -> Column:
        return F.max(F.when(~open_before(F.lit(start)), F.col("line")))

    # One row for each block of a file.
    ends = F.max_by(F.struct("_anchor", "_odd"), "line")
    blocks = lines.groupBy("file", "block").agg(
        _open_after(F.lit(False), ends["_anchor"], ends["_odd"]).alias("_if_closed"),
        _open_after(F.lit(True), ends["_anchor"], ends["_odd"]).alias("_if_open"),
        last_row(False).alias("_last_if_closed"), last_row(True).alias("_last_if_open"),
        F.min(F.when(~open_before(F.lit(False)) & ~line.isin("", "\r"), F.col("line"))).alias("_first"),
        F.min_by(line.endswith("\r"), "line").alias("_returns"))
    blocks = _with_quote_state(blocks, in_file).withColumn("_ends_open", _open_after(F.lit(False)))
    blocks = blocks.withColumn("_starts_open", F.lag("_ends_open", 1, False).over(in_file))
    blocks = blocks.withColumn("_last", F.when(F.col("_starts_open"), F.col("_last_if_open")).otherwise(F.col("_last_if_closed")))
    earlier, whole = in_file.rowsBetween(Window.unboundedPreceding, -1), in_file.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("file", "block", "_starts_open", F.last("_last", True).over(earlier).alias("_carried"),
                           F.first("_first", True).over(whole).alias("_header"),
                           F.first("_returns").over(whole).alias("_returns"))

    start = F.col("_starts_open")
    placed = lines.join(blocks, ["file", "block"]).withColumns(
        {"_inside": open_before(start), "_unfinished": _open_after(start)})
    own_row = F.last(F.when(~F.col("_inside"), F.col("line")), True).over(in_block)
    placed = placed.withColumn("row", F.coalesce(own_row, "_carried"))
    alone = ~F.col("_inside") & ~F.col("_unfinished")
    single = placed.where(alone).select("text", (F.col("row") == F.col("_header")).alias("is_header"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    text = F.array_join(parts["text"], "\n")
    several = placed.where(~alone).groupBy("file", "row").agg(
        F.when(F.first("_returns"), F.replace(text, F.lit("\r\n"), F.lit("\n"))).otherwise(text).alias("text"),
        F.first(F.col("row") == F.col("_header")).alias("is_header"))
    rows = single.unionByName(several.select("text", "is_header"))
    return rows.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where(line != "")


def _with_quote_state(parts: DataFrame, order: WindowSpec) -> DataFrame:
    """Combine what ordered parts of a file do to the state "a quote is open".

    A part keeps the state, turns it round, or sets it whatever it was.  ``_odd``
    tells whether the parts so far turned it an odd number of times; ``_anchor``
    is the last state set, adjusted for the turns before it.
    """
    turns = (F.col("_if_closed") & ~F.col("_if_open")).cast("int")
    sets = F.when(F.col("_if_closed") == F.col("_if_open"), F.col("_if_closed") != F.col("_odd"))
    return (parts.withColumn("_odd", F.sum(turns).over(order) % 2 == 1)
            .withColumn("_anchor", F.last(sets, True).over(order)))


def _open_after(start: Column, anchor: Column | None = None, odd: Column | None = None) -> Column:
    """Whether a quote is open after a part, given the state before the first part."""
    return F.coalesce(F.col("_anchor") if anchor is None else anchor, start) != (F.col("_odd") if odd is None else odd)


def load_csv_inputs(spark: SparkSession, folder: str) -> RetailInputs:
    """Read the four inputs from ``<folder>/<name>.csv``, each a file or a folder of files with one header."""
    def table(name: str, schema: T.StructType) -> DataFrame:
        return read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema)

    return RetailInputs(table(LINES_01, LINE_SCHEMA), table(LINES_02, LINE_SCHEMA),
                        table(PRODUCTS, PRODUCT_SCHEMA), table(CUSTOMERS, CUSTOMER_SCHEMA))
