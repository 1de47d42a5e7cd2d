"""Streaming jobs over arriving line export files.

Every job reads the export files as a stream (up to ``BATCH_BYTES`` of files per
micro-batch, or a given number of files), reads the product and customer files
whole, and keeps a stored result current.  The entry points process all new files
(``availableNow``) and return the stored result.  Given the same storage path
again, they carry on where the last run stopped.

State lives where Spark can recover it: streaming deduplication and running
aggregates use the state store (RocksDB's, unless the session names another
provider), and sink folders are addressed by batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import consolidate as C
from tillroll.operators import rankings as R
from tillroll.operators import summaries as S
from tillroll.operators import timeseries as TS
from tillroll.schemas import CUSTOMER_SCHEMA, LINE_COLUMNS, LINE_SCHEMA, PRODUCT_SCHEMA
from tillroll.session import RECOMMENDED_CONF, scratch_path
from tillroll.sources.retail import CUSTOMERS, LINES_01, LINES_02, PRODUCTS, conform, read_parquet_table, table_path
from tillroll.streaming.sinks import AppendLog, ChangeLog

EXPORT_GLOB = "{" + f"{LINES_01},{LINES_02}" + "}.parquet"
# A batch has fixed costs (joins planned, state committed), so many small files share one.
BATCH_BYTES = 1 << 30
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Line export files under ``source`` (a folder or glob) as a stream, fixed schema."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return conform(spark.readStream.schema(LINE_SCHEMA).option(*limit).parquet(source), LINE_SCHEMA)


def dimensions(spark: SparkSession, folder: str):
    return (read_parquet_table(spark, table_path(folder, PRODUCTS), PRODUCT_SCHEMA),
            read_parquet_table(spark, table_path(folder, CUSTOMERS), CUSTOMER_SCHEMA))


def run_stream(stream: DataFrame, handle, paths: StreamPaths, output_mode: str = "append") -> None:
    """Run ``handle(batch_df, batch_id)`` for every available batch, then stop.

    Deduplication keeps every line it has seen, more than memory holds, so the
    state goes to RocksDB where the session names no provider.
    """
    conf = stream.sparkSession.conf
    chosen = conf.get(STATE_PROVIDER, None)
    if chosen is None:
        conf.set(STATE_PROVIDER, RECOMMENDED_CONF[STATE_PROVIDER])
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
                 .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    finally:
        if chosen is None:
            conf.unset(STATE_PROVIDER)
    query.awaitTermination()


# Stateless appends -----------------------------------------------------------

def stream_gross_lines_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> AppendLog:
    products, customers = dimensions(spark, folder)
    schema = C.gross_lines_of(spark.createDataFrame([], LINE_SCHEMA), products, customers).schema
    sink = AppendLog(paths.table("gross_lines"), schema)

    def handle(batch, batch_id):
        sink.write(C.gross_lines_of(batch, products, customers), batch_id)

    run_stream(line_stream(spark, source, files_per_batch), handle, paths)
    return sink


def stream_rejected_lines_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> AppendLog:
    products, customers = dimensions(spark, folder)
    schema = C.rejected_lines_of(spark.createDataFrame([], LINE_SCHEMA), products, customers).schema
    sink = AppendLog(paths.table("rejected_lines"), schema)

    def handle(batch, batch_id):
        sink.write(C.rejected_lines_of(batch, products, customers), batch_id)

    run_stream(line_stream(spark, source, files_per_batch), handle, paths)
    return sink


# Deduplicated lines ------------------------------------------------------------

def new_raw_lines(spark, source, files_per_batch=None) -> DataFrame:
    """Raw lines never seen in an earlier batch (streaming deduplication on all six columns)."""
    return line_stream(spark, source, files_per_batch).dropDuplicates(LINE_COLUMNS)


def stream_net_lines_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> AppendLog:
    products, customers = dimensions(spark, folder)
    schema = C.net_lines_of(spark.createDataFrame([], LINE_SCHEMA), products, customers).schema
    sink = AppendLog(paths.table("net_lines"), schema)

    def handle(batch, batch_id):
        sink.write(C.net_lines_of(batch, products, customers), batch_id)

    run_stream(new_raw_lines(spark, source, files_per_batch), handle, paths)
    return sink


# Keyed summaries -----------------------------------------------------------------

def stream_keyed_summary_into(spark, source, folder, paths: StreamPaths, key: str,
                              files_per_batch=None) -> ChangeLog:
    """Per-key net summary kept exact across batches, from the state of the changed keys alone.

    Every line also sends a marker of its key and invoice.  One deduplication
    lets each distinct line and each distinct marker through once, so the running
    sums per key count an invoice once however many batches it spans.  A line
    counts as often as its product and customer rows repeat it in a join.
    """
    products, customers = dimensions(spark, folder)
    key_type = T.LongType() if key == "customer_id" else T.StringType()
    summary = ChangeLog(paths.table(f"{key}_summary"), T.StructType([
        T.StructField(key, key_type), T.StructField("total_transactions", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_sales", T.DecimalType(38, 4)),
    ]), [key])
    known = (line_stream(spark, source, files_per_batch)
             .join(C.for_join(C.key_counts(products, "stock_code", "_products")), "stock_code")
             .join(C.for_join(C.key_counts(customers, "customer_id", "_customers")), "customer_id")
             .withColumn("_copies", F.col("_products") * F.col("_customers")))
    is_marker = F.col("_marker")
    entries = known.withColumn("_marker", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "_marker", key, "invoice",
        *[F.when(~is_marker, F.col(c)).alias(c) for c in [*LINE_COLUMNS, "_copies"] if c not in (key, "invoice")])
    first_seen = entries.dropDuplicates(["_marker", *LINE_COLUMNS])
    running = first_seen.groupBy(key).agg(
        F.count_if(is_marker & F.col("invoice").isNotNull()).alias("total_transactions"),
        F.sum(F.col("quantity") * F.col("_copies")).alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price") * F.col("_copies")).cast("decimal(38,4)").alias("total_sales"))
    run_stream(running, summary.write, paths, output_mode="update")
    return summary


def stream_invoice_summary_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> ChangeLog:
    products, customers = dimensions(spark, folder)
    schema = T.StructType([
        T.StructField("invoice", T.StringType()), T.StructField("invoice_date_raw", T.StringType()),
        T.StructField("item_count", T.LongType()), T.StructField("total_quantity", T.LongType()),
        T.StructField("total_sales", T.DecimalType(38, 4)),
    ])
    sink = ChangeLog(paths.table("transaction_summary"), schema, ["invoice"])
    net = C.net_lines_of(new_raw_lines(spark, source, files_per_batch), products, customers)
    running = S.net_invoice_summary(net)

    def handle(batch, batch_id):
        sink.write(batch, batch_id)

    run_stream(running, handle, paths, output_mode="update")
    return sink


# Demand ------------------------------------------------------------------------

def stream_weekly_demand_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> ChangeLog:
    """Weekly demand kept current; a late line updates its own week however old.

    Running totals per (week, product) and per week live in the state store.  A
    product's standing in its week only ever improves, so a week's modal product
    is either the one stored for it or one that the batch changed.  A batch thus
    needs no totals of other products, only the stored row of each week.
    """
    products, customers = dimensions(spark, folder)
    weeks = ChangeLog(paths.table("weekly_demand"), T.StructType([
        T.StructField("week", T.DateType()), T.StructField("stock_code", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 4)), T.StructField("quantity", T.LongType()),
        T.StructField("_rows", T.LongType()), T.StructField("_first", T.DateType()),
    ]), ["week"])
    dated = C.dated_lines_of(line_stream(spark, source, files_per_batch), products, customers)
    # Joined lines always have a product; the rows without one add up to the week's totals.
    running = TS.week_code_totals(dated.withColumn(
        "stock_code", F.explode(F.array("stock_code", F.lit(None).cast("string")))))

    def handle(batch, batch_id):
        standing = ["week", "stock_code", "_rows", "_first"]
        changed = batch.where(F.col("stock_code").isNotNull()).select(standing)
        before = weeks.current(batch.sparkSession, upto=batch_id).select(standing)
        modal = changed.unionByName(before).groupBy("week").agg(
            TS.most_common("stock_code", "_rows", "_first").alias("stock_code"),
            F.min_by(F.struct("_rows", "_first"), F.struct(-F.col("_rows"), "_first", "stock_code")).alias("_best"))
        totals = batch.where(F.col("stock_code").isNull()).select(
            "week", F.col("_revenue").cast("decimal(38,4)").alias("revenue"),
            F.col("_quantity").cast("bigint").alias("quantity"))
        weeks.write(totals.join(modal, "week").select("*", "_best.*"), batch_id)

    run_stream(running, handle, paths, output_mode="update")
    return weeks


def stream_top_products_into(spark, source, folder, paths: StreamPaths, files_per_batch=None) -> ChangeLog:
    products, customers = dimensions(spark, folder)
    schema = T.StructType([T.StructField("stock_code", T.StringType()),
                           T.StructField("total_quantity", T.LongType())])
    sink = ChangeLog(paths.table("product_units"), schema, ["stock_code"])
    dated = C.dated_lines_of(line_stream(spark, source, files_per_batch), products, customers)
    running = dated.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))

    def handle(batch, batch_id):
        sink.write(batch, batch_id)

    run_stream(running, handle, paths, output_mode="update")
    return sink


# Entry points: process the export files in ``folder`` that ``storage`` has not seen yet. --------
# Pass the same storage path on every run to carry on; without one, a run starts afresh.

def _paths(spark: SparkSession, name: str, storage: str | None) -> StreamPaths:
    return StreamPaths(storage.rstrip("/") if storage else scratch_path(spark, name))


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/{EXPORT_GLOB}"


def stream_gross_lines(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Gross lines kept current as export files arrive (appended per batch)."""
    return stream_gross_lines_into(spark, _source(folder), folder, _paths(spark, "gross", storage)).table(spark)


def stream_net_lines(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Deduplicated star-joined lines; only raw lines not seen before are appended."""
    return stream_net_lines_into(spark, _source(folder), folder, _paths(spark, "net", storage)).table(spark)


def stream_rejected_lines(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Quarantine of arriving lines the demand consolidation cannot use, with reasons."""
    return stream_rejected_lines_into(spark, _source(folder), folder, _paths(spark, "rejected", storage)).table(spark)


def stream_customer_summary(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Net per-customer summary, upserted by customer as batches arrive."""
    return stream_keyed_summary_into(spark, _source(folder), folder, _paths(spark, "customers", storage),
                                     "customer_id").table(spark)


def stream_item_summary(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Net per-product summary, upserted by product as batches arrive."""
    return stream_keyed_summary_into(spark, _source(folder), folder, _paths(spark, "items", storage),
                                     "stock_code").table(spark)


def stream_invoice_summary(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Net per-invoice summary; invoices spanning batches end as one row."""
    return stream_invoice_summary_into(spark, _source(folder), folder, _paths(spark, "invoices", storage)).table(spark)


def stream_weekly_demand(spark: SparkSession, folder: str, storage: str | None = None) -> DataFrame:
    """Weekly demand kept current as files arrive; gap weeks filled when read."""
    weeks = stream_weekly_demand_into(spark, _source(folder), folder, _paths(spark, "weekly", storage)).table(spark)
    return TS.fill_demand_gaps(weeks.drop("_rows", "_first"))


def stream_top_products(spark: SparkSession, folder: str, k: int = 10, storage: str | None = None) -> DataFrame:
    """Ten best sellers by units from per-product totals kept across batches."""
    totals = stream_top_products_into(spark, _source(folder), folder, _paths(spark, "top", storage)).table(spark)
    return R.top_k(totals, [F.desc("total_quantity"), F.asc("stock_code")], k)
