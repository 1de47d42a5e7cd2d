"""Fixed-schema readers for the four retail inputs.

Each input is read by column name and cast to its declared type.  Projection
and filters applied later still reach the Parquet scan, because the casts are
plain column expressions that Catalyst pushes through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CUSTOMER_SCHEMA, LINE_SCHEMA, PRODUCT_SCHEMA

LINES_01 = "retail_txn_01"
LINES_02 = "retail_txn_02"
PRODUCTS = "product_info"
CUSTOMERS = "customer_demo"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


@dataclass(frozen=True)
class RetailInputs:
    """The four raw inputs: two line exports, products and customers."""

    lines_01: DataFrame
    lines_02: DataFrame
    products: DataFrame
    customers: DataFrame

    @property
    def line_shards(self) -> tuple[DataFrame, DataFrame]:
        return (self.lines_01, self.lines_02)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_inputs(spark: SparkSession, folder: str) -> RetailInputs:
    """Read the four inputs stored as ``<folder>/<name>.parquet``."""
    return RetailInputs(
        lines_01=read_parquet_table(spark, table_path(folder, LINES_01), LINE_SCHEMA),
        lines_02=read_parquet_table(spark, table_path(folder, LINES_02), LINE_SCHEMA),
        products=read_parquet_table(spark, table_path(folder, PRODUCTS), PRODUCT_SCHEMA),
        customers=read_parquet_table(spark, table_path(folder, CUSTOMERS), CUSTOMER_SCHEMA),
    )
