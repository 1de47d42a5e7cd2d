"""Stored tables: save, create-once, read back, list and describe.

Tables live in the session catalog (Parquet under the warehouse folder).
``save_table`` replaces a table; ``create_table_as`` refuses to replace one,
which is how the SQL summary job behaves when rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


class TableExistsError(RuntimeError):
    """Raised when a create-once table is already in the catalog."""


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def save_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table, replacing any table of that name."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified(name, database))
    return df.sparkSession.table(qualified(name, database))


def create_table_as(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as a new Parquet table; fail if the table exists."""
    spark = df.sparkSession
    target = qualified(name, database)
    if spark.catalog.tableExists(f"{database}.{name}" if database else name):
        raise TableExistsError(f"table {target} already exists")
    try:
        df.write.mode("errorifexists").format("parquet").saveAsTable(target)
    except AnalysisException as exc:
        if exc.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        raise TableExistsError(f"table {target} already exists") from exc
    return spark.table(target)


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a stored table back."""
    return spark.table(qualified(name, database))


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Names of the stored (non-temporary) tables of a database."""
    rows = [(t.name,) for t in spark.catalog.listTables(database) if not t.isTemporary]
    schema = T.StructType([T.StructField("table_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def describe_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Column names of a stored table in their stored order, numbered from 1."""
    columns = spark.catalog.listColumns(f"{database}.{name}" if database else name)
    rows = [(name.lower(), i + 1, c.name) for i, c in enumerate(columns)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def new_database(spark: SparkSession, prefix: str) -> str:
    """Create a fresh, uniquely named database and return its name."""
    import os

    name = f"{prefix}_{os.urandom(5).hex()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def row_count_frame(spark: SparkSession, counts: list[tuple[str, int]], key: str) -> DataFrame:
    schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame(counts, schema)


__all__ = [
    "TableExistsError", "save_table", "create_table_as", "read_table", "list_tables",
    "describe_table", "new_database", "row_count_frame",
]
