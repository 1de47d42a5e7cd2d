"""Fixed schemas of the four retail inputs.

Inputs are read by column name and cast to these types, so column order in a
file and small type drifts (int vs bigint) do not change results.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(14, 4)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date_raw", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("customer_id", T.LongType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]
