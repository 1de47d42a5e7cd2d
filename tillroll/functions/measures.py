"""Line measures: absolute values, revenue, description fill, forecast floor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_DESCRIPTION = "unknown"


def abs_measures(df: DataFrame, cols=("quantity", "price")) -> DataFrame:
    """Replace each measure by its absolute value (returns count as sales)."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols})


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times unit price, exact in decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def fill_description(col: Column | str = "description", value: str = UNKNOWN_DESCRIPTION) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def clip_non_negative(col: Column | str) -> Column:
    """Floor at zero; a missing value stays missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
