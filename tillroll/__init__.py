"""tillroll: retail invoice analytics and weekly demand forecasting on Spark.

The package turns raw invoice-line exports, a product file and a customer file
into cleaned line tables, sales summaries, rankings, weekly demand series,
diagnostics, tree-model backtests and per-product ARIMA forecasts.  Every step
is a function over Spark DataFrames, so the same code runs on a laptop and on a
cluster.

Layout:

* ``sources``    fixed-schema readers for the four inputs and the table catalog
* ``functions``  column expressions (date layouts, weeks, measures)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole queries and jobs, each taking ``(spark, folder)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
