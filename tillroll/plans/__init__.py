"""Whole queries and jobs.  Each public function takes ``(spark, folder)``.

``folder`` holds the inputs as ``retail_txn_01.parquet``,
``retail_txn_02.parquet``, ``product_info.parquet`` and
``customer_demo.parquet``.
"""
