"""Ready-made jobs over a dataset folder of Parquet tables (``<root>/<table>.parquet``).

Each function takes ``(spark, root)`` and returns the result DataFrame, so it can be
shown, written or joined further.
"""
