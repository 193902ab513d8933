"""Job definitions. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write output accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
