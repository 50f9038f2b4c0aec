"""Query jobs. Each public function takes ``(spark, base_dir, **parameters)`` and
returns a DataFrame; ``base_dir`` holds one Parquet file per table. Where a query's
result can be stated in SQL, a ``*_SQL`` constant beside it states it for DuckDB over
the same tables, and the tests compare the two."""
