"""Predefined queries over a directory of tables, each a function taking ``(spark, data_dir)``.

Queries that write tables or models use a new directory under ``spark.checkpoint.dir``. Each module has a
``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
