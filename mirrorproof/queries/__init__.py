"""Built-in queries over an export directory, each a function of ``(spark, folder)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare the two results.

Queries that write tables also accept an output directory, ``out``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
