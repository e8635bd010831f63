"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Where a query can be expressed in plain SQL, a constant next to it holds the equivalent DuckDB SQL.
This reference implementation is written for clarity rather than scale, and the tests validate the
query's results against it.
"""
