"""Analysis queries, each taking a session and a directory of tables: ``(spark, data_dir) -> DataFrame``.

Queries that write tables put them in scratch space. Most queries have an equivalent in DuckDB SQL, named
``<NAME>_SQL``. It is a reference implementation written for clarity rather than scale, and the tests compare
the query's output against it.
"""
