"""Predefined reports and jobs over a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data
use a new directory under ``spark.checkpoint.dir`` and return the output read back from it.
Each module has a ``<module>_sql`` counterpart with equivalent queries in plain DuckDB SQL.
"""
