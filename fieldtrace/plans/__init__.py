"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the input directory and returns a DataFrame. Configurable
queries accept `settings`. Queries that write tables or reports accept `out_dir`, which defaults to
a new directory under `spark.checkpoint.dir`. Each `<topic>_sql` module is a simpler DuckDB SQL
reference implementation of `<topic>`; the tests compare their results.
"""
