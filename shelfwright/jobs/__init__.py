"""Ready-to-run jobs.

Each job takes a SparkSession and the catalog directory, and returns its report as a DataFrame.
Jobs that modify tables publish them to ``output_dir``. Pass the catalog directory to update it in place, or
another directory to leave it unchanged. The default is a new directory under ``spark.checkpoint.dir``.

Each job module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
