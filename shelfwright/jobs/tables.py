"""Jobs that read and compact catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources.catalog import Catalog


def table_show(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as of the latest commit, for instance to export it as plain Parquet."""
    return Catalog.open(spark, data_dir)[table]


def table_compact(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a table into a single directory to avoid merge-on-read of changes from image and streaming jobs."""
    catalog = Catalog.open(spark, data_dir, output_dir)
    return catalog.publish(**{table: catalog[table]})[table]
