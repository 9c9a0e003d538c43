"""Read and write the CSV parts of split vendor files in a single folder.

Part files are named after the source file's ID, so duplicate or unusual names cannot collide, and reading the
folder returns the parts in feed order.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.sheets import SPLIT_FILE_MARKER, to_csv_line
from shelfwright.toolkit.filesystem import Location

_STEM = f"concat(file_id, '{SPLIT_FILE_MARKER}', piece_no)"

# Name of a part file, built from the source file's ``file_id`` and the part's ``piece_no``.
STORED_NAME = f"concat({_STEM}, '.csv')"


def write_pieces(records: DataFrame, folder: str) -> None:
    """Write rows of (``file_id``, ``piece_no``, ``row_in_piece``, ``headers``, ``cells``) to a new folder.

    Spark's CSV writer cannot write files with different schemas in one job, so lines are written as text
    and the files are renamed afterwards.
    """
    spark = records.sparkSession
    header = f"if(row_in_piece = 0, {to_csv_line('headers')}, NULL)"
    line = rf"concat_ws('\n', {header}, {to_csv_line('cells')})"
    lines = records.selectExpr(f"{_STEM} AS piece", "row_in_piece", f"{line} AS line")
    # Creating a file has a fixed overhead regardless of size, so AQE must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = lines.repartition(num_partitions, "piece").sortWithinPartitions(
        "piece", "row_in_piece"
    )
    staging_dir = Location(spark, f"{folder}-parts")
    staging_dir.create_temporary_folder()
    sorted_lines.drop("row_in_piece").write.mode("append").partitionBy("piece").text(
        staging_dir.qualified()
    )
    staging_dir.gather_partitions(folder, ".csv")


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read the part files as (``stored_name``, ``content``)."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("_metadata.file_name AS stored_name", "content")
    )
