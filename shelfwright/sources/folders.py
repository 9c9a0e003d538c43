"""Source that reads vendor files from a folder."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.basics import bigint
from shelfwright.functions.sheets import CSV_MIMETYPE, XLSX_MIMETYPE
from shelfwright.sources.decoding import decode_files
from shelfwright.sources.large_csv import chunk_lines, decode_chunks
from shelfwright.toolkit.filesystem import Location
from shelfwright.toolkit.numbering import with_positions
from shelfwright.toolkit.relational import assign, join_lookup
from shelfwright.toolkit.workspace import make_unique_path, get_scratch_folder

_MIMETYPE_EXPR = f"""CASE WHEN file_name ILIKE '%.csv' THEN '{CSV_MIMETYPE}'
                     WHEN file_name ILIKE '%.xlsx' THEN '{XLSX_MIMETYPE}' END"""

# File scans return URI-encoded file names.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

# Zero-pad numbers to the maximum file name length so that they sort numerically.
_NATURAL_SORT_KEY = """transform(
    regexp_extract_all(file_name, '[0-9]+|[^0-9]+', 0), part -> if(part RLIKE '^[0-9]', lpad(part, 255, '0'), part))"""

# Spark treats files starting with "." or "_" as metadata files and skips them in scans.
_IS_HIDDEN = "file_name RLIKE '^[._]' AND mimetype IS NOT NULL"


def list_folder(spark: SparkSession, folder: str, last_id: int = 0) -> DataFrame:
    """List all files in the folder as (``file_id``, ``file_name``, ``mimetype``, ``uploaded_at``).

    IDs are assigned in natural sort order of the file names, so part 2 of a split file comes before part 10.
    """
    mtimes = Location(spark, folder).file_times()
    listing = pa.table(
        {
            "file_name": pa.array(mtimes.keys(), pa.string()),
            "time": pa.array(mtimes.values(), pa.int64()),
        }
    )
    with_sort_key = assign(spark.createDataFrame(listing), natural=_NATURAL_SORT_KEY)
    return with_positions(with_sort_key, "natural", "file_name").selectExpr(
        f"{last_id} + 1 + position AS file_id",
        "file_name",
        f"{_MIMETYPE_EXPR} AS mimetype",
        "timestamp_millis(time) AS uploaded_at",
    )


def decode_folder(files: DataFrame, folder: str, large_csv_bytes: int) -> DataFrame:
    """Decode the listed ``files`` into blocks. Spark skips hidden files, so these are read from renamed copies."""
    spark = files.sparkSession
    blocks = _decode_visible(
        files.filter(f"NOT ({_IS_HIDDEN})"), folder, large_csv_bytes
    )
    hidden_files = assign(
        files.filter(_IS_HIDDEN),
        copy_name="concat(file_id, '.', substring_index(file_name, '.', -1))",
    )
    if hidden_files.isEmpty():
        return blocks
    staging_dir = make_unique_path(get_scratch_folder(spark), "files")
    for name, copy_name in hidden_files.select(
        "file_name", "copy_name"
    ).toLocalIterator():
        Location(spark, f"{folder}/{name}").copy_to(f"{staging_dir}/{copy_name}")
    renamed_files = assign(
        hidden_files, file_name="copy_name", uploaded_at="timestamp_seconds(0)"
    )
    return blocks.union(_decode_visible(renamed_files, staging_dir, large_csv_bytes))


def _decode_visible(files: DataFrame, folder: str, large_csv_bytes: int) -> DataFrame:
    """Decode non-hidden files. Large CSV files are read in splits.

    The filters use ``_metadata``, so Spark pushes them down to the file listing and never opens files that
    predate ``files`` or have another type.
    """
    spark = files.sparkSession
    is_csv = "_metadata.file_name ILIKE '%.csv'"
    is_large = f"_metadata.file_size > {large_csv_bytes}"
    min_upload_micros = files.selectExpr("min(unix_micros(uploaded_at))").first()[0]
    is_recent = f"_metadata.file_modification_time >= timestamp_micros({bigint(min_upload_micros)})"
    binary_files = spark.read.format("binaryFile").load(folder).filter(is_recent)
    large_csvs = files.join(
        binary_files.filter(f"{is_csv} AND {is_large}").selectExpr(_FILE_NAME_EXPR),
        "file_name",
    )
    unsplit_files = binary_files.filter(
        f"({is_csv} AND NOT {is_large}) OR _metadata.file_name ILIKE '%.xlsx'"
    )
    contents = unsplit_files.selectExpr(_FILE_NAME_EXPR, "content")
    remaining_files = files.join(large_csvs, "file_id", "left_anti").join(
        contents, "file_name", "left"
    )
    blocks = decode_files(
        remaining_files.selectExpr(
            "file_id", "mimetype", "coalesce(content, X'') AS content"
        )
    )
    if large_csvs.isEmpty():
        return blocks
    lines = spark.read.text(folder, lineSep="\n").filter(
        f"{is_recent} AND {is_csv} AND {is_large}"
    )
    chunks = chunk_lines(
        lines.selectExpr(
            _FILE_NAME_EXPR, "_metadata.file_block_start", "binary(value) AS line"
        )
    )
    return blocks.union(decode_chunks(join_lookup(chunks, files, "file_name", "inner")))
