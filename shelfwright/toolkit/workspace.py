"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from shelfwright.toolkit.filesystem import Location

_PARQUET_OPTIONS = {
    # Output is only read after the write has returned, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # By default Parquet buffers 100 rows before its first page size check, even if each row holds an entire file.
    "parquet.page.size.row.check.min": "1",
}

# Small row groups cap the read batch size: a reader decodes thousands of rows at a time, but at most one row group.
_BULKY_PARQUET_OPTIONS = {**_PARQUET_OPTIONS, "parquet.block.row.count.limit": "16"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwright-"))
    return sc.getCheckpointDir()


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder under the shared folder. It is deleted when the application exits."""
    return _get_app_folder(spark, get_shared_folder(spark))


@functools.cache
def _get_app_folder(spark: SparkSession, parent: str) -> str:
    folder = make_unique_path(parent, "scratch")
    Location(spark, folder).create_temporary_folder()
    return folder


def to_ddl(fields: list[StructField]) -> str:
    """Format schema fields as a DDL string."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def write_parquet(
    rows: DataFrame, path: str, options: Mapping[str, str] = _PARQUET_OPTIONS
) -> None:
    """Write ``rows`` to a new Parquet folder."""
    rows.write.options(**options).parquet(path)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, bulky: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, optionally in another session.

    This truncates the lineage, gives the optimizer an exact size, and lets each reader prune columns. Set ``bulky``
    if a single row can be megabytes in size.
    """
    spark = spark or rows.sparkSession
    path = make_unique_path(get_scratch_folder(spark), "table")
    write_parquet(rows, path, _BULKY_PARQUET_OPTIONS if bulky else _PARQUET_OPTIONS)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the ``with`` block completes."""
    folder = make_unique_path(get_scratch_folder(spark), "table")
    with Location(spark, folder).temporary_folder():
        write_parquet(rows, f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection to free the plans, broadcasts, shuffle files and heap of finished actions.

    Spark only cleans these up after a garbage collection, which it otherwise triggers every 30 minutes.
    """
    spark._jvm.System.gc()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(_inherit_local_properties(spark, action)) for action in actions
        ]
        return [future.result() for future in futures]


def _inherit_local_properties(
    spark: SparkSession, action: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap an action so that it inherits the caller's job group and scheduler pool in another thread."""
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action
