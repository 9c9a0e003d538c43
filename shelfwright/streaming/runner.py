"""Run streaming queries against a catalog with exactly-once micro-batch commits."""

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfwright.schemas import SCHEMAS
from shelfwright.sources.catalog import Catalog
from shelfwright.toolkit.filesystem import Location
from shelfwright.toolkit.relational import empty_table
from shelfwright.toolkit.workspace import materialized, to_ddl


def read_table_stream(
    catalog: Catalog, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table's rows, as originally ingested, as a stream with the declared schema."""
    # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
    reader = catalog.spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_build_glob_pattern(catalog.arrivals(table)))


def stream_key(catalog: Catalog, name: str) -> str:
    """Return the key prefix for a stream's catalog notes. A stream is identified by its output folder and name."""
    return f"{catalog.output_dir}/_streams/{name}"


def run_available_now(
    catalog: Catalog,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Catalog, DataFrame], Catalog],
    owned_tables: Sequence[str],
    output_mode: str = "append",
) -> Catalog:
    """Process all available data and return the updated catalog.

    ``apply_batch`` writes the output of a micro-batch. Its tables are committed together with the batch id,
    so a batch that Spark replays after a restart is detected and skipped. ``owned_tables`` accumulate this
    stream's results and are reset along with its checkpoint. No other job may write to them.
    """
    progress_key = stream_key(catalog, name)
    if progress_key not in catalog.notes:
        # Name the checkpoint after the catalog version to avoid reusing one whose tables have since been replaced.
        catalog = catalog.without(*owned_tables).noting(
            **{f"{progress_key}.since": catalog.version}
        )
    checkpoint = f"{progress_key}/{catalog.notes.get(f'{progress_key}.since', '')}"
    if (
        progress_key in catalog.notes
        and not Location(catalog.spark, checkpoint).exists()
    ):
        raise FileNotFoundError(
            f"the checkpoint {checkpoint} is gone; start the stream in a new output folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal catalog
        # A replayed batch must still be computed, or stateful operators would not persist their state.
        with materialized(batch_df, catalog.spark) as materialized_df:
            if batch_id > catalog.notes.get(progress_key, -1):
                catalog = apply_batch(catalog, materialized_df).commit(
                    **{progress_key: batch_id}
                )

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(commit_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in catalog.notes:
        catalog = apply_batch(
            catalog, empty_table(catalog.spark, to_ddl(stream.schema.fields))
        ).commit()
    return catalog


def _build_glob_pattern(paths: Sequence[str]) -> str:
    """Combine several paths into one glob, since a file stream accepts only a single folder or pattern."""
    escaped = [re.sub(r"[][{}*?,\\]", r"\\\g<0>", path) for path in paths]
    parent = os.path.commonprefix(escaped).rpartition("/")[0]
    return (
        parent
        + "/{"
        + ",".join(path.removeprefix(parent + "/") for path in escaped)
        + "}"
    )
