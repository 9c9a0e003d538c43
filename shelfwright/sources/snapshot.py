"""Atomic commits across multiple Parquet tables.

Every write goes to a new folder, and a small manifest file lists the folders that make up each table.
Readers use the latest manifest, so they see either all of a job's tables or none of them. Nothing is
ever overwritten or deleted.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from shelfwright.schemas import SCHEMAS
from shelfwright.toolkit.filesystem import Location
from shelfwright.toolkit.relational import empty_table, last_by
from shelfwright.toolkit.workspace import (
    run_in_parallel,
    make_unique_path,
    to_ddl,
    get_shared_folder,
    write_parquet,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Rows to insert into a table, replacing any existing rows with the same key."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class _TableState:
    schema: str | None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    arrivals: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """An immutable snapshot of named tables. ``write`` returns a new snapshot and ``commit`` publishes it.

    Columns with a leading underscore hold metadata for a single write, such as the outcome for each row.
    They are available through ``written`` but are not part of the table schema.

    Tables are written in parallel by default (``side_by_side``). Sequential writes are slower but need less
    memory for query plans.
    """

    spark: SparkSession
    base_dir: str
    output_dir: str
    version: int = 0
    tables: Mapping[str, _TableState] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    written: Mapping[str, DataFrame] = field(default_factory=dict)
    side_by_side: bool = True
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Self:
        """Read the latest commit in ``data_dir``, or its ``<table>.parquet`` files if there are no commits.

        Changes are written to ``output_dir``, which may be the same as ``data_dir``. It defaults to a new folder
        under ``spark.checkpoint.dir``.
        """
        location = Location(spark, str(data_dir))
        source = location.qualified()
        if not location.exists():
            raise FileNotFoundError(
                f"there is no catalog at {source}; a new one starts as an empty folder"
            )
        version = _get_latest_version(spark, source)
        if output_dir is None:
            target = make_unique_path(get_shared_folder(spark), "output")
            target_version = 0
        else:
            target = Location(spark, str(output_dir)).qualified()
            target_version = (
                version if target == source else _get_latest_version(spark, target)
            )
        if not version:
            return cls(spark, source, target, target_version)
        manifest = json.loads(
            Location(spark, _manifest_path(source, version)).read_text()
        )
        tables = {
            name: _TableState(**table) for name, table in manifest["tables"].items()
        }
        return cls(
            spark,
            manifest["base_dir"],
            target,
            target_version,
            tables,
            manifest["notes"],
        )

    def __contains__(self, name: str) -> bool:
        return (
            name in self.tables
            or Location(self.spark, self._table(name).folders[0]).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed only once per snapshot, as listing is slow for large tables."""
        if name not in self._opened:
            self._opened[name] = self._read(self._table(name))
        return self._opened[name]

    def get(self, name: str) -> DataFrame:
        """Return a table, or an empty DataFrame with its declared schema if it does not exist yet."""
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def arrivals(self, name: str) -> Sequence[str]:
        """Return the folders of a table's initial load and appends. Upserts and overwrites do not affect this list."""
        return self._table(name).arrivals or self._table(name).folders

    def emptied(self, *names: str) -> Self:
        """Return a snapshot with the given tables truncated."""
        return replace(
            self,
            tables={
                **self.tables,
                **{name: _TableState(SCHEMAS[name]) for name in names},
            },
        )

    def without(self, *names: str) -> Self:
        """Return a snapshot that drops the given tables written by earlier jobs."""
        return replace(
            self,
            tables={
                name: table for name, table in self.tables.items() if name not in names
            },
        )

    def noting(self, **notes: Any) -> Self:
        """Return a snapshot with ``notes`` added to the metadata of the next commit."""
        return replace(self, notes={**self.notes, **notes})

    def write(self, **changes: DataFrame | Append | Upsert) -> Self:
        """Stage table changes, invisible to readers until committed. A plain DataFrame overwrites its table."""
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        results = (
            run_in_parallel(self.spark, *writes)
            if self.side_by_side
            else [write() for write in writes]
        )
        tables = dict(self.tables)
        written = dict(self.written)
        for name, (table, rows) in zip(changes, results):
            tables[name], written[name] = table, rows
        return replace(self, tables=tables, written=written)

    def commit(self, **notes: Any) -> Self:
        """Publish this snapshot as the next version. Fails if another job has committed in the meantime."""
        published = replace(self.noting(**notes), version=self.version + 1)
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = {
            "base_dir": self.base_dir,
            "tables": tables,
            "notes": published.notes,
        }
        temp_manifest = Location(
            self.spark, make_unique_path(f"{self.output_dir}/_commits", "draft")
        )
        temp_manifest.create_text(json.dumps(manifest, indent=1))
        temp_manifest.move_to(_manifest_path(self.output_dir, published.version))
        _log.info("published version %d in %s", published.version, self.output_dir)
        return published

    def publish(self, **changes: DataFrame | Append | Upsert) -> Self:
        """Write tables and commit them."""
        return self.write(**changes).commit()

    def new_table_folder(self, name: str) -> str:
        """Return a unique folder path for the table's files in the next version."""
        return make_unique_path(f"{self.output_dir}/{name}", f"v{self.version + 1}")

    def _table(self, name: str) -> _TableState:
        return self.tables.get(name) or _TableState(
            SCHEMAS.get(name), [f"{self.base_dir}/{name}.parquet"]
        )

    def _scan(self, schema: str | None, *folders: str) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders)

    def _read(self, table: _TableState) -> DataFrame:
        base_rows = self._scan(table.schema, *table.folders)
        if not table.upserts:
            return base_rows
        upserts = self._scan(table.schema, *table.upserts)
        if len(table.upserts) > 1:
            folder_names = ", ".join(
                f"'{folder.rpartition('/')[2]}'" for folder in table.upserts
            )
            layer_expr = f"array_position(array({folder_names}), split_part(_metadata.file_path, '/', -2)) AS _layer"
            upserts = last_by(
                upserts.selectExpr("*", layer_expr), table.key, "_layer"
            ).drop("_layer")
        return base_rows.join(upserts, list(table.key), "left_anti").unionByName(
            upserts
        )

    def _write(
        self, name: str, change: DataFrame | Append | Upsert
    ) -> tuple[_TableState, DataFrame]:
        rows = change if isinstance(change, DataFrame) else change.rows
        old = (
            replace(self._table(name), arrivals=self.arrivals(name))
            if name in self
            else _TableState(None)
        )
        folder = self.new_table_folder(name)
        write_parquet(rows, folder)
        columns = [
            column for column in rows.schema.fields if not column.name.startswith("_")
        ]
        if isinstance(change, DataFrame) or name not in self:
            table = _TableState(to_ddl(columns), [folder], arrivals=old.arrivals)
        elif isinstance(change, Upsert):
            table = replace(
                old,
                schema=self._widened(name, columns),
                upserts=[*old.upserts, folder],
                key=change.key,
            )
        else:
            updated_paths = {
                "folders": [*old.folders, folder],
                "arrivals": [*old.arrivals, folder],
            }
            table = replace(old, schema=self._widened(name, columns), **updated_paths)
        return table, self._scan(to_ddl(rows.schema.fields), folder)

    def _widened(self, name: str, columns: list[StructField]) -> str:
        """Return the table's schema merged with ``columns``, as a DDL string."""
        schema = self._table(name).schema
        old_columns = (
            empty_table(self.spark, schema) if schema else self[name]
        ).schema.fields
        return to_ddl(
            list({column.name: column for column in old_columns + columns}.values())
        )


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:08d}.json"


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    names = Location(spark, f"{folder}/_commits").child_names()
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )
