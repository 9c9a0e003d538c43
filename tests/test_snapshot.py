"""Tests for publishing tables through snapshots."""

import pytest

from shelfwright.sources.snapshot import Append, Snapshot, Upsert
from shelfwright.toolkit.workspace import materialize, get_shared_folder
from tests.builders import collect_rows, write_tables


def stock(spark, **counts):
    return spark.sql(
        "VALUES "
        + ", ".join(f"('{sku}', {n})" for sku, n in counts.items())
        + " AS stock (sku, n)"
    )


def test_commit_publishes_tables_atomically(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", partners=[{"partner_id": 1}])
    staged = Snapshot.open(spark, data_dir, tmp_path / "out").write(
        a=stock(spark, x=1), b=stock(spark, y=2)
    )
    assert "a" not in Snapshot.open(spark, tmp_path / "out")
    staged.commit()
    published = Snapshot.open(spark, tmp_path / "out")
    assert [published[name].count() for name in ("a", "b", "partners")] == [1, 1, 1]
    assert "a" not in Snapshot.open(spark, data_dir)


def test_open_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, tmp_path / "missing")


def test_rejects_second_concurrent_commit(spark, tmp_path):
    first, second = (Snapshot.open(spark, tmp_path, tmp_path) for _ in range(2))
    first.publish(stock=stock(spark, x=1))
    with pytest.raises(FileExistsError):
        second.publish(stock=stock(spark, x=2))
    assert collect_rows(Snapshot.open(spark, tmp_path)["stock"], "*") == [("x", 1)]


def test_upserts_apply_in_commit_order_and_preserve_arrivals(spark, tmp_path):
    current = first = Snapshot.open(spark, tmp_path, tmp_path).publish(
        stock=stock(spark, x=9, y=9)
    )
    for n in (3, 2, 1):
        current = current.publish(stock=Upsert(stock(spark, x=n, z=n), ["sku"]))
        assert collect_rows(Snapshot.open(spark, tmp_path)["stock"], "*") == [
            ("x", n),
            ("y", 9),
            ("z", n),
        ]
    compacted = current.publish(stock=current["stock"])
    assert not compacted.tables["stock"].upserts and compacted.arrivals(
        "stock"
    ) == first.arrivals("stock")
    assert collect_rows(first["stock"], "*") == [("x", 9), ("y", 9)]


def test_append_evolves_schema_and_excludes_metadata_columns(spark, tmp_path):
    first = Snapshot.open(spark, tmp_path).publish(stock=stock(spark, x=1))
    second = first.publish(
        stock=Append(
            stock(spark, y=2).selectExpr("*", "'red' AS color", "'why' AS _note")
        )
    )
    assert collect_rows(second["stock"], "*") == [("x", 1, None), ("y", 2, "red")]
    assert collect_rows(second.written["stock"], "sku", "_note") == [("y", "why")]


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(stock(spark, x=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path
