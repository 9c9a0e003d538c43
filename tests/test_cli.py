"""Tests for the command-line interface."""

import pytest

from shelfwright.cli import JOBS, main
from shelfwright.sources.catalog import Catalog
from tests.builders import collect_rows, write_tables


def test_job_accepts_options_and_writes_report(spark, tmp_path):
    pending_products = [
        {"product_id": n, "name": "", "image_updated": True} for n in range(5)
    ]
    data_dir = write_tables(tmp_path / "catalog", products=pending_products)
    main(
        [
            "image_backlog",
            data_dir,
            "--batch-images",
            "2",
            "--report-dir",
            str(tmp_path / "report"),
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")), "n_pending", "n_batches"
    ) == [(5, 3)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_compaction_preserves_rows(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, products=[{"product_id": 1, "name": "Flask", "file_id": 1}]
    )
    main(["dropship_route", data_dir, "--output-dir", data_dir])
    main(["table_compact", data_dir, "products", "--output-dir", data_dir])
    assert not Catalog.open(spark, data_dir).tables["products"].upserts
    capsys.readouterr()
    main(["table_show", data_dir, "products"])
    (line,) = (line for line in capsys.readouterr().out.splitlines() if "Flask" in line)
    assert "[dropship]" in line
