import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwright.llm import jobs
from shelfwright.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, write_corpus

ROWS = [*make_edge_case_rows(), *((100 + n, "copy") for n in range(200))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).forward(np.array([5]))


def test_report_slots_are_contiguous_and_reproducible(spark, tmp_path):
    report = (
        jobs.shard_report(
            spark, write_corpus(tmp_path, documents=documents(spark, ROWS))
        )
        .sort("row_no")
        .collect()
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert sort_rows(row[:3] for row in report) == sort_rows(
        (n, len(b) + 1, zlib.crc32(b)) for n, b in encoded
    )
    assert [row.doc_id for row in report] == sorted(
        (n for n, _ in ROWS), key=lambda n: (n is not None, n or 0)
    )
    positions = FeistelPermutation(len(ROWS), seed=0).forward(np.arange(len(ROWS)))
    assert [row.slot * 8 + row.shard for row in report] == positions.tolist()


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = documents(spark, ROWS)
    baseline, repartitioned = (
        assign_shards(df, 3).collect()
        for df in (docs_df, docs_df.repartition(7, "text"))
    )
    assert sort_rows(baseline) == sort_rows(repartitioned)
    assert {(row.position, row.row, row["a.b"]) for row in baseline} == {
        ("extra", "extra", "extra")
    }


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 2),
        str(tmp_path / "out"),
        rows_per_file=50,
    )
    (file,) = (tmp_path / "out/shard=1/first_slot=50").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(50, 100))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
