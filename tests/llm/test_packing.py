import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwright.llm import jobs, packing
from shelfwright.llm.tokenizer import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def count_tokens_per_sequence(packed_chunks) -> Counter:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = Counter()
    for row in sorted(packed_chunks, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return token_counts


@pytest.mark.parametrize("capacity", [1, 7, 30])
def test_each_step_minimizes_the_sum_of_squares(capacity):
    def sum_of_squares(fill_levels: Counter) -> int:
        return sum(
            n * n
            for level, n in Counter(fill_levels.values()).items()
            if level < capacity
        )

    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 200)
    fill_levels = Counter()
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, capacity)
    ):
        candidates = [
            bin_id
            for bin_id in range(len(fill_levels) + 1)
            if fill_levels[bin_id] + length <= capacity
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({bin_id: length}))
            for bin_id in candidates
        )
        assert sequence_id in candidates and offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels) == min_cost


def test_report_covers_every_token_exactly_once(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (30, "a " * 4095),
        (31, "a " * 4096),
        *((100 + n, prose(3 * n, n)) for n in range(300)),
    ]
    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        chunks = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    report = jobs.packing_report(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sort_rows(row[:5] for row in report) == sort_rows(expected)
    token_counts = count_tokens_per_sequence(report)
    assert (
        max(token_counts.values()) == 4096
        and len(token_counts) <= math.ceil(token_counts.total() / 4096) + 1
    )


def test_parallel_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks_df = with_conflicting_columns(
        spark.range(4000).selectExpr("id AS n", "1 + pmod(hash(id), 60) AS length")
    )
    baseline, repartitioned = (
        packing.pack_chunks(df, 128, 500).collect()
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert sort_rows(baseline) == sort_rows(repartitioned)
    token_counts = count_tokens_per_sequence(baseline)
    assert (
        max(token_counts.values()) <= 128
        and len(token_counts) < 1.02 * token_counts.total() / 128
    )


def test_assembled_sequences_contain_chunk_token_ids(spark):
    docs_df = documents(spark, [(n, prose(n, n)) for n in range(40)])
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(
            docs_df, resolve_tokenizer_path(jobs.WORD_TOKENIZER), 1, 32
        ),
        32,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_chunks(spark.sql(f"SELECT {length} AS length"), 8)


def test_empty_table(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []
