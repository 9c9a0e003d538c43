import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwright.llm import frames, jobs, token_files
from shelfwright.llm.tokenizer import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    write_corpus,
)

RUNS = st.lists(
    st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 300), st.integers(1, 150)),
    max_size=20,
)


@given(
    runs=RUNS,
    percentile=st.sampled_from([0, 50, 90, 100]),
    start=st.integers(0, 900),
    stop=st.integers(0, 900),
)
@settings(max_examples=400, deadline=None)
def test_pack_round_trips_full_array_and_slices(runs, percentile, start, stop):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], TOKEN_DTYPE
    )
    packed = frames.pack(values, percentile)
    assert frames.unpack(packed).tolist() == values.tolist()
    assert frames.unpack(packed, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = (
        np.random.default_rng(0)
        .integers(1_000_000, 1_000_016, 25_600)
        .astype(TOKEN_DTYPE)
    )
    values[::100] = 2**31
    assert (
        len(frames.pack(values)) * 8 / len(values)
        < 5
        < 31
        < len(frames.pack(values, 100)) * 8 / len(values)
    )


def test_unpack_rejects_invalid_format():
    with pytest.raises(ValueError):
        frames.unpack(bytes(20))


def test_files_contain_all_token_ids_in_order(spark, tmp_path):
    rows = [*make_edge_case_rows(), *((500 - n, prose(n, n)) for n in range(300))]
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, rows))
    output_dir = str(tmp_path / "tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    report = (
        jobs.token_file_round_trip(session, corpus_dir, output_dir)
        .sort("start")
        .collect()
    )

    reference = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    ids_per_doc = [
        np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_DTYPE,
        )
        for _, text in rows
    ]
    expected = [
        (row[0], len(ids), zlib.crc32(ids)) for row, ids in zip(rows, ids_per_doc)
    ]
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in report
    ) == sort_rows(expected)
    assert [row.doc_id for row in report] == sorted(
        (n for n, _ in rows), key=lambda n: (n is not None, n or 0)
    )
    assert [row.start for row in report] == np.cumsum(
        [0, *(row.n_tokens for row in report)]
    )[:-1].tolist()

    token_stream = b"".join(
        row.ids
        for row in token_files.read_documents(spark, output_dir).sort("start").collect()
    )
    range_rows = (
        token_files.read_range(spark, output_dir, 1000, 150_000).sort("start").collect()
    )
    assert (
        len(range_rows) > 1
        and b"".join(row.ids for row in range_rows) == token_stream[4000:600_000]
    )


def test_empty_table(spark, tmp_path):
    assert (
        jobs.token_file_round_trip(
            spark, write_corpus(tmp_path, documents=documents(spark, []))
        ).collect()
        == []
    )
