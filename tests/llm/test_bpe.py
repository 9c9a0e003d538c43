import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwright.llm import bpe, jobs
from shelfwright.llm.batches import split_values
from shelfwright.llm.tokenizer import (
    TOKEN_DTYPE,
    library_encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, write_corpus

FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003"]
FRAGMENTS += ["a", "The", "é", "\u0301", "7", ",", ".", "#", "'s", "'", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=["speculative", "by word", "by text"])
def encoder_and_library(request, tokenizer_file):
    path = (
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
        if request.param == "by word"
        else tokenizer_file
    )
    spec = json.loads(read_tokenizer_json(path))
    if request.param == "by text":
        spec["pre_tokenizer"]["add_prefix_space"] = True
    build_encoder = (
        bpe.text_encoder if request.param == "speculative" else library_encoder
    )
    return build_encoder(json.dumps(spec)), Tokenizer.from_str(json.dumps(spec))


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None)
def test_encoders_match_reference_on_full_texts(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    actual = split_values(encoder(pa.array(texts, pa.string())), TOKEN_DTYPE)
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoders_match_reference_on_all_latin1_character_pairs(encoder_and_library):
    encoder, reference = encoder_and_library
    text = "".join(
        f" {chr(first)}{chr(second)}" for first in range(256) for second in range(256)
    )
    (ids,) = split_values(encoder(pa.array([text])), TOKEN_DTYPE)
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_token_pair_check_matches_full_bpe_merge(tokenizer_file):
    spec = json.loads(read_tokenizer_json(tokenizer_file))["model"]
    model = bpe.SpeculativeBpe(spec)
    ascii_tokens = [token for token in spec["vocab"] if token.isascii()]
    runs = [
        token for token in ascii_tokens if len(set(token)) == 1 and token[0] in "a.-"
    ]
    pairs = [random.Random(seed).choices(ascii_tokens, k=2) for seed in range(5000)] + [
        [a, b] for a in runs for b in runs
    ]
    ids = np.array([[spec["vocab"][token] for token in pair] for pair in pairs])
    expected = [
        model.merge("".join(pair).encode()) == pair_ids
        for pair, pair_ids in zip(pairs, ids.tolist())
    ]
    assert (
        model.stay_apart(*ids.T, np.full(len(ids), len(spec["merges"]))).tolist()
        == expected
    )
    assert 0.1 < np.mean(expected) < 0.9


def test_falls_back_to_merge_only_when_speculation_fails(tokenizer_file, monkeypatch):
    model = bpe.SpeculativeBpe(json.loads(read_tokenizer_json(tokenizer_file))["model"])
    merged_words = []
    monkeypatch.setattr(model, "merge", lambda word: merged_words.append(word) or [])
    model.encode(["hello", "tokenization", "thheanor"])
    assert merged_words == [b"thheanor"]


def test_round_trip_matches_reference(spark, tmp_path, tokenizer_file, data_dirs):
    rows = [
        *make_edge_case_rows(),
        *jobs.read_table(spark, data_dirs["small"], "documents")
        .select("doc_id", "text")
        .collect(),
    ]
    reference = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, TOKEN_DTYPE).tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    report_df = jobs.bpe_round_trip(
        spark, write_corpus(tmp_path, documents=documents(spark, rows))
    )
    assert sort_rows(report_df.collect()) == sort_rows(expected)


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer_file):
    id_lists = [
        random.Random(seed).choices([*range(100, 260), 50256, 60000], k=12)
        for seed in range(200)
    ]
    rows = [
        (n, np.array(ids, TOKEN_DTYPE).tobytes()) for n, ids in enumerate(id_lists)
    ] + [(200, None)]
    decoded_df = bpe.decode_ids(
        spark.createDataFrame(rows, "n int, ids binary"), tokenizer_file
    ).sort("n")
    expected = Tokenizer.from_file(tokenizer_file).decode_batch(
        [*id_lists, []], skip_special_tokens=False
    )
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(
            documents(spark, []), resolve_tokenizer_path(jobs.WORD_TOKENIZER)
        )


def test_empty_table(spark, tokenizer_file):
    assert (
        bpe.decode_ids(
            bpe.encode_texts(documents(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )
