"""Encode text as token ids using a ``tokenizers`` library JSON file.

Throughout this package, token ids are packed into a single binary value of little-endian unsigned 32-bit integers.
``numpy.frombuffer(ids, TOKEN_DTYPE)`` reads it without a copy.
"""

import functools
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
)
from shelfwright.llm.chunks import ChunkCache, stays_whole

TOKEN_DTYPE = np.dtype("<u4")

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN_WORD_PATTERN = re.compile(f" [{_LATIN_LETTERS}]+")

_PROBE_TEXT = f" It's one,  two... and\n\nthree;\t4,5 6 \n été!?  The# {_LATIN_LETTERS[::-1]} end.) "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(tokenizer_file: str) -> str:
    """Read a tokenizer's JSON definition. Only the machine that submits the job needs the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def create_document_encoder(
    spark: SparkSession, tokenizer_file: str, eos_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Create an executor-side function that encodes each text as token ids and appends ``eos_id``.

    No special tokens are added, and the file's truncation and padding settings are ignored.
    """
    get_encoder = cache_per_worker(
        spark, library_encoder, read_tokenizer_json(tokenizer_file)
    )
    eos_bytes = np.array([eos_id], TOKEN_DTYPE).tobytes()
    return lambda texts: pc.binary_join_element_wise(
        get_encoder()(texts), eos_bytes, b""
    )


def library_encoder(definition: str) -> ChunkCache:
    """Build a per-word encoder if the tokenizer treats words independently, otherwise a whole-text encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    text_encoder = ChunkCache(functools.partial(_encode_chunks, tokenizer), cut=False)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or not all(map(stays_whole, added_tokens)):
        return text_encoder
    word_encoder = ChunkCache(_create_word_encoder(tokenizer))
    probe_texts = pa.array(
        [_PROBE_TEXT, *(f"a  {token} b.{token}." for token in added_tokens)]
    )
    return (
        word_encoder
        if word_encoder(probe_texts) == text_encoder(probe_texts)
        else text_encoder
    )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> np.ndarray:
    encoding = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunks))
    return to_binary_array(
        lengths_to_offsets(lengths), np.array(encoding.ids, TOKEN_DTYPE)
    ).to_numpy(zero_copy_only=False)


def _create_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Create an encoder like ``_encode_chunks`` with a fast path that passes Latin-letter words directly to the model.

    Normalization and pre-tokenization take three quarters of the library's runtime, so their output is
    precomputed for the space character and each Latin letter.
    """

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    char_map = {
        ord(letter): preprocess(f" a{letter}").removeprefix(preprocess(" a"))
        for letter in _LATIN_LETTERS
    }
    char_map[ord(" ")] = preprocess(" a").removesuffix(char_map[ord("a")])
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> bytes:
        tokens = tokenize(word.translate(char_map))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def encode(chunks: list[str]) -> list[bytes]:
        matches = list(map(_LATIN_WORD_PATTERN.fullmatch, chunks))
        fallback_ids = iter(
            _encode_chunks(
                tokenizer, [chunk for chunk, match in zip(chunks, matches) if not match]
            )
        )
        return [
            encode_word(match[0]) if match else next(fallback_ids) for match in matches
        ]

    return encode
