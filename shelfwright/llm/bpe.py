"""Byte-level BPE using speculative encoding and verification.

A token sequence is the BPE encoding of its bytes if and only if each token encodes to itself and each adjacent
pair encodes to itself. Greedy longest match therefore proposes tokens for a whole batch of words, all adjacent
pairs are verified in one vectorized check, and only words with a failing pair fall back to sequential merging.
"""

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers.pre_tokenizers import ByteLevel

from shelfwright.llm.batches import (
    make_arrow_udf,
    to_binary_array,
    flatten_values,
    lengths_to_offsets,
    cache_per_worker,
)
from shelfwright.llm.chunks import ChunkCache, stays_whole
from shelfwright.llm.rows import TEXT_EXPR
from shelfwright.llm.tokenizer import TOKEN_DTYPE, read_tokenizer_json

# Byte-level vocabularies map these bytes to their own code points, and the others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``ids`` by encoding ``text`` with a byte-level BPE file from the ``tokenizers`` library.

    Special tokens in the text map to their ids, but none are inserted. Null or empty text produces no ids, and long
    text is not truncated. Rows are encoded independently; duplicate rows and all other columns are preserved.
    """
    definition = _validate_byte_level_bpe(read_tokenizer_json(tokenizer_file))
    get_encoder = cache_per_worker(docs.sparkSession, text_encoder, definition)
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: get_encoder()(texts), "binary"
    )
    return docs.withColumn("ids", encode_udf(expr(TEXT_EXPR)))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``, including special tokens.

    Null decodes to an empty string. Unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    get_decode_table = cache_per_worker(
        encoded.sparkSession,
        _build_decode_table,
        _validate_byte_level_bpe(read_tokenizer_json(tokenizer_file)),
    )

    def decode(encodings: pa.Array) -> pa.Array:
        offsets, ids = flatten_values(encodings.fill_null(b""), TOKEN_DTYPE)
        starts, data = flatten_values(
            get_decode_table().take(np.minimum(ids, len(get_decode_table()) - 1))
        )
        texts = to_binary_array(starts[offsets], data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return encoded.withColumn(
        "decoded", make_arrow_udf(encoded.sparkSession, decode, "string")("ids")
    )


def _validate_byte_level_bpe(definition: str) -> str:
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [spec["model"].get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in spec["model"]
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or other options is supported"
        )
    return definition


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _build_decode_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for out-of-range ids."""
    spec = json.loads(definition)
    token_bytes = {
        token: _symbols_to_bytes(symbols)
        for symbols, token in spec["model"]["vocab"].items()
    }
    token_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)],
        pa.large_binary(),
    )


def text_encoder(definition: str) -> ChunkCache:
    """Build a text-to-ids encoder. Pre-tokenization uses ``tokenizers``, whose Unicode tables define what a letter is."""
    spec = json.loads(definition)
    model = SpeculativeBpe(spec["model"])
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    split_on_added_tokens = re.compile(
        f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
    ).split
    split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def pre_tokenize(chunk: str) -> list[str | int]:
        words = []
        for part in split_on_added_tokens(chunk):
            words += (
                [added_tokens[part]]
                if part in added_tokens
                else [word for word, _ in split_words(part)]
            )
        return words

    def encode(chunks: list[str]) -> list[bytes]:
        words = [pre_tokenize(chunk) for chunk in chunks]
        ids = {
            token: np.array([token], TOKEN_DTYPE).tobytes()
            for token in added_tokens.values()
        }
        words_to_encode = list(set().union(*words) - ids.keys())
        ids.update(zip(words_to_encode, model.encode(words_to_encode)))
        return [b"".join(map(ids.get, chunk)) for chunk in words]

    return ChunkCache(encode, cut=all(map(stays_whole, added_tokens)))


class SpeculativeBpe:
    """BPE encoder that stores its merge list as arrays for vectorized encoding of many words."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merge_rules)
        }

        left, right, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._pairs = pd.Index(left << 32 | right)
        self._rank, self._left, self._right = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        if (self._rank[merged] != ranks).any() or (
            np.maximum(self._rank[left], self._rank[right]) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, and after its parts"
            )

        token_bytes = {
            token: _symbols_to_bytes(symbols) for symbols, token in vocabulary.items()
        }
        self._token_of_byte = {
            text[0]: token for token, text in token_bytes.items() if len(text) == 1
        }
        if len(self._token_of_byte) < 256:
            raise ValueError("the vocabulary must hold every byte")
        reachable = set(self._token_of_byte.values())
        for (first, second, token), is_compatible in zip(
            merge_rules, self.stay_apart(left, right, ranks)
        ):
            if is_compatible and first in reachable and second in reachable:
                reachable.add(token)
        self._edges, self._token_at_edge = _build_trie(
            {token_bytes[token]: token for token in reachable}
        )

    def encode(self, words: list[str]) -> np.ndarray:
        """Return the token ids of each word. Words must use the vocabulary's byte-level symbols."""
        data = _symbols_to_bytes("".join(words))
        offsets = lengths_to_offsets([len(word) for word in words])
        starts, tokens = self.propose(np.frombuffer(data, np.uint8), offsets)
        encodings = to_binary_array(
            np.searchsorted(starts, offsets), tokens.astype(TOKEN_DTYPE)
        ).to_numpy(zero_copy_only=False)

        word_indices = np.searchsorted(offsets, starts, side="right") - 1
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self.stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), len(self._pairs)),
        )
        for word_idx in np.unique(word_indices[pair_starts[~is_compatible]]).tolist():
            encodings[word_idx] = np.array(
                self.merge(data[offsets[word_idx] : offsets[word_idx + 1]]), TOKEN_DTYPE
            ).tobytes()
        return encodings

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match from left to right, and return the token offsets and ids."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_token, longest_end = np.zeros((2, len(data)), np.int64)
        start = end = np.arange(len(data))
        edge = np.full(len(data), -1)
        while len(start):
            edge = self._edges.get_indexer((edge + 1) << 8 | data[end])
            end = end + 1
            is_token = (edge >= 0) & (self._token_at_edge[edge] >= 0)
            longest_token[start[is_token]], longest_end[start[is_token]] = (
                self._token_at_edge[edge[is_token]],
                end[is_token],
            )
            is_active = (edge >= 0) & (end < word_end[start])
            start = start[is_active]
            end = end[is_active]
            edge = edge[is_active]

        starts, pos, ends = [], 0, longest_end.tolist()
        while pos < len(ends):
            starts.append(pos)
            pos = ends[pos]
        return np.array(starts, np.int64), longest_token[starts]

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below ``rank_limit`` would cross.

        The merges that produced the two tokens are undone in reverse order. At each step, the tokens adjacent to the
        boundary must not have a merge that precedes the one just undone. Merges of equal rank apply left to right.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            rank = self._pairs.get_indexer(left << 32 | right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._rank[left] > self._rank[right]
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode one word in O(n log n) by applying the lowest-rank merge until none applies."""
        merges = self._merges
        tokens = [None, *map(self._token_of_byte.get, word), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) is merge:
                tokens[pos], tokens[right_pos] = merge[1], None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for left_pos in (prev_pos[pos], pos):
                    if candidate := merges.get(
                        (tokens[left_pos], tokens[next_pos[left_pos]])
                    ):
                        heapq.heappush(heap, (candidate, left_pos))
        return [token for token in tokens if token is not None]


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie and return its edges, keyed by parent edge and byte, and the token ending at each edge (or -1)."""
    edges: dict[int, int] = {}
    token_at_edge = {}
    for text, token in tokens.items():
        edge = -1
        for byte in text:
            edge = edges.setdefault((edge + 1) << 8 | byte, len(edges))
        token_at_edge[edge] = token
    return pd.Index(list(edges)), np.array(
        [token_at_edge.get(edge, -1) for edge in range(len(edges))]
    )
