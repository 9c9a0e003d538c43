"""Convert texts in word-level chunks and cache the results, so that repeated words are processed only once."""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwright.llm.batches import to_binary_array, flatten_values

_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_LENGTH = 32
_CHUNKS_PER_CALL = 8192

_SPACE = 1
_PUNCTUATION = 2
_LETTER = 3
_OTHER_START = 4

# UTF-8 lead bytes that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(b" \n")] = _SPACE
    byte_classes[list(b",.;:!?#$%&*")] = _PUNCTUATION
    byte_classes[list(string.ascii_letters.encode())] = _LETTER
    byte_classes[
        [
            *string.digits.encode(),
            *(lead for lead in range(0xC2, 0xF5) if lead not in _WHITESPACE_LEAD_BYTES),
        ]
    ] = _OTHER_START
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def find_chunk_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries in UTF-8 texts, including the offsets of the texts themselves.

    A chunk starts at the last whitespace before a word, and at punctuation that follows an ASCII letter.
    Word-based tokenizers never use context across these boundaries.
    """
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] >= _LETTER)
    # Trailing whitespace in one text must not count as preceding the first word of the next.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def stays_whole(token: str) -> bool:
    """Return True if no chunk boundary can fall inside the token or in the whitespace before it, in any context."""
    return all(
        len(find_chunk_boundaries(*flatten_values(pa.array([text])))) == 2
        for text in (f" {token}", f"{token}a")
    )


class ChunkCache:
    """Caching converter that splits each text into chunks, converts them and concatenates the results.

    ``convert`` maps chunks to bytes. Chunks are deduplicated within a batch, and the first million short ones are
    cached across batches. Caching does not affect the results. If ``cut`` is false, each text is a single chunk.
    """

    def __init__(
        self, convert: Callable[[list[str]], Sequence[bytes]], cut: bool = True
    ) -> None:
        self._convert = convert
        self._cut = cut
        self._chunks = self._values = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        offsets, data = flatten_values(texts)
        boundaries = (
            find_chunk_boundaries(offsets, data) if self._cut else np.unique(offsets)
        )
        chunks = to_binary_array(boundaries, data).dictionary_encode()
        starts, converted = flatten_values(
            self._conversions(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(starts[np.searchsorted(boundaries, offsets)], converted)

    def _conversions(self, chunks: pa.Array) -> pa.Array:
        """Look up chunks in the cache and convert the misses. The cache is two flat arrays, a fifth the size of a dict."""
        batch_indices = pc.index_in(self._chunks, value_set=chunks)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        values = pa.concat_arrays(
            [
                self._values.filter(batch_indices.is_valid()),
                self._learn(chunks.take(misses)),
            ]
        )
        return values.take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string())
        batches = (
            texts.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        converted = [
            pa.array(
                self._convert(batch.to_numpy(zero_copy_only=False).tolist()),
                pa.binary(),
            )
            for batch in batches
        ]
        values = pa.chunked_array(converted, pa.binary()).combine_chunks()
        if remaining_capacity := _MAX_CACHED_CHUNKS - len(self._chunks):
            is_cacheable = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_LENGTH)
            self._chunks = pa.concat_arrays(
                [self._chunks, chunks.filter(is_cacheable)[:remaining_capacity]]
            )
            self._values = pa.concat_arrays(
                [self._values, values.filter(is_cacheable)[:remaining_capacity]]
            )
        return values
