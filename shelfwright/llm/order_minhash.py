"""Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each k-mer in a text is labelled with its occurrence index. A sketch entry samples the few labelled k-mers with
the smallest hashes and records them in text order. Two texts match on an entry only if they contain those
k-mers with the same occurrence indices and in the same order.
"""

from dataclasses import dataclass

import numpy as np

from shelfwright.llm.hashing import mix64

_KMERS_PER_PASS = 1 << 14
_MIN_BITMAP_BITS = 256
_BITS_PER_KMER = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters: ``n_entries`` entries, each sampling ``sample_size`` k-mers of ``kmer_words`` words.

    Texts that match on at least ``min_matches`` entries are guaranteed to be compared. With the defaults, a pair
    that shares 80% of its k-mers in the same order misses that threshold with a probability of about 3 in 100,000.
    """

    kmer_words: int = 5
    sample_size: int = 3
    n_entries: int = 32
    min_matches: int = 6
    seed: int = 0

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Compute the sketch of a text's k-mer hashes as signed integers. Empty input produces an empty sketch."""
        if not len(kmers):
            return np.empty(0, np.int64)
        entries = mix64(
            np.arange(1, self.n_entries + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers = entries[:, None] | np.uint64(1)
        hashes = hash_kmer_occurrences(kmers)
        samples = np.empty((self.n_entries, 0), np.uint64)
        for start in range(0, len(hashes), _KMERS_PER_PASS):
            samples = self._lowest(
                np.hstack(
                    [samples, multipliers * hashes[start : start + _KMERS_PER_PASS]]
                )
            )
        for kmer in samples.T:
            entries = mix64(entries ^ kmer)
        return entries.view(np.int64)

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ``sample_size`` smallest hashes per row in their original order. Modifies ``hashes`` in place."""
        rows = np.arange(len(hashes))
        indices = np.empty(
            (len(hashes), min(self.sample_size, hashes.shape[1])), np.int64
        )
        min_hashes = np.empty(indices.shape, np.uint64)
        for rank in range(indices.shape[1]):
            cols = indices[:, rank] = hashes.argmin(axis=1)
            min_hashes[:, rank], hashes[rows, cols] = hashes[rows, cols], 2**64 - 1
        return min_hashes[rows[:, None], indices.argsort(axis=1)]


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its zero-based occurrence index."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[order] = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    return mix64(kmers + occurrence_indices)


def parity_bitmap(distinct_kmers: np.ndarray) -> bytes:
    """Build a bitmap with a power-of-two size in which each k-mer toggles one bit.

    The Hamming distance between two bitmaps is a lower bound, usually a close one, on the size of the symmetric
    difference of their k-mer sets. XORing the two halves of a bitmap gives the bitmap of half the size.
    """
    n_bits = max(
        _MIN_BITMAP_BITS, 1 << (_BITS_PER_KMER * len(distinct_kmers)).bit_length()
    )
    counts = np.bincount(
        (distinct_kmers % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()
