"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height. A product code
applies a random rotation, splits the dimensions into blocks and samples codewords for each. Every combination of one
codeword per block is a filter. Inner products are sums over the blocks, so all the filters that a vector passes can
be enumerated without scanning the millions that it does not.
"""

import math

import numpy as np

_MIN_WORDS, _MAX_WORDS = 256, 4096
_MIN_SECTION_LENGTH = 16

# This many filters per vector in the table keeps random collisions rare.
_FILTERS_PER_VECTOR = 16

# The cap height is calibrated so that this fraction of vectors passes at least one filter of a code. A lower height
# would need fewer codes, but would occasionally assign thousands of filters to one vector.
_TARGET_PASS_RATE = 0.25
_N_TRIALS = 2000


def choose_code_shape(n_vectors: int) -> tuple[int, int]:
    """Return the number of blocks and of codewords per block that provide enough filters for ``n_vectors``.

    Extra codewords only add computation, while each extra block roughly triples the filters that a vector passes.
    """
    n_filters = max(n_vectors, 1) * _FILTERS_PER_VECTOR
    n_blocks = max(math.ceil(math.log(n_filters, _MAX_WORDS)), 2)
    return n_blocks, max(math.ceil(n_filters ** (1 / n_blocks)), _MIN_WORDS)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling them first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class ProductCode:
    """Random product code that defines ``n_words ** n_blocks`` filters in a space of the given dimension."""

    def __init__(
        self, dimension: int, n_blocks: int, n_words: int, rng: np.random.Generator
    ) -> None:
        block_length = max(-(-dimension // n_blocks), _MIN_SECTION_LENGTH)
        rotation = np.linalg.qr(
            rng.standard_normal((n_blocks * block_length, dimension))
        )[0]
        codewords = unit(
            rng.standard_normal((n_blocks, n_words, block_length))
        ) / math.sqrt(n_blocks)
        self.words = (
            codewords @ rotation.reshape(n_blocks, block_length, dimension)
        ).astype(np.float32)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to a filter's inner product, indexed by vector, block and codeword."""
        n_blocks, n_words, dimension = self.words.shape
        return (
            vectors.astype(np.float32) @ self.words.reshape(-1, dimension).T
        ).reshape(-1, n_blocks, n_words)

    def decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every (vector, filter) pair whose inner product exceeds ``height``, as two index arrays.

        Filters are built block by block. A partial filter is pruned unless the best codewords of the remaining
        blocks would bring its score above ``height``, so every retained candidate yields a result.
        """
        scores = self.scores(vectors)
        _, n_blocks, n_words = scores.shape
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=1) - height
        vector_ids = np.flatnonzero(slack > 0)
        slack = slack[vector_ids]
        filter_ids = np.zeros(len(vector_ids), np.int64)
        for block in range(n_blocks):
            remaining_slack = (
                scores[vector_ids, block]
                + (slack - max_scores[vector_ids, block])[:, None]
            )
            candidates, word_ids = np.nonzero(remaining_slack > 0)
            vector_ids = vector_ids[candidates]
            slack = remaining_slack[candidates, word_ids]
            filter_ids = filter_ids[candidates] * n_words + word_ids
        return vector_ids, filter_ids


class CapFilters:
    """Independent product codes, enough that vectors at ``min_cosine`` share no filter at a rate near ``miss_rate``.

    The cap height and the number of codes are calibrated on random vector pairs. Each code has its own random
    rotation, so the calibration holds for any data distribution.
    """

    def __init__(
        self,
        dimension: int,
        shape: tuple[int, int],
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        trial_dimension = max(dimension, shape[0] * _MIN_SECTION_LENGTH)
        first, orthogonal = unit(rng.standard_normal((2, _N_TRIALS, trial_dimension)))
        orthogonal = unit(
            orthogonal - first * (orthogonal * first).sum(axis=1, keepdims=True)
        )
        second = first * min_cosine + orthogonal * math.sqrt(1 - min_cosine**2)

        trial_code = ProductCode(trial_dimension, *shape, rng)
        self.height = float(
            np.quantile(
                trial_code.scores(first).max(axis=2).sum(axis=1), 1 - _TARGET_PASS_RATE
            )
        )
        collisions = set(zip(*trial_code.decode(first, self.height))) & set(
            zip(*trial_code.decode(second, self.height))
        )
        hit_rate = max(len({pair for pair, _ in collisions}), 1) / _N_TRIALS
        n_codes = math.ceil(math.log(miss_rate) / math.log(1 - hit_rate))
        self.codes = [ProductCode(dimension, *shape, rng) for _ in range(n_codes)]

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every (vector, code, filter) where the vector passes the filter, as three index arrays."""
        vector_ids, filter_ids = zip(
            *(code.decode(vectors, self.height) for code in self.codes)
        )
        code_ids = np.repeat(
            np.arange(len(self.codes)), [len(ids) for ids in vector_ids]
        )
        return np.concatenate(vector_ids), code_ids, np.concatenate(filter_ids)
