"""Integer and word hashing that is deterministic across processes."""

import numpy as np
import regex

# The multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(rf"(?V1)[\w--[{_UNSPACED_SCRIPTS}]]+|\w")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)


def tokenize_casefolded(text: str) -> list[str]:
    """Casefold the text and split it into word tokens."""
    return _WORD.findall(text.casefold())


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` consecutive words. Shorter non-empty input forms a single shingle."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, min(len(word_hashes), 1))
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        hashes = hashes * _FIRST + word_hashes[offset : offset + n_shingles]
    return mix64(hashes)
