"""64-bit hashes of words and of word windows, computed with NumPy inside tasks.

Words are byte strings. Two words or windows hash alike when their bytes agree;
different ones collide with a probability of about 2^-60, which the operators
treat as equality.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_WORDS_AT_ONCE = 100_000

_powers = np.ones(1, dtype=np.uint64)


def _powers_up_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        factors = np.full(max(length, 2 * len(_powers)), _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z in lower case."""
    return [] if text is None else text.encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word; the work goes on in blocks so that long texts need little memory."""
    blocks = [_hash_block(words[i:i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)]
    return np.concatenate(blocks) if blocks else np.empty(0, dtype=np.uint64)


def _hash_block(words: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    terms = _BYTE_VALUES[data] * _powers_up_to(int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words, in order; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, np.uint64(size))
    for offset in range(size):
        total = (total ^ hashes[offset:offset + count]) * _BASE
        total ^= total >> _SHIFT
    return mix(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct windows of a text; a shorter text that has words counts as one window."""
    if len(hashes) == 0:
        return hashes
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
