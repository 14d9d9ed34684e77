"""Words of texts, their hashes, and number columns packed for a shuffle.

Texts travel as UTF-8 bytes: splitting bytes on white space and lower-casing
bytes touch ASCII characters only, which is what the operators here want.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Odd multiplier of the rolling hashes and the two multipliers of the bit mixer.
BASE = 0x9E3779B97F4A7C15
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slices(texts: list[bytes | None], size: int = 4 << 20) -> Iterator[slice]:
    """Runs of texts of about ``size`` bytes, so that their words fit in memory at one time."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held >= size or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, held = i + 1, 0


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Values with their bits spread, so that any part of them serves as a hash."""
    out = values ^ (values >> np.uint64(30))
    out = out * np.uint64(MIXERS[0])
    out ^= out >> np.uint64(27)
    out *= np.uint64(MIXERS[1])
    return out ^ (out >> np.uint64(31))


def rolling(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; empty when there are fewer.

    Longer runs are put together from runs of one, two, four... words.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    done, out = 0, None
    size, run, factor = 1, hashes, base % 2**64
    while True:
        if width & size:
            if out is None:
                out = run
            else:
                n = len(hashes) - done - size + 1
                out = out[:n] * np.uint64(factor) + run[done:done + n]
            done += size
        if done == width:
            return mixed(out[:len(hashes) - width + 1])
        n = len(run) - size
        run = run[:n] * np.uint64(factor) + run[size:size + n]
        factor = factor * factor % 2**64
        size *= 2


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, first all lowest bytes, then the next ones: small numbers compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``pack`` stored."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
