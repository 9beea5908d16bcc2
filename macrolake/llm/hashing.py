"""64-bit word hashes that are the same in every process, and what is built from them."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of a word, remembered; forgets everything when it holds too many words."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of `width` word hashes, in time that grows with the logarithm of the width."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    power = lambda n: np.uint64(pow(int(_MIX), n, 1 << 64))
    out, have, step, size = None, 0, words, 1
    while True:
        if width & size:  # put this power of two before what there is
            out = step if out is None else step[: len(step) - have] * power(have) + out[size:]
            have += size
        if have == width:
            return mixed(out)
        step, size = step[:-size] * power(size) + step[size:], size * 2
