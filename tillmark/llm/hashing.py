"""Vectorised 64-bit hashes of substrings and word n-grams. All arithmetic is modulo 2^64."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def random_uint64s(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines and numpy versions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + seed)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence, used to hash any substring in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_GAMMA):
        terms = _powers(base, len(symbols))
        terms *= symbols + np.uint32(1)
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._prefixes[1:])
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(symbols) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverse_powers[
            starts
        ]
