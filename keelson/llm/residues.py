"""Exact integer matrix products from float32 arithmetic, by a residue number system.

Both matrices are reduced modulo several small primes.  The products of the
residues stay below 2**24, where float32 is exact, so the fast float32 routine
gives each product modulo each prime.  The remainders of an integer by enough
primes determine it (Chinese remaindering), sign included.
"""

from __future__ import annotations

import numpy as np

# Residues lie within half a prime of zero, so this many products of two residues sum to less than 2**24.
TERMS = 64
_LARGEST = 1021


def _primes(largest: int, count: int) -> list[int]:
    found: list[int] = []
    while len(found) < count:
        if all(largest % k for k in range(2, int(largest ** 0.5) + 1)):
            found.append(largest)
        largest -= 1
    return found


# Their product exceeds 2**68, enough for any signed 64-bit result.
PRIMES = _primes(_LARGEST, 7)


def _near_zero(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce whole numbers modulo a prime to the representative nearest to zero."""
    return values - np.rint(values / values.dtype.type(prime)) * values.dtype.type(prime)


class Residues:
    """The rows of a matrix of whole numbers (as float64) modulo each prime."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.length = float(np.sqrt(np.square(matrix).sum(axis=1).max(initial=0.0)))
        self._parts: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._parts:
            self._parts[prime] = _near_zero(np.fmod(self.matrix, prime), prime).astype(np.float32)
        return self._parts[prime]


def products(left: Residues, right: Residues) -> np.ndarray:
    """The exact inner product, as int64, of every row of ``left`` with every row of ``right``.

    No product exceeds the product of the two greatest row lengths, which tells how many primes are needed;
    it must be below 2**62.  A shorter row counts as filled up with zeros.
    """
    bound, size, count = 4 * left.length * right.length + 4, 1, 0
    while size < bound:
        size, count = size * PRIMES[count], count + 1
    digits: list[np.ndarray] = []
    for k in range(count):
        prime = PRIMES[k]
        a, b = left.modulo(prime), right.modulo(prime)
        digit, width = np.zeros((len(a), len(b)), np.float32), min(a.shape[1], b.shape[1])
        for at in range(0, width, TERMS):
            end = min(at + TERMS, width)
            digit = _near_zero(digit + _near_zero(a[:, at:end] @ b[:, at:end].T, prime), prime)
        # Mixed radix: take off the digits found so far and divide by their primes.
        for earlier, known in zip(PRIMES, digits):
            digit = _near_zero((digit - known) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append(digit)
    total = np.zeros((len(left.matrix), len(right.matrix)), np.int64)
    for prime, digit in zip(reversed(PRIMES[:count]), reversed(digits)):
        total *= prime
        total += digit.astype(np.int64)
    return total
