"""Eigendecomposition of a positive semi-definite integer matrix via its exact characteristic polynomial.

Rounding errors cannot merge close eigenvalues, lose small ones or change the rank: the polynomial is exact, its roots
are bracketed in exact arithmetic, and only the eigenvectors are computed in floating point, with guard digits.
Matrices are numpy arrays of Python integers. Polynomials are coefficient lists in descending order of degree.
"""

import decimal
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# The product of two residues must fit in a signed 64-bit integer.
PRIME_BITS = 31
# Relative precision of root brackets, in bits. Roots that are equal at this precision count as one repeated root.
ROOT_BITS = 128
GUARD_DIGITS = 80
INVERSE_ITERATIONS = 2


class Root(NamedTuple):
    """A root and its `multiplicity`. `value` is a tight, inclusive upper bound on the root."""

    value: Fraction
    multiplicity: int


def select_crt_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice every coefficient, using the trace bound from Maclaurin's inequality."""
    bound = 2 * (2 + matrix.trace() // len(matrix)) ** len(matrix)
    divisors = np.arange(3, math.isqrt(1 << PRIME_BITS) + 1, 2)
    primes, candidate = [], (1 << PRIME_BITS) - 1
    while bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            bound //= candidate
        candidate -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo `prime` using the Hessenberg leading-minor recurrence."""
    hessenberg = _hessenberg_form((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k holds the polynomial of the leading k-by-k block, in ascending order of degree.
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    # Entry i is the product of the subdiagonal entries in rows i + 1 through k.
    subdiag_products = np.ones(size, np.int64)
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        factors = subdiag_products[: k + 1] * hessenberg[: k + 1, k] % prime
        minors[k + 1] = (
            np.roll(minors[k], 1)
            - (factors[:, None] * minors[: k + 1] % prime).sum(axis=0)
        ) % prime
    return minors[size, ::-1].tolist()


def chinese_remainder(
    residues: Iterable[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers from their `residues`, given as one list per prime."""
    modulus, sums = math.prod(primes), 0
    for remainders, prime in zip(residues, primes, strict=True):
        cofactor = modulus // prime
        sums = sums + np.array(remainders, object) * (
            cofactor * pow(cofactor, -1, prime)
        )
    return ((sums + modulus // 2) % modulus - modulus // 2).tolist()


def largest_roots(polynomial: Sequence[int], count: int) -> list[Root]:
    """Return up to `count` of the largest positive roots of a monic polynomial with real, non-negative roots.

    Uses bisection, searching the upper half first. As all roots are real, Descartes' rule of signs gives the exact
    number above a point. Once an interval isolates a single root, checking the polynomial's sign is enough.
    """
    rank = max(index for index, coefficient in enumerate(polynomial) if coefficient)
    if rank == 0:
        return []
    # Each entry is a half-open interval (low, high] and the number of roots above each endpoint.
    stack = [(Fraction(0), Fraction(1 << (-polynomial[1]).bit_length()), rank, 0)]
    roots = []
    while stack:
        low, high, n_above_low, n_above_high = stack.pop()
        if n_above_high >= min(n_above_low, count):
            continue
        if (high - low) * (1 << ROOT_BITS) <= low:
            roots.append(Root(high, min(n_above_low, count) - n_above_high))
            continue
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = _count_roots_above(polynomial, mid)
        else:
            n_above_mid = (
                n_above_low
                if _scaled_value(polynomial, mid) * (-1) ** n_above_low > 0
                else n_above_high
            )
        stack += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]
    return roots


def null_space(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Return `root.multiplicity` orthonormal eigenvectors as rows, each with its largest-magnitude entry positive.

    Uses inverse iteration: solving with the nearly singular `matrix - root * I` amplifies the eigenvector
    components of any initial vector by a factor on the order of the root's precision.
    """
    lost_digits = math.ceil(math.log10(matrix.trace() // root.value + 1))
    with decimal.localcontext(prec=GUARD_DIGITS + lost_digits):
        # Offset by a third of the bracket width so the shift never equals a root, as all rational roots are integers.
        shift = root.value * (1 + Fraction(1, 3 << ROOT_BITS))
        shifted = matrix * Decimal(1)
        shifted[np.diag_indices(len(matrix))] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        lu, permutation = _lu_factors(shifted)
        vectors = (
            np.random.default_rng(0)
            .integers(1, 1 << 62, (root.multiplicity, len(matrix)))
            .astype(object)
        )
        for _ in range(INVERSE_ITERATIONS):
            for index, rhs in enumerate(vectors):
                vector = _lu_solve(lu, rhs[permutation])
                for basis_vector in vectors[:index]:
                    vector -= basis_vector * (basis_vector @ vector)
                vectors[index] = vector / (vector @ vector).sqrt().copy_sign(
                    max(vector, key=abs)
                )
    return vectors.astype(float)


def _hessenberg_form(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `matrix` to upper Hessenberg form in place, using similarity transformations modulo `prime`."""
    for row in range(1, len(matrix) - 1):
        if not (nonzero := np.flatnonzero(matrix[row:, row - 1])).size:
            continue
        swap = [row, row + nonzero[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        matrix[row + 1 :] = (matrix[row + 1 :] - factors[:, None] * matrix[row]) % prime
        matrix[:, row] = (
            matrix[:, row] + (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _horner_steps(coefficients: Iterable[int], point: int) -> list[int]:
    """Divide by `x - point` using Horner's method. Return the quotient coefficients, then the value at `point`."""
    return list(
        accumulate(coefficients, lambda acc, coefficient: acc * point + coefficient)
    )


def _scale_roots(polynomial: Sequence[int], power_of_two: int) -> list[int]:
    """Return the polynomial with its roots multiplied by `power_of_two`."""
    return [
        coefficient << (power_of_two.bit_length() - 1) * index
        for index, coefficient in enumerate(polynomial)
    ]


def _scaled_value(polynomial: Sequence[int], point: Fraction) -> int:
    return _horner_steps(_scale_roots(polynomial, point.denominator), point.numerator)[
        -1
    ]


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots above `point` from the sign changes in the Taylor coefficients at that point."""
    quotient = _scale_roots(polynomial, point.denominator)
    signs = []
    while quotient:
        *quotient, coefficient = _horner_steps(quotient, point.numerator)
        if coefficient:
            signs.append(coefficient > 0)
    return sum(sign != next_sign for sign, next_sign in pairwise(signs))


def _lu_factors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute an in-place LU decomposition with partial pivoting. Return the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix)):
        swap = [step, step + np.argmax(np.abs(matrix[step:, step]))]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[step + 1 :, step] /= matrix[step, step]
        matrix[step + 1 :, step + 1 :] -= np.outer(
            matrix[step + 1 :, step], matrix[step, step + 1 :]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for row in range(len(rhs)):
        rhs[row] -= (lu[row, :row] * rhs[:row]).sum()
    for row in reversed(range(len(rhs))):
        rhs[row] = (rhs[row] - (lu[row, row + 1 :] * rhs[row + 1 :]).sum()) / lu[
            row, row
        ]
    return rhs
