"""Whitened embeddings from an exact covariance.

Entries are turned into whole numbers, so the scatter matrix is exact however the rows
are split and in whatever order they are added.  Its characteristic polynomial is found
exactly too: modulo many primes, by reduction to Hessenberg form, and put together by
Chinese remaindering.  All roots of the polynomial are real, so the sign changes of its
shifted coefficients count the roots above any point; halving intervals isolates each root
and gives it to as many bits as wanted.  Zero roots show exactly, as trailing zero
coefficients.  A component is the null space of the matrix less its root, found by inverse
iteration and corrected with residuals in whole numbers.

Spark adds up the scatter and projects the rows.  What reaches the driver is one matrix,
whose size depends on the length of the vectors and not on their number.  The algebra
there suits vectors of up to a few hundred entries.

Defined results for odd rows: vectors that are null, empty or hold a null or non-finite
entry (or one beyond 2**46, whose whole number would be too long) are dropped; so are
vectors of another length than most have; rows that share an id, or have none, count and are
returned like all others; components without variance are left out, so a table of equal
vectors gives no rows, as does an empty table; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Context
from fractions import Fraction
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

SCALE = 64  # whole numbers for each unit of an entry
_LIMB = 20  # bits of a whole number that are multiplied at once, exact in 64-bit floats
_ROWS = 4096
_ROOT_BITS = 128
_EXACT = Context(prec=38)


def usable(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, positions in the batch, whole numbers)`` of the usable vectors, by their length."""
    vectors = batch.column(1)
    lengths = np.array(vectors.value_lengths().fill_null(0), np.int64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        entries = np.array(vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan), float).reshape(-1, length)
        good = (np.abs(entries) < 2.0**46).all(1)
        yield length, rows[good], np.floor(SCALE * entries[good]).astype(np.int64)


def products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` in whole numbers of any size."""
    limbs = []
    while (np.abs(values) >= 1 << _LIMB).any():
        limbs.append((values & ((1 << _LIMB) - 1)).astype(float))
        values = values >> _LIMB
    limbs.append(values.astype(float))
    total = np.zeros((values.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) * (1 << _LIMB * (i + j))
    return total


@dataclass
class Scatter:
    """Count, sums and products of the whole numbers of all usable vectors."""

    count: int
    sums: list[int]
    matrix: np.ndarray  # count² times the covariance


def scatter(vectors: DataFrame) -> Scatter | None:
    """The scatter of ``(id, vector)`` rows, added up by Spark; none where there is no usable vector."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, values in usable(batch):
                for at in range(0, len(values), _ROWS):
                    part = values[at : at + _ROWS]
                    # A leading one gives the sums and the count as products, too.
                    total[length] = total.get(length, 0) + products(np.hstack([np.ones((len(part), 1), np.int64), part]))
        for length, matrix in total.items():
            i, j = np.triu_indices(length + 1)
            value = pa.array([_EXACT.create_decimal(v) for v in matrix[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.full(len(i), length), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), value], ["size", "i", "j", "v"])

    parts = vectors.mapInArrow(add_up, "size int, i int, j int, v decimal(38,0)")
    cells = parts.groupBy("size", "i", "j").agg(F.sum("v").alias("v")).collect()
    counts = {c.size: int(c.v) for c in cells if c.i == c.j == 0}
    if not counts or not max(counts.values()):
        return None
    size = max(counts, key=lambda s: (counts[s], s))
    full = np.zeros((size + 1,) * 2, object)
    for c in cells:
        if c.size == size:
            full[c.i, c.j] = full[c.j, c.i] = int(c.v)
    n, sums = int(full[0, 0]), full[0, 1:]
    return Scatter(n, sums.tolist(), n * full[1:, 1:] - np.outer(sums, sums))


def _primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    small = [p for p in range(2, isqrt(1 << 31) + 1) if all(p % q for q in range(2, isqrt(p) + 1))]
    found: list[int] = []
    top = 1 << 31
    while len(found) < count:
        window = np.ones(1 << 16, bool)  # numbers from top - 2**16 on
        for p in small:
            window[-(top - (1 << 16)) % p :: p] = False
        found += (np.flatnonzero(window)[::-1] + top - (1 << 16)).tolist()
        top -= 1 << 16
    return found[:count]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes, strict=True)], np.int64)


def _modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant term first."""
    size, each = len(matrix), np.arange(len(primes))
    h = np.array([(matrix % int(p)).astype(np.int64) for p in primes])
    p1, p2 = primes[:, None], primes[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        factor = h[:, k + 2 :, k] * _inverse(h[:, k + 1, k], primes)[:, None] % p1
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p2).sum(2)) % p1
    polynomials = [np.zeros((len(primes), size + 1), np.int64)]
    polynomials[0][:, 0] = 1
    for k in range(size):
        own = np.roll(polynomials[k], 1, 1) - h[:, k, k, None] * polynomials[k] % p1
        chain = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % primes
            own -= (chain * h[:, i, k] % primes)[:, None] * polynomials[i] % p1
        polynomials.append(own % p1)
    return polynomials[-1]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients for a symmetric matrix of whole numbers without negative roots, constant term first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The roots are not negative and add up to the trace, which bounds every coefficient.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = np.array(_primes((2 * bound).bit_length() // 30 + 1), np.int64)
    residues = _modular_polynomials(matrix, primes)
    value, modulus = [0] * (size + 1), 1
    for p, own in zip(primes.tolist(), residues.tolist(), strict=True):
        inverse = pow(modulus, -1, p)
        value = [v + modulus * ((r - v) * inverse % p) for v, r in zip(value, own, strict=True)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, by the sign changes of the shifted polynomial; all must be real."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], most: int) -> tuple[list[tuple[int, int]], int]:
    """``(root, multiplicity)`` in falling order and the number of bits that the roots are shifted by.

    Roots equal to the last bit kept count as one.  Zero roots are left out.
    """
    zeros = next(k for k, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    degree = len(polynomial) - 1
    if not degree:
        return [], 0
    trace = -polynomial[-2]
    shift = max(0, _ROOT_BITS - trace.bit_length())
    fine = [c << shift * (degree - k) for k, c in enumerate(polynomial)]

    def sign(point: int) -> int:
        value = 0
        for c in reversed(fine):
            value = value * point + c
        return (value > 0) - (value < 0)

    found: list[tuple[int, int]] = []
    intervals = [(0, trace << shift, degree, 0)]  # roots in (low, high]: how many, and how many above
    while intervals and sum(m for _, m in found) < most:
        low, high, inside, above = intervals.pop()
        if high - low == 1:
            found.append((high, inside))
            continue
        middle = (low + high) // 2
        if inside == 1:
            # The sign at a point tells whether the number of roots above is even.
            upper = int(sign(middle) == (-1) ** (above + 1))
        else:
            upper = roots_above(fine, middle) - above
        if inside - upper:
            intervals.append((low, middle, inside - upper, above + upper))
        if upper:
            intervals.append((middle, high, upper, above))
    return found, shift


def null_space(matrix: np.ndarray, root: Fraction, multiplicity: int) -> np.ndarray:
    """Orthonormal columns that ``matrix - root`` takes to zero, to double precision."""
    size, trace = len(matrix), int(np.trace(matrix))
    scaled = np.array([[int(v) / trace for v in row] for row in matrix])
    value = float(root / trace)
    away = np.eye(size) * (value + 2.0**-50) - scaled
    basis = np.linalg.qr(np.random.Generator(np.random.PCG64(size)).normal(size=(size, multiplicity)))[0]
    for _ in range(4):
        basis = np.linalg.qr(np.linalg.solve(away, basis))[0]
    border = np.block([[scaled - value * np.eye(size), basis], [basis.T, np.zeros((multiplicity, multiplicity))]])
    one = 1 << 160
    exact = np.array([[int(Fraction(v) * one) for v in row] for row in basis.tolist()], object)
    over = trace * root.denominator
    less_root = matrix * root.denominator - np.array([[root.numerator * (i == j) for j in range(size)] for i in range(size)], object)
    for _ in range(3):
        residual = less_root.dot(exact)
        wrong = np.array([[float(Fraction(int(v), over * one)) for v in row] for row in residual])
        step = np.linalg.solve(border, np.vstack([-wrong, np.zeros((multiplicity, multiplicity))]))[:size]
        exact += np.array([[int(Fraction(v) * one) for v in row] for row in step.tolist()], object)
    vectors = np.array([[float(Fraction(int(v), one)) for v in row] for row in exact])
    return vectors / np.linalg.norm(vectors, axis=0) if multiplicity == 1 else np.linalg.qr(vectors)[0]


@dataclass
class Components:
    """What is needed to whiten a vector: one column of ``vectors`` for each component."""

    scatter: Scatter
    vectors: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def components(total: Scatter, most: int) -> Components:
    """The ``most`` components of largest variance."""
    trace = int(np.trace(total.matrix))
    roots, shift = largest_roots(characteristic_polynomial(total.matrix), most) if trace else ([], 0)
    values = [Fraction(root, 1 << shift) for root, times in roots for _ in range(times)][:most]
    spaces = [null_space(total.matrix, Fraction(root, 1 << shift), times) for root, times in roots]
    vectors = np.hstack(spaces)[:, :most] if spaces else np.zeros((len(total.sums), 0))
    variance = np.array([float(v / total.count**2) for v in values])
    return Components(total, vectors, np.sqrt(variance), np.array([float(v / trace) for v in values]))


def _whitened(values: np.ndarray, fit: Components) -> np.ndarray:
    mean = np.array([s / fit.scatter.count for s in fit.scatter.sums])
    return (values - mean) @ fit.vectors / fit.deviations


def _squared_deviations(values: np.ndarray, total: Scatter) -> list[int]:
    """Sum of ``(count * value - sum)²`` over the entries of each row, in whole numbers of any size."""
    n, sums = total.count, np.array(total.sums, object)
    own, cross = (values.astype(object) ** 2).sum(1), values.astype(object).dot(sums)
    return (n * n * own - 2 * n * cross + (sums**2).sum()).tolist()


def identity_error(vectors: DataFrame, fit: Components) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured on all rows."""
    size, width = len(fit.scatter.sums), len(fit.deviations)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for length, _, values in usable(batch):
                if length == size:
                    own = _whitened(values, fit)
                    total += own.T @ own
        i, j = np.triu_indices(width)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "v"])

    cells = vectors.mapInArrow(add_up, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    error = F.abs(F.col("v") / fit.scatter.count - (F.col("i") == F.col("j")).cast("int"))
    return cells.agg(F.max(error)).first()[0]


def whiten(rows: DataFrame, id_col: str, vector_col: str, most: int = 32) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    One row per usable vector and component.  ``deviation`` is exact, and null where it
    does not fit 64 bits.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    total = scatter(vectors)
    fit = components(total, most) if total else None
    if fit is None or not len(fit.deviations):
        return rows.sparkSession.createDataFrame([], schema)
    size, width, error = len(total.sums), len(fit.deviations), identity_error(vectors, fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, values in usable(batch):
                for first in range(0, len(values) if length == size else 0, _ROWS):
                    part = values[first : first + _ROWS]
                    deviation = [d if d < 1 << 63 else None for d in _squared_deviations(part, total)]
                    each = np.repeat(np.arange(len(part)), width)
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(at[first + each])),
                            pa.array(np.tile(np.arange(1, width + 1), len(part)), pa.int32()),
                            pa.array(np.full(len(each), total.count)),
                            pa.array(deviation, pa.int64()).take(pa.array(each)),
                            pa.array(_whitened(part, fit).ravel()),
                            pa.array(np.tile(fit.explained, len(part))),
                            pa.array(np.full(len(each), error)),
                        ],
                        ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                    )

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the 32 components of largest variance."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
