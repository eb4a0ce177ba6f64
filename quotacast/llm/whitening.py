"""Whitening of embeddings: the strongest directions of their covariance, each scaled to variance one.

The covariance of the distinct vectors is gathered by the tasks; it has the size of one vector squared, however
many vectors there are. Its largest eigenvalues are found by contour integration (FEAST): a few solves with the
covariance shifted by complex numbers around an interval project a small set of directions onto the
eigenvectors whose eigenvalues lie inside, and a Rayleigh-Ritz step separates them. The signs in a symmetric
elimination (the inertia) say how many eigenvalues an interval holds, which places the interval and proves that
none was missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.llm.text import stored

# Entries are rounded down to multiples of one part in GRID.
GRID = 256
_NODES = 8  # quadrature points on the upper half of the contour
_ROUNDS = 20
_TOO_LARGE = float(1 << 62)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``: the number of positive pivots when
    ``matrix - shift`` is eliminated, taken half by half."""

    def positive(a: np.ndarray) -> int:
        if len(a) <= 1:
            return int(a.sum() > 0)
        half = len(a) // 2
        rest = a[half:, half:] - a[half:, :half] @ np.linalg.solve(a[:half, :half], a[:half, half:])
        return positive(a[:half, :half]) + positive((rest + rest.T) / 2)

    try:
        return positive(matrix - shift * np.eye(len(matrix)))
    except np.linalg.LinAlgError:  # a pivot of exactly zero; the next number decides as well
        return eigenvalues_above(matrix, shift + max(abs(shift), np.trace(matrix) / len(matrix)) * 1e-15)


def _filtered(matrix: np.ndarray, directions: np.ndarray, low: float, high: float) -> np.ndarray:
    """``directions`` with the parts outside the eigenvalues from ``low`` to ``high`` faded out."""
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(_NODES)
    out = np.zeros_like(directions)
    for point, weight in zip(points, weights):
        turn = np.exp(0.5j * np.pi * (point + 1))
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix, directions)
        out += weight / 2 * (radius * turn * solved).real
    return out


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above rounding noise, largest first, and their unit eigenvectors as columns."""
    size, trace = len(matrix), float(np.trace(matrix))
    noise = trace * size * 1e-15
    k = min(k, eigenvalues_above(matrix, noise)) if trace > 0 else 0
    if not k:
        return np.empty(0), np.empty((size, 0))
    # A close upper end, then an interval that holds k eigenvalues, or a few more where the k-th has equals.
    high, largest = trace * (1 + 1e-12), 0.0
    while high - largest > 0.01 * high:
        middle = (largest + high) / 2
        largest, high = (middle, high) if eigenvalues_above(matrix, middle) else (largest, middle)
    below, low, above, without = 0.0, noise, eigenvalues_above(matrix, noise), high
    while above > k and without - low > 1e-12 * trace:
        middle = (low + without) / 2
        count = eigenvalues_above(matrix, middle)
        if count < k:
            without = middle
        else:
            below, low, above = low if count < above else below, middle, count
    # Both ends go where no eigenvalue is near: the filter is blurred there.
    inside = low
    for _ in range(6):
        middle = (below + low) / 2
        below, low = (middle, low) if eigenvalues_above(matrix, middle) > above else (below, middle)
        middle = (inside + without) / 2
        inside, without = (middle, without) if eigenvalues_above(matrix, middle) == above else (inside, middle)
    low, high = (low + inside) / 2, high + (high - low) / 8
    width = min(size, 2 * above + 4)
    while True:
        directions = np.random.default_rng(11).normal(size=(size, width))
        for _ in range(_ROUNDS):
            basis = np.linalg.qr(_filtered(matrix, directions, low, high))[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            directions = basis @ turned
            found = values > low
            error = matrix @ directions[:, found] - directions[:, found] * values[found]
            complete = found.sum() == above and np.abs(error).max() <= 1e-14 * trace
            if complete:
                break
        if complete or width == size:
            order = np.argsort(-values)[:k]
            return values[order], directions[:, order]
        width = min(size, 2 * width)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened components, and how well it does so.

    ``n`` distinct vectors with the exact per-dimension ``sums`` (of whole multiples of 1 / GRID); eigenvalues
    ``variances`` with the eigenvectors as columns of ``directions``; the covariance's ``trace``; and
    ``identity_error``, the largest entry of the whitened vectors' covariance less the identity.
    """

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``x``, the entries of ``column`` as whole multiples of 1 / GRID, rounded down. Rows whose
    vector is missing or empty, or has an entry that is missing, not finite or too large for a long, go."""
    scaled = F.transform(F.col(column), lambda c: c.cast("double") * GRID)
    usable = F.coalesce(F.forall(scaled, lambda c: F.abs(c) < _TOO_LARGE), F.lit(False)) & (F.size(column) > 0)
    return vectors.where(usable).withColumn("x", F.transform(scaled, lambda c: F.floor(c)))


def _added(rows: DataFrame) -> list:
    """Sum the tasks' partial rows of numbers, one group per row of the matrix; a matrix's size reaches the caller."""

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("parts").combine_chunks()
        total = _matrix(parts, len(parts[0])).sum(axis=0)
        return pa.table({"row": table.column("row").slice(0, 1), "parts": pa.array([total], parts.type)})

    return [r.parts for r in rows.groupBy("row").applyInArrow(add, rows.schema).orderBy("row").collect()]


def _sums(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A task's number of vectors and the sums of their entries, upper and lower halves apart so none overflows."""
    total = np.zeros((3, size), np.int64)
    for batch in batches:
        x = _matrix(batch.column("x"), size)
        total += np.stack([np.full(size, len(x)), (x >> 31).sum(axis=0), (x & 0x7FFFFFFF).sum(axis=0)])
    yield pa.RecordBatch.from_arrays([pa.array(range(3), pa.int32()), pa.array(list(total))], ["row", "parts"])


def _products(batches: Iterable[pa.RecordBatch], model: Whitening, whitened: bool) -> Iterator[pa.RecordBatch]:
    """A task's sum of products of centred entries, or of whitened components."""
    size, total = len(model.sums), 0.0
    for batch in batches:
        x = _matrix(batch.column("x"), size)
        rows = model.project(x) if whitened else x - model.mean
        total = total + rows.T @ rows
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "parts"])


def fit_whitening(gridded: DataFrame, components: int = 4) -> Whitening | None:
    """Learn up to ``components`` directions from the distinct ``x`` of ``on_grid``; repeated vectors count once.

    Vectors of another length than most are left out. Returns None when there is no vector. Directions without
    variance are none, so equal vectors give a model without components.
    """
    distinct = stored(gridded.select("x").distinct(), "distinct-vectors")
    size = distinct.agg(F.mode(F.size("x"), True)).first()[0]
    if size is None:
        return None
    fit = distinct.where(F.size("x") == size)
    counts, upper, lower = _added(fit.mapInArrow(lambda b: _sums(b, size), "row int, parts array<long>"))
    n, sums = counts[0], tuple((a << 31) + b for a, b in zip(upper, lower))

    def covariance(model: Whitening, whitened: bool) -> np.ndarray:
        return np.array(_added(fit.mapInArrow(lambda b: _products(b, model, whitened), "row int, parts array<double>"))) / n

    model = Whitening(n, sums, np.empty(0), np.empty((size, 0)), 0.0, 0.0)
    centred = covariance(model, whitened=False)
    centred = (centred + centred.T) / 2
    variances, directions = largest_eigenpairs(centred, components)
    model = replace(model, variances=variances, directions=directions, trace=float(np.trace(centred)))
    if not len(variances):
        return model
    error = np.abs(covariance(model, whitened=True) - np.eye(len(variances))).max()
    return replace(model, identity_error=float(error))


def whiten(gridded: DataFrame, model: Whitening) -> DataFrame:
    """The rows of ``on_grid`` that have the model's length, with ``deviation`` and ``whitened`` (one number per
    component). ``deviation`` is the exact sum of (n * x - sums)^2, missing where it does not fit a long."""
    size = len(model.sums)
    sums = np.array([s & (1 << 64) - 1 for s in model.sums], np.uint64).view(np.int64)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def of(column: pa.Array) -> pa.Array:
        x = _matrix(column, size)
        # Whole numbers wrap around at 2^64, so a sum that fits is right whatever its parts were.
        deviation = ((x * np.int64(model.n) - sums) ** 2).sum(axis=1)
        too_large = ((x - model.mean) ** 2).sum(axis=1) * float(model.n) ** 2 >= 2.0**63
        whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(deviation, mask=too_large), whitened], ["deviation", "whitened"])

    found = gridded.where(F.size("x") == size).withColumn("_white", of("x"))
    return found.select(*gridded.columns, "_white.deviation", "_white.whitened")
