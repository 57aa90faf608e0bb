"""Whitens vectors: projects them on their leading principal components, each scaled to unit variance.

The components come from Chebyshev-filtered subspace iteration. Every step multiplies a narrow block of
directions by the covariance, in one distributed pass over the centred vectors. A polynomial of such steps
damps the part of the spectrum that is not wanted; then the block is orthogonalised and turned to the best
components it holds, until each of them is certified by its residual. The covariance itself is never built.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Directions beyond the wanted ones, which let the polynomial tell them from the rest.
EXTRA_DIRECTIONS = 16
# A component is certified when covariance * component differs from its multiple by this share of the
# largest eigenvalue at most, for each of its entries.
TOLERANCE = 1e-13
LANCZOS_STEPS = 10
MAX_DEGREE = 16
# The filter must not amplify the largest component over the smallest wanted one by more than this.
MAX_AMPLIFICATION = 1e5
MAX_ROUNDS = 200
BLOCK_VALUES = 1 << 18
# Partial sums of so many tasks are added before they go to the driver.
TASKS_PER_SUM = 64


@dataclass
class Whitening:
    """n, sums and mean of the vectors, the components as columns with their variances, the total variance,
    and the largest entry by which the whitened covariance differs from the identity."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def is_finite_vector(vector: Column) -> Column:
    """Whether an array column is neither NULL nor empty and holds only finite numbers."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(usable & (F.size(vector) > 0), F.lit(False))


def packed_blocks(vectors: DataFrame) -> DataFrame:
    """The column `vector` as blocks of rows. Whole numbers take as few bytes as their range allows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch.column(0)
            if not len(arrays):
                continue
            x = arrays.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(arrays), -1)
            rows = max(1, BLOCK_VALUES // x.shape[1])
            for start in range(0, len(x), rows):
                block = x[start : start + rows]
                low = block.min(0)
                for kind in (np.uint8, np.uint16, np.uint32, np.float64):
                    data = np.minimum(block - low, np.iinfo(kind).max if kind != np.float64 else np.inf).astype(kind)
                    if (low + data == block).all():
                        break
                else:
                    low, data = low * 0, block
                kinds, task = [np.dtype(kind).str], [TaskContext.get().partitionId()]
                yield pa.RecordBatch.from_pydict(
                    {"task": task, "n": [len(block)], "kind": kinds, "low": [low.tobytes()], "data": [data.tobytes()]}
                )

    return vectors.select("vector").mapInArrow(pack, "task bigint, n bigint, kind string, low binary, data binary").checkpoint()


def sum_over_blocks(packed: DataFrame, tasks: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """part(block of vectors), added up over all blocks; its size must not depend on the rows."""

    def add_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, kind, low, data in zip(*(batch.column(c).to_pylist() for c in ("n", "kind", "low", "data"))):
                value = part(np.frombuffer(low) + np.frombuffer(data, kind).reshape(n, -1))
                total = value if total is None else total + value
        if total is not None:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"task": [task], "part": [task // TASKS_PER_SUM], "total": [total.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        total = np.sum([np.frombuffer(x) for x in table.column("total").to_pylist()], 0)
        return table.slice(0, 1).set_column(2, "total", pa.array([total.tobytes()]))

    sums = packed.mapInArrow(add_task, "task bigint, part bigint, total binary")
    if tasks > TASKS_PER_SUM:
        sums = sums.groupBy("part").applyInArrow(add, "task bigint, part bigint, total binary")
    return np.sum([np.frombuffer(r.total) for r in sorted(sums.collect(), key=lambda r: r.task)], 0)


def lowest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], size: int) -> float:
    """A lower bound, or nearly so, of the spectrum of a positive semidefinite operator, by Lanczos steps."""
    basis = np.random.default_rng(1).normal(size=(size, 1))
    basis /= np.linalg.norm(basis)
    projected = np.zeros((0, 0))
    rest = np.zeros(1)
    for step in range(min(LANCZOS_STEPS, size)):
        ahead = times(basis[:, -1:])
        column = basis.T @ ahead
        projected = np.block([[projected, column[:-1]], [column[:-1].T, column[-1:]]])
        rest = ahead - basis @ column
        rest -= basis @ (basis.T @ rest)
        if np.linalg.norm(rest) <= 1e-12 * max(np.abs(column).max(), 1e-300) or step == LANCZOS_STEPS - 1:
            break
        basis = np.hstack([basis, rest / np.linalg.norm(rest)])
    values, vectors = np.linalg.eigh(projected)
    return max(0.0, values[0] - np.linalg.norm(rest) * abs(vectors[-1, 0]))


def leading_eigenvectors(
    times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite operator, falling, their eigenvectors as columns,
    and the operator applied to these."""
    block = min(size, wanted + EXTRA_DIRECTIONS)
    lowest = lowest_eigenvalue(times, size) if block < size else 0.0
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(size, block)))[0]
    for _ in range(MAX_ROUNDS):
        ahead = times(q)
        values, turn = np.linalg.eigh((q.T @ ahead + ahead.T @ q) / 2)
        values, q, ahead = values[::-1], q @ turn[:, ::-1], ahead @ turn[:, ::-1]
        residual = np.linalg.norm(ahead - q * values, axis=0)[:wanted].max()
        if residual <= TOLERANCE * size * max(values[0], 0) or block == size:
            return values[:wanted], q[:, :wanted], ahead[:, :wanted]
        # T_m(t) with t = -1..1 on the unwanted part; each step is one pass over the vectors.
        centre, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-12 * values[0])
        growth = np.arccosh(np.maximum((values[[0, wanted - 1]] - centre) / half, 1))
        degree = int(np.clip(np.log(MAX_AMPLIFICATION) / max(growth[0] - growth[1], 1e-9), 1, MAX_DEGREE))
        before, now = q, (ahead - centre * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) - centre * now) / half - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {MAX_ROUNDS} rounds: residual {residual}")


def fit_whitening(vectors: DataFrame, vector_column: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Learn from every vector, all of which must be finite and of one length; None if there are none.

    Components without variance are left out, so there can be fewer than asked for.
    """
    packed = packed_blocks(vectors.select(F.col(vector_column).alias("vector")))
    count, tasks = packed.agg(F.sum("n"), F.count_distinct("task")).first()
    if not count:
        return None
    sums = sum_over_blocks(packed, tasks, lambda x: x.sum(0))
    mean, size = sums / count, len(sums)
    total = sum_over_blocks(packed, tasks, lambda x: np.square(x - mean).sum(0)).sum() / count

    def times(q: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ q)

        return sum_over_blocks(packed, tasks, multiply).reshape(q.shape) / count

    values, q, ahead = leading_eigenvectors(times, size, min(components, size))
    some = values > 1e-12 * total
    values, q, ahead = values[some], q[:, some], ahead[:, some]
    whitened = (q.T @ ahead) / np.sqrt(np.outer(values, values))
    error = float(np.abs(whitened - np.eye(len(values))).max(initial=0.0))
    return Whitening(count, sums, mean, q, values, float(total), error)


def whitened(vector: Column, model: Whitening) -> Column:
    """The array of a vector's whitened components."""
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), len(mean))
        values = (x - mean) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1], values.ravel())

    return project(vector)


def whiten_vectors(
    vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1, by falling variance), n, deviation,
    whitened, explained (the component's share of all variance) and identity_error.

    deviation is the sum of (n * x - sum of all x) squared over the dimensions of a vector of whole numbers
    (others are rounded down), NULL where it needs more than 64 bits. Vectors that are NULL, empty, or hold
    NULL or non-finite entries are left out, and so are those of another length than the first id's.
    Repeated rows count as often as they occur. An empty input gives no rows; other columns are ignored.
    """
    usable = vectors.select(vectors[id_column].alias("vec_id"), vectors[vector_column].cast("array<double>").alias("vector"))
    usable = usable.where(is_finite_vector(F.col("vector")))
    length = usable.agg(F.min(F.struct("vec_id", F.size("vector").alias("size")))).first()[0]
    if length is not None:
        usable = usable.where(F.size("vector") == length["size"])
    model = fit_whitening(usable, components=components)
    if model is None or not len(model.variances):
        kind = usable.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with(F.col("vector"), sums, lambda x, s: F.try_subtract(F.try_multiply(x.cast("long"), F.lit(model.count)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    found = usable.select(
        "vec_id", deviation.alias("deviation"), F.posexplode(whitened(F.col("vector"), model)).alias("at", "whitened")
    )
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
