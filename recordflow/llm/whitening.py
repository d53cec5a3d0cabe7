"""Whiten embedding vectors with the leading eigenvectors of their covariance.

Jacobi-Davidson: the covariance is never formed, only multiplied with a few
vectors at a time, by centred sums over all vectors in one Spark pass. A
Rayleigh-Ritz step in a small subspace gives approximate eigenvectors; for each
that is not exact yet, a projected correction equation is solved roughly by
MINRES and the solution joins the subspace. Converged ones are locked: they stay
in the subspace and out of the corrections.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import job_dir

# Levels per unit that entries are rounded down to.
LEVELS = 256
# Steps of the inner solver for one correction: few, as each is a pass over all vectors.
# And corrections before giving up.
INNER_STEPS = 3
OUTER_STEPS = 200
# Vectors that the subspace grows to, in multiples of the components, before it is cut back.
SUBSPACE = 16
# Bytes of vectors in one block of the fit list, and in one of its files.
BLOCK_BYTES = 4 << 20
FILE_BYTES = 32 << 20


class Whitening(NamedTuple):
    """A fitted model: ``n`` distinct vectors with per-dimension ``sums``, and their components by falling variance."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def rounded(vector: Column) -> Column:
    """Entries in whole steps of 1/``LEVELS``; null for a vector with a null or non-finite entry, or none at all."""
    finite = F.forall(vector, lambda c: F.coalesce((F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c.cast("double")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * LEVELS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class _FitList:
    """The distinct vectors, as blocks in the shared folder, and sums over them."""

    def __init__(self, vectors: DataFrame, path: str):
        spark, size = vectors.sparkSession, F.size("x")
        vectors.distinct().write.parquet(f"{path}/distinct")
        distinct = spark.read.parquet(f"{path}/distinct")
        kinds = distinct.groupBy(size.alias("size")).agg(F.count("*").alias("n"))
        most = kinds.orderBy(F.desc("n"), F.desc("size")).first()
        self.dimensions, self.n = (most["size"], most["n"]) if most else (0, 0)
        self.centre = np.zeros(self.dimensions)
        self.sums: list[int] = []
        if not most:
            return

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = max(1, BLOCK_BYTES // (8 * dimensions))
            for batch in batches:
                x = _matrix(batch.column("x"))
                for at in range(0, len(x), rows):
                    part = x[at : at + rows]
                    # Passes over the list move few bytes when entries take no more than they need.
                    kind = np.result_type(np.min_scalar_type(part.min()), np.min_scalar_type(part.max()))
                    # Each half is summed on its own, so that no sum leaves 64 bits.
                    yield pa.RecordBatch.from_pydict({
                        "low": pa.array([(part & 0xFFFFFFFF).sum(axis=0)]), "high": pa.array([(part >> 32).sum(axis=0)]),
                        "vectors": pa.array([part.astype(kind).tobytes()], pa.binary()), "kind": [kind.str],
                    })

        dimensions = self.dimensions
        files = max(1, -(-self.n * dimensions * 8 // FILE_BYTES), min(spark.sparkContext.defaultParallelism, self.n // 1000))
        packed = distinct.where(size == dimensions).mapInArrow(blocks, "low array<long>, high array<long>, vectors binary, kind string")
        packed.repartition(files).write.parquet(f"{path}/blocks")
        self.blocks = spark.read.parquet(f"{path}/blocks")
        exact = lambda half, i: F.sum(F.get(half, i).cast("decimal(38,0)"))
        total = F.array(*(exact("high", i) * F.lit(1 << 32).cast("decimal(11,0)") + exact("low", i) for i in range(dimensions)))
        self.sums = [int(s) for s in self.blocks.agg(total.alias("s")).first()["s"]]
        self.centre = np.array([s / self.n for s in self.sums])

    def total(self, of_block) -> np.ndarray:
        """The sum of ``of_block(centred vectors)`` over all blocks, from one sum for each task."""
        centre = self.centre

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for data, kind in zip(batch.column("vectors"), batch.column("kind").to_pylist(), strict=True):
                    part = of_block(np.frombuffer(data.as_buffer(), dtype=kind).reshape(-1, len(centre)) - centre)
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict({"shape": pa.array([list(total.shape)]), "sum": pa.array([total.ravel()])})

        parts = self.blocks.select("vectors", "kind").mapInArrow(summed, "shape array<long>, sum array<double>").collect()
        return np.sum([np.array(p["sum"]).reshape(p["shape"]) for p in parts], axis=0)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``vectors``."""
        return self.total(lambda x: x.T @ (x @ vectors)) / self.n


def _correction(residual: np.ndarray, value: float, near: np.ndarray, steps: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solve (I-QQ')(A-value)(I-QQ')t = -residual by MINRES, with Q = ``near``.

    Yields each vector that has to be multiplied with A and is sent the product.
    """
    inside = lambda v: v - near @ (near.T @ v)
    v, before = inside(-residual), np.zeros_like(residual)
    beta = size = float(np.linalg.norm(v))
    answer, w, w_before = (np.zeros_like(residual) for _ in range(3))
    c, s, c_before, s_before, rest = 1.0, 0.0, 1.0, 0.0, size
    beta = 0.0
    v = v / size if size else v
    for _ in range(steps if size else 0):
        product = inside((yield v) - value * v)
        alpha = float(v @ product)
        product -= alpha * v + beta * before
        following = float(np.linalg.norm(product))
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far, turned = s_before * beta, c_before * beta
        middle, diagonal = c * turned + s * alpha, c * alpha - s * turned
        length = float(np.hypot(diagonal, following))
        if not length:
            break
        c_before, s_before, c, s = c, s, diagonal / length, following / length
        w_before, w = w, (v - middle * w - far * w_before) / length
        answer += c * rest * w
        rest *= -s
        if following <= 1e-12 * size or abs(rest) <= 1e-3 * size:
            break
        before, v, beta = v, product / following, following
    return inside(answer)


def leading_eigenvectors(times, dimensions: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix and their unit vectors, to double precision.

    ``times`` multiplies the matrix with the columns of an array.
    """
    wanted = min(components, dimensions)
    most = min(dimensions, max(SUBSPACE * wanted, wanted + 2))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, min(dimensions, 2 * wanted + 2))))[0]
    product = times(basis)
    for _ in range(OUTER_STEPS):
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = basis @ turn[:, :wanted]
        residuals = product @ turn[:, :wanted] - ritz * values[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        open_ones = np.flatnonzero(sizes > 32 * np.finfo(float).eps * max(abs(values[0]), np.finfo(float).tiny))
        if not len(open_ones) or basis.shape[1] == dimensions:
            return values[:wanted], ritz / np.linalg.norm(ritz, axis=0)
        if basis.shape[1] + len(open_ones) > most:
            keep = turn[:, : 2 * wanted]
            basis, product = basis @ keep, product @ keep
        locked = np.setdiff1d(np.arange(wanted), open_ones)
        # All corrections go step by step together, so one pass serves them all.
        solvers = {i: _correction(residuals[:, i], values[i], np.linalg.qr(ritz[:, [*locked, i]])[0], INNER_STEPS) for i in open_ones}
        asked, answers = {i: next(s, None) for i, s in solvers.items()}, []
        asked = {i: v for i, v in asked.items() if v is not None}
        while asked:
            products = times(np.column_stack(list(asked.values())))
            following = {}
            for column, i in enumerate(asked):
                try:
                    following[i] = solvers[i].send(products[:, column])
                except StopIteration as done:
                    answers.append(done.value)
            asked = following
        added = []
        for answer in answers:
            for _ in range(3):
                size = np.linalg.norm(answer)
                answer = answer / size if size else answer
                for others in (basis, *([np.column_stack(added)] if added else [])):
                    answer = answer - others @ (others.T @ answer)
            if np.linalg.norm(answer) > 0.5:
                added.append(answer / np.linalg.norm(answer))
        if not added:
            return values[:wanted], ritz / np.linalg.norm(ritz, axis=0)
        more = np.column_stack(added)
        basis, product = np.column_stack([basis, more]), np.column_stack([product, times(more)])
    raise ArithmeticError(f"no convergence after {OUTER_STEPS} corrections")


def fit_whitening(rows: DataFrame, components: int = 4, vector_col: str = "embedding") -> Whitening:
    """Fit the leading ``components`` on each distinct vector of ``rows`` once.

    Vectors are rounded first; those with a null or non-finite entry, and those of
    another length than most, take no part. There are fewer components where the
    vectors vary in fewer directions, and none without vectors.
    """
    vectors = rows.select(rounded(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    fit = _FitList(vectors, job_dir(rows.sparkSession, "whitening"))
    none = Whitening(fit.n, fit.sums, np.zeros((fit.dimensions, 0)), np.zeros(0), 0.0, 0.0)
    if fit.n < 2:
        return none
    trace = float(fit.total(lambda x: np.array([(x * x).sum()]))[0]) / fit.n
    if not trace:
        return none
    values, found = leading_eigenvectors(fit.times, fit.dimensions, components)
    some = values > 1e-12 * trace
    values, found = values[some], found[:, some]
    scaled = found / np.sqrt(values)
    covariance = fit.total(lambda x: (x @ scaled).T @ (x @ scaled)) / fit.n
    return Whitening(fit.n, fit.sums, found, values, trace, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id, ``whitened`` (one number per component) and ``deviation`` of each row with a usable vector.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared,
    in rounded steps. Rows that could take no part in the fit are left out.
    """
    n, sums, dimensions = model.n, model.sums, len(model.sums)
    scaled = model.vectors / np.sqrt(model.values)
    greatest = max((abs(s) for s in sums), default=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if len(batch) else np.zeros((0, dimensions), dtype=np.int64)
            # Beyond 64 bits, Python's own numbers keep the squares exact.
            bound = (n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + greatest) ** 2 * dimensions
            exact = np.int64 if bound < 1 << 63 else object
            away = ((n * x.astype(exact) - np.array(sums, dtype=exact)) ** 2).sum(axis=1)
            white = (x - np.array([s / n for s in sums])) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array([str(a) for a in away.tolist()], pa.string())], ["id", "whitened", "deviation"])

    usable = rows.select(F.col(id_col).alias("id"), rounded(F.col(vector_col)).alias("x")).where(F.size("x") == (dimensions or -2))
    found = usable.mapInArrow(project, f"id {rows.schema[id_col].dataType.simpleString()}, whitened array<double>, deviation string")
    return found.select(F.col("id").alias(id_col), "whitened", F.col("deviation").cast("decimal(38,0)").alias("deviation"))
