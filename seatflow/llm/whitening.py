"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

The covariance matrix is never built. Its leading eigenvectors are found by a
Jacobi-Davidson method that only needs products of the matrix with a few
vectors, and each product is a pass of Spark over the centred embeddings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm.common import read_table, written

#: Embeddings are counted in whole steps of 1 / STEPS, so that sums over them are exact.
STEPS = 256

#: Entries of this size or more, which no embedding has, make a vector unusable like non-finite ones.
TOO_LARGE = float(1 << 22)

#: The first subspace has so many vectors, and it is cut back to the best ones when it has MOST.
FIRST, MOST = 16, 48

#: Steps of MINRES on a correction equation, and by how much they should lower its residual.
INNER_STEPS, INNER_GAIN = 5, 1e-4

#: A pair is found when its residual, over the largest eigenvalue, is below this: rounding allows little less.
RESIDUAL = 2e-15

Product = Callable[[np.ndarray], np.ndarray]


def solve_corrections(product: Product, shifts: np.ndarray, away: np.ndarray, right: np.ndarray) -> np.ndarray:
    """MINRES on (I - QQ')(V - shift)(I - QQ') t = right, Q being away, for all columns side by side.

    One product with V serves a step of every column.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - away @ (away.T @ x)

    def apply(x: np.ndarray) -> np.ndarray:
        return project(product(project(x)) - x * shifts)

    def share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        norm = (b * b).sum(0)
        return np.divide((a * b).sum(0), norm, out=np.zeros_like(norm), where=norm > 0)

    rest = project(right)
    found, enough = np.zeros_like(rest), INNER_GAIN * np.linalg.norm(rest, axis=0)
    direction, image = [rest], [apply(rest)]
    for _ in range(INNER_STEPS):
        step = share(rest, image[-1])
        found += step * direction[-1]
        rest = rest - step * image[-1]
        if (np.linalg.norm(rest, axis=0) <= enough).all():
            break
        following, its_image = image[-1], apply(image[-1])
        for old, old_image in zip(direction[-2:][::-1], image[-2:][::-1], strict=True):
            part = share(its_image, old_image)
            following, its_image = following - part * old, its_image - part * old_image
        direction, image = [direction[-1], following], [image[-1], its_image]
    return project(found)


def new_directions(candidates: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the candidates add to the known orthonormal vectors."""
    kept = []
    for x in candidates.T:
        before = np.column_stack([known, *kept])
        size = np.linalg.norm(x)
        for _ in range(3):
            x = x - before @ (before.T @ x)
        if np.linalg.norm(x) > 1e-8 * size > 0:
            x = x / np.linalg.norm(x)
            kept.append(x - before @ (before.T @ x))
    return np.column_stack(kept) if kept else np.empty((len(known), 0))


def leading_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The count largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix that is only known by its products.

    Jacobi-Davidson: the best pairs within a subspace (Rayleigh-Ritz) are
    corrected by equations that MINRES solves roughly, and the corrections widen
    the subspace. Pairs are locked, largest first, once their residual is at the
    limit of double precision, or no longer shrinks close to it.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = np.linalg.qr(np.random.default_rng(11).normal(size=(size, min(size, FIRST))))[0]
    images = product(basis)
    last = np.inf
    while True:
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        open_ = count - len(values)
        residuals = images[:, :open_] - basis[:, :open_] * ritz[:open_]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0) / max(abs(ritz[0]), *np.abs(values), np.finfo(float).tiny)
        whole = basis.shape[1] + len(values) == size
        done = whole | (errors <= RESIDUAL) | ((errors <= 50 * RESIDUAL) & (errors[0] > last / 2))
        ready = len(done) if done.all() else int(np.argmin(done))
        last = errors[ready] if ready < len(errors) else np.inf
        locked, values = np.column_stack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            return values, locked
        basis, images, open_ = basis[:, ready:], images[:, ready:], open_ - ready
        best = basis[:, :open_]
        corrections = solve_corrections(product, ritz[ready : ready + open_], np.column_stack([locked, best]), -residuals[:, ready:])
        if basis.shape[1] + open_ > MOST:
            basis, images = basis[:, :FIRST], images[:, :FIRST]
        added = new_directions(corrections, np.column_stack([locked, basis]))
        if not added.shape[1]:
            added = new_directions(np.random.default_rng(len(values)).normal(size=(size, 1)), np.column_stack([locked, basis]))
        basis, images = np.column_stack([basis, added]), np.column_stack([images, product(added)])


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """Usable rows of embeddings (vec_id, embedding) as vec_id and x, whole steps of 1 / STEPS rounded down.

    A vector is left out if it is null or empty, holds a null, non-finite or
    too large entry, or differs in length from most of the others (of two
    lengths that are equally frequent, the greater one counts).
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    rows = embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("int")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(x: pa.ListArray) -> np.ndarray:
    return x.flatten().to_numpy().reshape(len(x), -1)


def summed(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors (x) of what compute makes of a matrix of some of them: an array of a fixed size and kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    rows = vectors.select("x").mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.place)])


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each usable vector's whitened coordinates on the leading principal components.

    The components are fitted on the distinct vectors of embeddings (vec_id,
    embedding), in whole steps of 1 / STEPS; every covariance has their number as
    divisor. Returns a row for each usable row and component: vec_id, component
    (from 1, falling variance), n (distinct vectors), deviation (the square of n
    times the vector's distance from the mean, exact; null if it exceeds a
    bigint), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity at most). Components without variance have no rows, so a table
    without two different vectors gives none. For vectors that are left out, see
    whole_steps. Repeated rows come out as often as they occur.
    """
    rows = whole_steps(embeddings)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    distinct = written(rows.select("x").distinct())
    n = distinct.count()
    if n < 2:
        return embeddings.sparkSession.createDataFrame([], schema)
    sums = summed(distinct, lambda x: x.sum(0, dtype=np.int64), "bigint")
    mean = sums / n
    size = len(mean)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return summed(distinct, part).reshape(block.shape) / n

    total = summed(distinct, lambda x: ((x - mean) ** 2).sum(keepdims=True)[0])[0] / n
    values, vectors = leading_eigenpairs(product, size, components)
    varied = values > 1e-13 * total
    values, vectors = values[varied], vectors[:, varied]
    scaled = vectors / np.sqrt(values)
    count = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = summed(distinct, moments) / n
    covariance = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error = float(np.abs(covariance - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            white = (x - mean) @ scaled
            rough = ((x - mean) ** 2).sum(1) * float(n) ** 2
            deviation = ((n * x.astype(np.int64) - sums) ** 2).sum(1)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(white.size, n),
                "deviation": pa.array(np.repeat(deviation, count), mask=np.repeat(rough > 9.2e18, count)),
                "whitened": white.ravel(),
                "explained": np.tile(values / total, len(x)),
                "identity_error": np.full(white.size, error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened to four components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
