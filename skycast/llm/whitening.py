"""Whitening vectors: centred, turned to their principal directions and scaled to variance one.

Each partition keeps the eigenvalues and eigenvectors of its scatter matrix and brings them up
to date by centred rank-one terms: the new eigenvalues are the roots of a secular equation, and
directions that a term doesn't touch stay as they are. Spectra of partitions are joined by the
same updates. A last pass over all vectors forms their covariance in the directions found, which
is diagonal but for rounding, and its eigenvectors turn the directions to their exact place.

A batch of rows is first turned into as many rows as there are dimensions, with the same scatter,
so the number of updates doesn't grow with the rows of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycast.llm.rows import packed

#: Spectra are joined in so many groups, then in fewer, until one is left.
GROUPS = (4096, 256, 16, 1)
SPECTRUM = "part long, n long, sums array<double>, roots array<double>, directions array<double>"


@np.errstate(divide="ignore", invalid="ignore")
def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(z² / (poles - x)) = 0, one after each pole, for rising poles and z
    without zeros, with the matrix of poles less roots, which is exact even next to a pole."""
    k, weight = len(poles), z * z
    upper = np.append(poles[1:], poles[-1] + weight.sum())
    middle = (upper - poles) / 2
    value = 1 + (weight[:, None] / (poles[:, None] - (poles + middle))).sum(0)
    # Each root is measured from the nearer pole of its interval. The last has no upper pole.
    near_upper = (value < 0) & (np.arange(k) < k - 1)
    origin = np.where(near_upper, upper, poles)
    apart = poles[:, None] - origin
    low = np.where(near_upper, -middle, np.where(value < 0, middle, 0.0))
    high = np.where(near_upper, 0.0, np.where(value < 0, upper - poles, middle))
    x, before = (low + high) / 2, np.tri(k).T  # before[i, j]: pole i isn't beyond root j
    left, right = poles - origin, upper - origin
    for _ in range(60):
        inverse = 1 / (apart - x)
        value = 1 + weight @ inverse
        inverse *= inverse
        slope = weight @ inverse
        inverse *= before
        slope_left = weight @ inverse
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # A function with the two next poles and the same value and slopes has its root near by.
        a, b = left - x, right - x
        c = value - a * slope_left - b * (slope - slope_left)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
        step[-1] = a[-1] + a[-1] ** 2 * slope_left[-1] / (value[-1] - a[-1] * slope_left[-1])
        new = x + step
        inside = (new >= low) & (new <= high) & (new != 0)  # 0 is the pole itself
        x, step = np.where(inside, new, (low + high) / 2), np.where(inside, step, high - low)
        if (np.abs(step) <= 1e-12 * np.abs(x)).all():  # the digits that are right double with each step
            break
    return origin + x, apart - x


def updated(roots: np.ndarray, directions: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors (columns) of a matrix after ``term`` times its
    transpose is added to it."""
    z, directions = directions.T @ term, directions.copy()
    length = np.linalg.norm(z)
    least = 1e-15 * (max(roots[-1], 0) + length**2)  # smaller changes are rounding
    # Of equal eigenvalues only one direction is touched: turn the others away from the term.
    for i in np.flatnonzero(np.diff(roots) <= least):
        both = np.hypot(z[i], z[i + 1])
        if both > 0:
            c, s = z[i + 1] / both, z[i] / both
            directions[:, [i, i + 1]] = directions[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, both
    live = np.flatnonzero(np.abs(z) * length > least)
    if len(live):
        poles = roots[live]
        new, gap = secular_roots(poles, z[live])
        # The term for which these roots are exact; with it the new directions are orthogonal.
        ratio = -gap.copy()
        others = poles[None, :] - poles[:, None]
        np.fill_diagonal(others, 1)
        ratio /= others
        exact = np.sqrt(np.abs(np.prod(ratio, 1))) * np.sign(z[live])
        turn = exact[:, None] / gap
        roots = roots.copy()
        roots[live], directions[:, live] = new, directions[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    order = np.argsort(roots, kind="stable")
    return roots[order], directions[:, order]


@dataclass
class Spectrum:
    """Number and sums of some vectors, and the spectrum of their scatter about their mean."""

    n: int
    sums: np.ndarray
    roots: np.ndarray
    directions: np.ndarray

    @classmethod
    def empty(cls, d: int) -> Spectrum:
        return cls(0, np.zeros(d), np.zeros(d), np.eye(d))

    def add(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Takes in other vectors, given by rank-one terms (rows) of their scatter."""
        if self.n and n:
            terms = np.vstack([terms, (sums / n - self.sums / self.n) * np.sqrt(self.n / (self.n + n) * n)])
        for term in terms:
            self.roots, self.directions = updated(self.roots, self.directions, term)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        if len(rows):
            self.add(len(rows), rows.sum(0), np.linalg.qr(rows - rows.mean(0), mode="r"))

    def join(self, other: Spectrum) -> None:
        self.add(other.n, other.sums, (other.directions * np.sqrt(np.maximum(other.roots, 0))).T)


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, d: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)


@dataclass
class Whitening:
    """Mean, principal directions (columns, by falling variance) and variances of ``n`` vectors."""

    n: int
    sums: list[int | float]
    directions: np.ndarray
    variances: np.ndarray

    @property
    def size(self) -> int:
        return len(self.sums)

    def apply(self, rows: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened entries of each row; NaN in a direction without variance."""
        e = self.variances[:k]
        scale = np.full(len(e), np.nan)
        np.divide(1, np.sqrt(np.maximum(e, 0)), out=scale, where=e > 1e-13 * max(self.variances.sum(), 0))
        return (rows - np.array(self.sums, np.float64) / self.n) @ self.directions[:, :k] * scale


def _sum_of_products(vectors: DataFrame, d: int, of) -> np.ndarray:
    """The sum over all vectors of ``of(rows)``'s products with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = of(_matrix(batch.column(0), d))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(len(total)), pa.int64()), "products": [*total]})

    sums = vectors.mapInArrow(partial, "row long, products array<double>")
    sums = sums.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product").alias("product"))
    found = sums.toPandas()  # dimensions squared
    total = np.zeros((found["row"].max() + 1,) * 2)
    total[found["row"], found["column"]] = found["product"]
    return total


def fit(vectors: DataFrame, column: str) -> Whitening | None:
    """The whitening of all vectors of a column; None if there is none. Vectors that aren't
    ``finite`` don't count, nor do those of another length than most."""
    of_size = vectors.where(finite(F.col(column))).groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if of_size is None or not of_size["d"]:
        return None
    d, n = of_size["d"], of_size["count"]
    vectors = vectors.where(finite(F.col(column)) & (F.size(column) == d)).select(column)

    def row(part: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [s.n], "sums": [s.sums], "roots": [s.roots], "directions": [s.directions.ravel()]})

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        spectrum = Spectrum.empty(d)
        for batch in batches:
            spectrum.add_rows(_matrix(batch.column(0), d))
        if spectrum.n:
            yield pa.RecordBatch.from_pandas(row(TaskContext.get().partitionId(), spectrum), preserve_index=False)

    def joined(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        spectrum = Spectrum.empty(d)
        for p in parts.sort_values("part").itertuples():
            spectrum.join(Spectrum(p.n, p.sums, p.roots, p.directions.reshape(d, d)))
        return row(key[0], spectrum)

    spectra = vectors.mapInArrow(of_partition, SPECTRUM)
    for groups in GROUPS:
        spectra = spectra.groupBy((F.col("part") % groups).alias("part")).applyInPandas(joined, SPECTRUM)
    first = spectra.first()
    directions = np.array(first["directions"]).reshape(d, d)
    # Sums of whole numbers are exact.
    sums = vectors.select(F.posexplode(column).alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("total")).orderBy("at").collect()
    sums = [r["total"] for r in sums]
    mean = np.array(sums, np.float64) / n
    covariance = _sum_of_products(vectors, d, lambda rows: (rows - mean) @ directions) / n
    variances, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    return Whitening(n, sums, (directions @ turn)[:, ::-1], variances[::-1])


def whitened(vector: Column, whitening: Whitening, k: int) -> Column:
    """The first ``k`` whitened entries of a vector."""

    @F.arrow_udf("array<double>")
    def entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = whitening.apply(_matrix(batch, whitening.size), k)
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel(), from_pandas=True))

    return entries(vector)


def identity_error(vectors: DataFrame, column: str, whitening: Whitening, k: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    live = int(np.isfinite(whitening.apply(np.zeros((1, whitening.size)), k)).sum())
    if not live:
        return 0.0
    covariance = _sum_of_products(vectors.select(column), whitening.size, lambda rows: whitening.apply(rows, live)) / whitening.n
    return float(np.abs(covariance - np.eye(live)).max())


def with_whitened(rows: DataFrame, column: str, k: int) -> tuple[DataFrame, Whitening | None]:
    """``row`` with all columns of the input and its vector ``whitened``, for every row whose
    vector counts, and the whitening itself."""
    whitening = fit(rows, column)
    fits = finite(rows[column]) & (F.size(rows[column]) == (whitening.size if whitening else -1))
    kept = packed(rows.where(fits))
    vector = F.col("row").getField(column)
    return kept.withColumn("whitened", whitened(vector, whitening, k) if whitening else F.lit(None).cast("array<double>")), whitening


def whitening_digest(rows: DataFrame, column: str = "vector", k: int = 32) -> DataFrame:
    """One row per vector of whole numbers and component, up to ``k``: the number of vectors, the
    vector's squared distance from their mean, times that number squared (NULL beyond a long), its
    whitened entry, the component's share of all variance, and how far the covariance of all
    whitened vectors is from the identity."""
    found, whitening = with_whitened(rows, column, k)
    n, sums, shares, error = (0, [0], [0.0], 0.0)
    if whitening:
        n, sums = whitening.n, whitening.sums
        shares = (whitening.variances / (whitening.variances.sum() or 1.0)).tolist()
        error = identity_error(rows.where(finite(F.col(column)) & (F.size(column) == whitening.size)), column, whitening, k)
    vector, total = F.col("row").getField(column), F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    distance = F.aggregate(
        F.zip_with(vector, total, lambda x, s: (n * x - s).cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"),
        lambda a, x: (a + x * x).cast("decimal(38,0)"),
    )
    found = found.select("row.vec_id", distance.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, shares)), F.col("at"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
