"""Whiten embeddings: rotate them onto their principal components and scale each to variance 1.

The covariance matrix is never built. The Jacobi-Davidson method finds its
leading eigenvectors from products with a few directions at a time, each one pass
over the centred vectors. It keeps a search space, takes the best approximations
in it (Rayleigh-Ritz), and widens it by solving a projected correction equation
for each with MINRES. Eigenvectors are locked once their residuals are as small as
double precision allows.

Vectors are scaled to whole numbers first, so sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallykit.llm.common import pick, store

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, size, x): each entry c as floor(scale * c), packed as 64-bit numbers; rows without a finite vector go."""
    source = pick(vectors, id=id_col, vector=vector_col)
    id_type = source.schema["id"].dataType.simpleString()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(1)), 0), 0))
            size = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
            entries = batch.column(1).flatten()
            value = pc.fill_null(entries.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
            starts = np.cumsum(size) - size
            finite = np.minimum.reduceat(np.isfinite(value), starts) if len(size) else np.empty(0, bool)
            x = np.floor(np.where(np.isfinite(value), value, 0) * scale).astype(np.int64)
            packed = [x[at:at + n].tobytes() for at, n in zip(starts[finite], size[finite])]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(finite)), pa.array(size[finite], pa.int32()),
                                              pa.array(packed, pa.binary())], names=["id", "size", "x"])

    return source.mapInArrow(scaled, f"id {id_type}, size int, x binary")


class CentredVectors:
    """Distinct vectors (x, packed), stored in blocks, with their number, sums and products with their covariance matrix."""

    def __init__(self, distinct: DataFrame, size: int):
        self.size = size

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.frombuffer(b"".join(v.as_py() for v in batch.column(0)), np.int64).reshape(-1, size)
                small = x.astype(np.min_scalar_type(-int(np.abs(x).max(initial=0)) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(x)], pa.int64()), pa.array([x.sum(axis=0)], pa.list_(pa.int64())), pa.array([small.dtype.str]),
                     pa.array([small.tobytes()], pa.binary())], names=["n", "sums", "kind", "x"])

        self.blocks = store(distinct.select("x").mapInArrow(blocks, "n long, sums array<long>, kind string, x binary"), "vector-blocks")
        sums = self.blocks.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).collect()
        self.n, self.sums = (sums[0].n if sums else 0), np.zeros(size, np.int64)
        for row in sums:
            self.sums[row.pos] = row["sum"]
        self.mean = np.array([int(s) / self.n for s in self.sums]) if self.n else np.zeros(size)
        self.trace = 0.0

    def __call__(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some directions (columns), in one pass; also finds the trace of that matrix."""
        mean, size = self.mean, self.size

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(directions.size + 1)
            for batch in batches:
                for kind, data in zip(*batch.columns):
                    centred = np.frombuffer(data.as_py(), kind.as_py()).reshape(-1, size) - mean
                    total[:-1] += (centred.T @ (centred @ directions)).ravel()
                    total[-1] += np.einsum("ij,ij->", centred, centred)
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])

        parts = self.blocks.select("kind", "x").mapInArrow(products, "total array<double>")
        total = np.zeros(directions.size + 1)
        for pos, value in parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).toPandas().itertuples(index=False):
            total[pos] = value / self.n
        self.trace = total[-1]
        return total[:-1].reshape(directions.shape)


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of some directions outside an orthonormal basis, as orthonormal columns; directions inside it go."""
    found = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - found @ (found.T @ column)
        if np.linalg.norm(column) > 1e-10 * size:
            column = column / np.linalg.norm(column)
            column = column - found @ (found.T @ column)
            found = np.column_stack([found, column / np.linalg.norm(column)])
    return found[:, basis.shape[1]:]


def minres(product: Product, shifts: np.ndarray, fixed: list[np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximately solve P (A - shift) P t = right for several columns side by side, where P removes the ``fixed`` directions of each.

    Each step is one product for all columns. Every column gets the combination
    of its Lanczos vectors with the smallest residual.
    """
    count = right.shape[1]
    start = np.linalg.norm(right, axis=0)
    spaces = [(right[:, i] / start[i])[:, None] for i in range(count)]
    tables = [np.zeros((steps + 1, steps)) for _ in range(count)]
    for step in range(steps):
        moved = product(np.column_stack([space[:, -1] for space in spaces]))
        for i, space in enumerate(spaces):
            if space.shape[1] != step + 1:  # this column's equation is solved
                continue
            column = moved[:, i] - shifts[i] * space[:, -1]
            column -= fixed[i] @ (fixed[i].T @ column)
            for _ in range(2):
                part = space.T @ column
                tables[i][:step + 1, step] += part
                column = column - space @ part
            size = np.linalg.norm(column)
            tables[i][step + 1, step] = size
            if size > 1e-14 * abs(shifts[i]):
                spaces[i] = np.column_stack([space, column / size])
    found = []
    for space, table, size in zip(spaces, tables, start):
        used = min(space.shape[1], steps)
        target = np.zeros(used + 1)
        target[0] = size
        found.append(space[:, :used] @ np.linalg.lstsq(table[:used + 1, :used], target, rcond=None)[0])
    return np.column_stack(found)


def leading_eigenvectors(product: Product, size: int, wanted: int, tolerance: float = 2e-13, steps: int = 3, widest: int = 96,
                         rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and unit eigenvectors (columns) of a symmetric matrix known by its products.

    Residuals end below ``tolerance`` times the largest eigenvalue. A few more
    vectors than ``wanted`` are refined, so that close eigenvalues don't slow it.
    """
    together = min(size, 2 * wanted)
    rng = np.random.default_rng(0)
    locked, values = np.zeros((size, 0)), []
    space = orthonormal(rng.standard_normal((size, together)), locked)
    image = product(space)
    for _ in range(rounds):
        found, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        order = np.argsort(-found)
        found, turn = found[order], turn[:, order]
        ritz, moved = space @ turn, image @ turn
        residual = moved - ritz * found
        residual -= locked @ (locked.T @ residual)
        limit = tolerance * max([*values, *np.abs(found)], default=0)
        errors = np.linalg.norm(residual, axis=0)
        done = 0
        while done < len(found) and len(values) + done < wanted and errors[done] <= limit:
            done += 1
        locked, values = np.column_stack([locked, ritz[:, :done]]), [*values, *found[:done]]
        if len(values) == min(wanted, size):
            return np.array(values), locked
        if len(found) > widest:  # go on with the best part of the search space
            ritz, moved = ritz[:, :done + 3 * together], moved[:, :done + 3 * together]
        space, image = ritz[:, done:], moved[:, done:]
        open_ = [i for i in range(done, min(done + together, len(found))) if errors[i] > limit]
        fixed = [np.column_stack([locked, ritz[:, i]]) for i in open_]
        steps_left = min(steps, size - locked.shape[1] - 1)
        wider = minres(product, found[open_], fixed, -residual[:, open_], steps_left) if open_ and steps_left > 0 else np.zeros((size, 0))
        new = orthonormal(wider, np.column_stack([locked, space]))
        if not new.shape[1] and locked.shape[1] + space.shape[1] < size:
            new = orthonormal(rng.standard_normal((size, 1)), np.column_stack([locked, space]))
        if new.shape[1]:
            space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise RuntimeError(f"no convergence within {rounds} rounds")


@dataclass
class Whitening:
    """What turns vectors of whole numbers into whitened ones."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(rows: DataFrame, size: int, components: int = 4) -> Whitening:
    """Learn from the distinct vectors of :func:`whole_numbers`; components without variance are left out."""
    data = CentredVectors(rows.select("x").distinct(), size)
    if data.n < 2:
        return Whitening(data.n, data.sums, np.empty(0), np.zeros((size, 0)), np.empty(0), 0.0)
    values, vectors = leading_eigenvectors(data, size, min(components, size))
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    varied = values > 1e-12 * max(values.max(), 0)
    values, vectors = values[varied], vectors[:, varied]
    error = 0.0
    if len(values):
        scaled = vectors / np.sqrt(values)
        error = float(np.abs(scaled.T @ data(scaled) - np.eye(len(values))).max())
    return Whitening(data.n, data.sums, values, vectors, values / data.trace if data.trace else values, error)


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the leading components: id, component (from 1), n, deviation, whitened, explained and identity_error.

    Entries count as floor(scale * c). The components come from the ``n``
    distinct vectors. ``deviation`` is the exact squared distance from their
    mean, times n squared; null where 64 bits can't hold it. Null vectors and
    those with null or non-finite entries have no rows, nor do empty ones.
    Repeated rows come out each. If vectors differ in length, only those of the
    most common length (the longest of these) take part. Fewer components come
    out if the others have no variance.
    """
    rows = store(whole_numbers(vectors, scale, id_col, vector_col), "whole-vectors")
    id_type = rows.schema["id"].dataType.simpleString()
    common = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.filter(F.col("size") == size)
    model = vectors.sparkSession.sparkContext.broadcast(fit(rows, size, components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        count, n = len(fitted.values), fitted.n
        onto = fitted.vectors / np.sqrt(fitted.values)
        mean, sums = np.array([int(s) / max(n, 1) for s in fitted.sums]), [int(s) for s in fitted.sums]
        for batch in batches:
            x = np.frombuffer(b"".join(v.as_py() for v in batch.column(1)), np.int64).reshape(-1, size)
            if np.abs(x).max(initial=0) < 2**20 and n < 2**32:  # then these sums fit
                squares, mixed = (x * x).sum(axis=1).tolist(), (x @ fitted.sums).tolist()
            else:
                squares, mixed = zip(*[(sum(v * v for v in row), sum(map(int.__mul__, row, sums))) for row in x.tolist()])
            own = sum(s * s for s in sums)
            deviation = [n * n * a - 2 * n * b + own for a, b in zip(squares, mixed)]
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n, np.int64)), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()).take(pa.array(each)),
                 pa.array(((x - mean) @ onto).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                 pa.array(np.full(len(each), fitted.identity_error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "x").mapInArrow(
        project, f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
