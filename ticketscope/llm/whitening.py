"""Whitening of embeddings, with covariances recovered from exact variances.

Entries are read as whole numbers in fixed point, so sums of squares are exact in any order.  Spark adds up the
squares of every centred dimension and of every sum of two dimensions.  By the polarisation identity,
2 cov(a, b) = var(a + b) - var(a) - var(b), these variances hold the whole covariance matrix, which has one row
for each dimension and is decomposed on the driver.  Vectors are then projected on its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.frames import stored

SCALE = 1024  # fixed point: an entry c becomes floor(SCALE * c) + OFFSET
OFFSET = 100_000
LARGEST_ENTRY = float(1 << 50)  # what fixed point can hold
COMPONENTS = 8


def usable(vector: Column) -> Column:
    """Neither null nor empty, and every entry is a finite number below LARGEST_ENTRY."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def fixed_point(vectors: pa.Array, centre: np.ndarray) -> np.ndarray:
    """Entries in fixed point, one row for each vector, less `centre`."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.floor(entries * SCALE).astype(np.int64) + OFFSET - centre


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """`values`, as whole numbers of any size if a result up to `largest` would not fit 64 bits."""
    return values.astype(object) if largest >= 1 << 63 else values


def _summed(rows: DataFrame, of_batch: Callable[[pa.Array], np.ndarray]) -> list[int]:
    """What `of_batch` gives for all batches of the `vector` column, added up exactly, place by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(batch.column("vector")).astype(object) for batch in batches if len(batch))
        if np.ndim(total):
            places = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([places, pa.array(total.tolist(), pa.decimal128(38, 0))], ["place", "total"])

    added = rows.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(row.total) for row in added.orderBy("place").collect()]


def sums(centred: np.ndarray) -> np.ndarray:
    """Sum of each dimension."""
    return _exact(centred, int(np.abs(centred).max(initial=0)) * len(centred)).sum(axis=0)


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension, then of each dimension pair's sum, in the order of `combinations`."""
    most = int(np.abs(centred).max(initial=0))
    centred = _exact(centred, 4 * most * most * len(centred))
    found = [(centred * centred).sum(axis=0)]
    for i in range(centred.shape[1] - 1):
        pair = centred[:, i : i + 1] + centred[:, i + 1 :]
        found.append((pair * pair).sum(axis=0))
    return np.concatenate(found)


def covariance(n: int, totals: list[int], sums_of_squares: list[int]) -> np.ndarray:
    """Covariance matrix of n rows from `squares`; `totals` are the `sums`.

    Everything is exact up to one division for each entry.
    """
    dims = len(totals)
    variance = [n * sums_of_squares[i] - totals[i] ** 2 for i in range(dims)]
    found = np.diag([v / n**2 for v in variance])
    for (i, j), of_pair in zip(combinations(range(dims), 2), sums_of_squares[dims:]):
        both = n * of_pair - (totals[i] + totals[j]) ** 2
        found[i, j] = found[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
    return found


def _identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the whitened rows and the identity matrix."""
    entry = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [
        F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i in range(components) for j in range(i, components)
    ]
    return whitened.select(F.array_max(F.array(*errors))).first()[0]


def whiten(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each usable row of `rows` on the leading components of all of them, with variance 1 on each.

    Returns `doc` (the row as a struct, without the vector), `deviation` (n squared times the squared distance
    from the mean, in fixed point, exact), `whitened` and `explained` (one entry for each component, by falling
    variance), `n` (rows used) and `identity_error` (how far the result's covariance is from the identity).

    Rows that are not `usable` are dropped, and so are those whose vector has another length than most (the
    longer length if two are as frequent).  Components without variance are left out, so equal vectors, or
    a single one, give empty lists.  Repeated rows count as often as they occur.
    """
    vector = F.col(vector_col)
    good = rows.where(usable(vector))
    common = good.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    n, dims = (common["count"], common.dims) if common else (0, 0)
    used = good.where(F.size(vector) == dims)
    vectors = used.select(vector.alias("vector"))
    totals = _summed(vectors, lambda batch: sums(fixed_point(batch, np.zeros(dims, np.int64))))
    centre = np.array([total // n for total in totals], np.int64)
    rest = [total - n * int(middle) for total, middle in zip(totals, centre)]
    matrix = covariance(n, rest, _summed(vectors, lambda batch: squares(fixed_point(batch, centre)))) if n else np.zeros((0, 0))
    values, directions = np.linalg.eigh(matrix)
    places = [i for i in np.argsort(-values)[:components] if values[i] > values.max() * dims * np.finfo(float).eps]
    explained = [float(values[i] / np.trace(matrix)) for i in places]
    project = directions[:, places] / np.sqrt(values[places])

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def projected(batch: pa.Array) -> pa.Array:
        centred = fixed_point(batch, centre)
        most = n * (int(np.abs(centred).max(initial=0)) + 1)
        exact = _exact(centred, dims * most * most)
        deviation = ((n * exact - np.array(rest, exact.dtype)) ** 2).sum(axis=1)
        found = (centred - np.array(rest, float) / max(n, 1)) @ project
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(places), pa.int32()), pa.array(found.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation.tolist(), pa.decimal128(38, 0)), lists], ["deviation", "whitened"])

    kept = F.struct(*[c for c in rows.columns if c != vector_col])
    done = stored(used.select(kept.alias("doc"), projected(vector).alias("found")).select("doc", "found.*"), "whitened")
    error = _identity_error(done, len(places)) if places else None
    return done.select(
        "doc",
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"),
        F.lit(error).cast("double").alias("identity_error"),
    )
