"""Whiten embedding vectors along the exact principal components of their scatter.

Entries become integers, so the scatter matrix ``n * sum(x x') - S S'`` is an
exact integer matrix, summed on Spark however large the table is. Its
characteristic polynomial is exact too: every prime gives it modulo that prime by
a Hessenberg reduction, as a row of a Spark job, and Chinese remainders join them.
All roots of it are real, so sign changes count them and bisection brackets each
one as narrowly as wished. Inverse iteration at a root, in integers of several
hundred bits, then gives its component, also where eigenvalues lie close together.

Only matrices of the vectors' length reach the driver, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlot.llm.tables import written

LIMB = 40  # bits in each of the three columns that carry a long sum
ROOT_BITS = 96  # binary places of an eigenvalue
SOLVE_BITS = 256  # binary places while solving for a component
GAP_BITS = 40  # roots closer than this many units of the last place share a space
EXACT = 2**50  # squares of smaller integers can be summed in two halves


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def to_integers(vector: Column, scale: int) -> Column:
    """Entries times ``scale``, rounded down. A shift of all vectors changes no result."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * scale))


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _products(x: np.ndarray) -> np.ndarray:
    """``x' x`` in exact integers: entries are cut into parts whose products sum without rounding."""
    part, rows = 20, 2**12
    out = np.zeros((x.shape[1], x.shape[1]), object)
    for first in range(0, len(x), rows):
        rest, parts = x[first : first + rows], []
        while len(parts) == 0 or rest.any():
            low = ((rest + (1 << part - 1)) & ((1 << part) - 1)) - (1 << part - 1)
            parts.append(low.astype(np.float64))
            rest = (rest - low) >> part
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                out += (a.T @ b).astype(np.int64).astype(object) << part * (i + j)
    return out


def _sums(dims: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's count, sums and products as cells, each in three columns that Spark can add up."""
    total = np.zeros((dims + 1, dims + 1), object)
    for batch in batches:
        x = _matrix(batch.column("_x"), dims)
        total[1:, 1:] += _products(x)
        total[0, 1:] += x.astype(object).sum(axis=0) if len(x) else 0
        total[0, 0] += len(x)
    if total[0, 0]:
        i, j = np.triu_indices(dims + 1)
        cells, mask = total[i, j], (1 << LIMB) - 1
        limbs = [cells & mask, cells >> LIMB & mask, cells >> 2 * LIMB]
        yield pa.RecordBatch.from_arrays(
            [pa.array(i * (dims + 1) + j), *[pa.array(c.astype(np.int64)) for c in limbs]], ["cell", "low", "mid", "high"]
        )


def scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and scatter matrix ``n * sum(x x') - S S'`` of the integer vectors ``_x``."""
    cells = vectors.mapInArrow(partial(_sums, dims), "cell long, low long, mid long, high long")
    total = np.zeros((dims + 1, dims + 1), object)
    for r in cells.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("low", "mid", "high")]).collect():
        i, j = divmod(r["cell"], dims + 1)
        total[i, j] = total[j, i] = r["low"] + (r["mid"] << LIMB) + (r["high"] << 2 * LIMB)
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, sums, n * total[1:, 1:] - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x I - matrix)`` modulo the prime ``p`` < 2**31, constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        k = m + int(below[0])
        h[[m, k]] = h[[k, m]]
        h[:, [m, k]] = h[:, [k, m]]
        u = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - u[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * u % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    polys = np.zeros((d + 1, d + 1), np.int64)
    polys[0, 0] = 1
    for m in range(d):
        weights, product = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = h[i, m] * product % p
            product = product * int(h[i, i - 1]) % p if i else product
        polys[m + 1, 1:] = polys[m, :-1]
        polys[m + 1] = (polys[m + 1] - (polys[: m + 1] * weights[:, None] % p).sum(axis=0)) % p
    return polys[d].tolist()


def _primes(bits: int) -> list[int]:
    """Primes just below 2**31 whose product has more than ``bits`` bits."""
    size = 2**31
    small = [q for q in range(3, 46341, 2) if all(q % r for r in range(3, int(q**0.5) + 1, 2))]
    found, span = [], 1 << 16
    while len(found) * 30.9 <= bits:
        size -= span
        sieve = np.ones(span, bool)
        for q in [2, *small]:
            sieve[-size % q :: q] = False
        found += (np.flatnonzero(sieve) + size).tolist()
    return found[: int(bits / 30.9) + 1]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x I - matrix)`` for a positive semidefinite integer matrix, constant first."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Coefficients are sums of products of eigenvalues, hence below (1 + trace / d) ** d.
    primes = _primes(d * (trace // d + 2).bit_length() + 2)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("p").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array([polynomial_modulo(matrix, q) for q in p])], ["p", "c"])

    tasks = min(len(primes), max(spark.sparkContext.defaultParallelism, len(primes) * d**3 // 10**9))
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    values, modulus = np.zeros(d + 1, object), 1
    for r in rows.mapInArrow(reduced, "p long, c array<long>").collect():
        p = r["p"]
        step = (np.array(r["c"], object) - values) * pow(modulus, -1, p) % p
        values, modulus = values + modulus * step, modulus * p
    return [int(c) if 2 * c < modulus else int(c - modulus) for c in values]


def roots_above(poly: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``a``, repeats counted.

    They are the sign changes of the polynomial's coefficients around ``a``.
    """
    c = poly[::-1]
    for end in range(len(c), 1, -1):
        for i in range(1, end):
            c[i] += a * c[i - 1]
    signs = [v > 0 for v in c if v]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest roots, repeats included, times ``2**bits`` and rounded up.

    All roots are real and none is negative.
    """
    d = len(poly) - 1
    scaled = [c << bits * (d - k) for k, c in enumerate(poly)]
    found = []
    for k in range(1, min(count, d) + 1):
        low, above_low = -1, d
        high = found[-1] if found else -scaled[d - 1] + 1
        above_high = roots_above(scaled, high)
        while high - low > 1:
            mid = (low + high) // 2
            if (above_low, above_high) == (k, k - 1):
                # Alone between the bounds, so the sign at ``mid`` tells on which side the root is.
                value = 0
                for c in reversed(scaled):
                    value = value * mid + c
                above = k if value and (value > 0) == (k % 2 == 0) else k - 1
            else:
                above = roots_above(scaled, mid)
            if above >= k:
                low, above_low = mid, above
            else:
                high, above_high = mid, above
        found.append(high)
    return found


def _factor(a: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors of ``a`` (integers with ``bits`` binary places) and the order of its rows."""
    a, order = a.copy(), np.arange(len(a))
    for k in range(len(a)):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1 :, k] = (a[k + 1 :, k] << bits) // a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :]) >> bits
    return a, order


def _unit(v: np.ndarray, bits: int) -> np.ndarray:
    """``v`` scaled to length one, with ``bits`` binary places."""
    extra = max(0, 2 * bits - max(int(abs(x)).bit_length() for x in v))
    v = v << extra
    norm = _square_root(int((v * v).sum()))
    return (v << bits) // max(norm, 1)


def _square_root(n: int) -> int:
    if n < 2:
        return n
    x = 1 << (n.bit_length() + 1) // 2
    while True:
        y = (x + n // x) // 2
        if y >= x:
            return x
        x = y


def components(matrix: np.ndarray, roots: list[int], root_bits: int = ROOT_BITS, bits: int = SOLVE_BITS) -> np.ndarray:
    """A unit eigenvector for each root, as rows of doubles; those of equal roots are at right angles."""
    d, found = len(matrix), []
    for k, root in enumerate(roots):
        shifted = matrix << bits
        shifted[np.diag_indices(d)] -= root << (bits - root_bits)
        lu, order = _factor(shifted, bits)
        peers = [v for v, r in zip(found, roots) if r - root < 1 << GAP_BITS]
        rng = np.random.default_rng(k)
        v = _unit(rng.integers(-(2**30), 2**30, d).astype(object), bits)
        for _ in range(3):
            v = v[order]
            for i in range(1, d):
                v[i] -= (lu[i, :i] * v[:i]).sum() >> bits
            for i in range(d - 1, -1, -1):
                v[i] = ((v[i] - ((lu[i, i + 1 :] * v[i + 1 :]).sum() >> bits)) << bits) // lu[i, i]
            v = _unit(v, bits)
            for w in peers:
                v = v - (w * ((v * w).sum() >> bits) >> bits)
            v = _unit(v, bits)
        found.append(v if v[int(np.argmax(np.abs(v)))] > 0 else -v)
    return np.array([[int(x) / (1 << bits) for x in v] for v in found]).reshape(len(found), d)


def _project(dims: int, n: int, sums: np.ndarray, axes: np.ndarray, spread: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's exact deviation and its place on every component."""
    for batch in batches:
        x = _matrix(batch.column("_x"), dims)
        if len(x) and int(np.abs(x).max()) * n + max(map(abs, sums)) < EXACT:
            centred = x * n - sums.astype(np.int64)
            # Squares in halves of 25 bits stay exact in 64-bit sums of up to 1,000 entries.
            high, low = np.abs(centred) >> 25, np.abs(centred) & (1 << 25) - 1
            add = lambda a: sum(a[:, i : i + 1000].sum(axis=1).astype(object) for i in range(0, dims, 1000))
            deviation = (add(high * high) << 50) + (add(high * low) << 26) + add(low * low)
        else:
            centred = x.astype(object) * n - sums
            deviation = (centred * centred).sum(axis=1)
        places = centred.astype(np.float64) @ axes.T / spread
        fits = [int(v) if v < 10**38 else None for v in deviation]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("_id"),
                pa.array(fits, pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(axes)), pa.array(places.ravel())),
            ],
            ["_id", "_deviation", "_whitened"],
        )


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 8, scale: int = 1024) -> DataFrame:
    """Each vector on the ``count`` strongest components, scaled to unit variance.

    Returns a row per vector and component: ``id_col``, ``component`` (from 1, by
    falling variance), ``n`` (vectors used), ``deviation`` (the sum over dimensions
    of ``(n x - S)**2``, exact, as decimal; NULL beyond 38 digits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (the largest
    difference between the whitened columns' covariance and the identity).

    Entries are used as ``floor(scale * entry)``. Vectors that are NULL or empty or
    hold a NULL or a number that is not finite are left out, and so are those whose
    length is not the commonest one (the longer one in a tie). Repeated rows count
    each time; NULL ids stay. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. Other columns are not
    carried, whatever their names.
    """
    spark = vectors.sparkSession
    entries = vectors.select(F.col(id_col).alias("_id"), F.when(usable(F.col(vector_col)), to_integers(F.col(vector_col), scale)).alias("_x"))
    x = written(entries.where(F.col("_x").isNotNull()), "integer-vectors")
    lengths = x.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dims = lengths["d"] if lengths else 1
    x = x.where(F.size("_x") == dims)
    n, sums, matrix = scatter(x, dims)
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if n and np.trace(matrix) else []
    roots = [r for r in roots if r > 1]
    axes = components(matrix, roots)
    spread = np.array([_square_root(r << ROOT_BITS) / 2**ROOT_BITS for r in roots])
    # The whitened columns' covariance follows from the exact scatter and the rounded axes.
    exact = np.vectorize(lambda v: int(v * 2**80), otypes=[object])(axes) if roots else np.zeros((0, dims), object)
    spanned = (exact @ matrix @ exact.T >> 100).astype(np.float64) / 2.0**60
    error = float(np.abs(spanned / np.outer(spread, spread) - np.eye(len(roots))).max()) if roots else 0.0
    id_type = x.schema["_id"].dataType.simpleString()
    found = x.mapInArrow(partial(_project, dims, n, sums, axes, spread), f"_id {id_type}, _deviation decimal(38,0), _whitened array<double>")
    explained = [(r / 2**ROOT_BITS) / int(np.trace(matrix)) for r in roots]
    return found.select("_id", "_deviation", F.posexplode("_whitened").alias("_k", "_w")).select(
        F.col("_id").alias(id_col),
        (F.col("_k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("_deviation").alias("deviation"),
        F.col("_w").alias("whitened"),
        F.get(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("_k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
