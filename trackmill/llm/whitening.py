"""PCA whitening of embeddings, with components that are independent of floating-point rounding and row order.

1. Values are quantized to integers, and tasks compute the exact sums of their products.
2. The scatter matrix's characteristic polynomial is computed modulo many primes, distributed across tasks, and
   reconstructed with the Chinese remainder theorem.
3. Its largest roots are isolated, and one task per root computes the eigenvectors (see `exact_spectrum`).

Vectors are never shuffled. The data collected and sent to tasks grows only with the square of the dimension.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    covar_pop,
    desc,
    lit,
    posexplode,
)

from trackmill.llm.arrays import RaggedArray, split_batches
from trackmill.llm.corpus import prepare_workers
from trackmill.llm.exact_spectrum import (
    chinese_remainder,
    select_crt_primes,
    largest_roots,
    null_space,
    polynomial_modulo,
)

# Values are split into limbs for multiplication. float64 sums the limb products of ROWS_PER_PRODUCT rows exactly,
# and int64 accumulates PRODUCTS_PER_SUM such sums without overflow.
LIMB_BITS = 20
ROWS_PER_PRODUCT = 1 << 12
PRODUCTS_PER_SUM = 1 << 8
# The difference of two values below this bound fits in an int64.
ENTRY_BOUND = 2.0**61
LONG_MAX = (1 << 63) - 1


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value `c` to the integer `floor(scale * c) + offset`."""

    scale: int = 1024
    offset: int = 100_000

    def lengths(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's length, or 0 if any element is null, non-finite or too large to quantize."""
        lengths = vectors.value_lengths().to_numpy()
        is_invalid = ~(
            np.abs(vectors.flatten().to_numpy(zero_copy_only=False))
            < ENTRY_BOUND / self.scale
        )
        return np.where(
            RaggedArray(is_invalid, np.append(0, lengths.cumsum())).sums() > 0,
            0,
            lengths,
        )

    def points(
        self, batches: Iterable[pa.RecordBatch], dimension: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the ids and the quantized matrix of the valid vectors, one chunk at a time."""
        for chunk in split_batches(batches, "vector", ROWS_PER_PRODUCT * dimension):
            valid_rows = chunk.filter(self.lengths(chunk["vector"]) == dimension)
            if valid_rows.num_rows:
                values = (
                    valid_rows["vector"].flatten().to_numpy().reshape(-1, dimension)
                )
                yield valid_rows["vec_id"], np.floor(self.scale * values).astype(
                    np.int64
                ) + self.offset


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n` vectors with exact per-dimension `sums`, all in the units of `grid`.

    The rows of `components` are unit eigenvectors of the covariance, in descending eigenvalue order. `variances`
    holds the eigenvalues, and `explained` the explained variance ratios.
    """

    grid: QuantizationGrid
    n: int
    sums: Sequence[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Whitening:
    """Fit the top principal components of the valid vectors in `embeddings(vec_id, embedding)`, including duplicates.

    A row is skipped if its id or vector is null, if an element is null, non-finite or beyond 2**61 once scaled, or
    if its length is not the most common among the remaining rows. Only directions with nonzero variance become
    components, so an empty table, a single vector or identical vectors yield none. Repeated eigenvalues get a
    deterministic orthonormal basis of their eigenspace.
    """
    spark = embeddings.sparkSession
    vectors = _select_vectors(embeddings)
    moments = _exact_moments(vectors, grid, _infer_dimension(vectors, grid))
    n, sums = moments[0, 0], moments[0, 1:]
    # In integer arithmetic this is exactly n times the sum of the outer products of the centred vectors.
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    if n_components < 1 or scatter.trace() == 0:
        return Whitening(
            grid, n, sums.tolist(), np.empty((0, len(sums))), np.empty(0), np.empty(0)
        )

    primes = select_crt_primes(scatter)
    polynomial = chinese_remainder(
        _map_on_executors(spark, partial(polynomial_modulo, scatter), primes), primes
    )
    roots = largest_roots(polynomial, n_components)
    components = np.concatenate(
        _map_on_executors(spark, partial(null_space, scatter), roots)
    )
    eigenvalues = np.repeat(
        [root.value for root in roots], [root.multiplicity for root in roots]
    )
    variances = (eigenvalues / n**2).astype(float)
    explained = (eigenvalues / scatter.trace()).astype(float)
    return Whitening(grid, n, sums.tolist(), components, variances, explained)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Return `vec_id`, `whitened` and `deviation` for every row `fit_whitening` would use, including duplicates.

    `whitened` holds the centred vector's projections onto the components, each scaled to unit variance. `deviation`
    is the exact sum of `(n * value - sum) ** 2` over the dimensions, or null if that overflows a BIGINT.
    """

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Subtract the integer part of the mean in integer arithmetic, so a large mean does not cost precision.
        mean_floor, remainders = np.array(
            [divmod(total, model.n) for total in model.sums], np.int64
        ).T
        for ids, points in model.grid.points(batches, len(model.sums)):
            whitened = (
                (points - mean_floor - remainders / model.n)
                @ model.components.T
                / np.sqrt(model.variances)
            )
            list_array = RaggedArray(
                whitened.ravel(), np.arange(len(ids) + 1) * len(model.components)
            ).as_lists()
            deviations = _compute_deviations(points - mean_floor, remainders, model.n)
            yield pa.record_batch(
                {"vec_id": ids, "whitened": list_array, "deviation": deviations}
            )

    vectors = _select_vectors(embeddings).filter(lit(model.n > 0))
    return vectors.mapInArrow(
        project, "vec_id BIGINT, whitened ARRAY<DOUBLE>, deviation BIGINT"
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""
    if n_components == 0:
        return 0.0
    exploded = whitened.select("whitened", posexplode("whitened").alias("row", "value"))
    errors = [
        F.abs(
            covar_pop("value", col("whitened")[column])
            - (col("row") == column).cast("double")
        )
        for column in range(n_components)
    ]
    row_errors = exploded.groupBy("row").agg(array_max(array(*errors)).alias("error"))
    return max((row.error for row in row_errors.collect()), default=0.0)


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    prepare_workers(embeddings.sparkSession)
    vector = col("embedding").cast("array<double>").alias("vector")
    return embeddings.select(col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL AND vector IS NOT NULL"
    )


def _infer_dimension(vectors: DataFrame, grid: QuantizationGrid) -> int:
    def count_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique_counts(grid.lengths(batch["vector"]))),
                ["length", "count"],
            )

    by_length = (
        vectors.mapInArrow(count_lengths, "length INT, count BIGINT")
        .filter("length > 0")
        .groupBy("length")
    )
    most_common = (
        by_length.agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), desc("length"))
        .first()
    )
    return most_common.length if most_common else 0


def _exact_moments(
    vectors: DataFrame, grid: QuantizationGrid, dimension: int
) -> np.ndarray:
    """Sum the outer products of all vectors, each prefixed with a 1 so the first row holds the count and sums."""
    moments = np.zeros((dimension + 1, dimension + 1), object)
    if dimension:
        partials = vectors.mapInArrow(
            partial(_limb_products, grid, dimension),
            "shift BIGINT, cell BIGINT, value BIGINT",
        )
        totals = (
            partials.groupBy("shift", "cell")
            .agg(F.sum(col("value").cast("decimal(38, 0)")))
            .toArrow()
        )
        for shift, cell, total in zip(*totals.to_pydict().values(), strict=True):
            moments.flat[cell] += int(total) << shift
    return moments


def _limb_products(
    grid: QuantizationGrid, dimension: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)

    def flush() -> Iterator[pa.RecordBatch]:
        for shift, cells in sums.items():
            yield pa.record_batch(
                {
                    "shift": np.full(len(cells), shift),
                    "cell": np.arange(len(cells)),
                    "value": cells,
                }
            )
        sums.clear()

    for n_chunks, (_, points) in enumerate(grid.points(batches, dimension), 1):
        points = np.insert(points, 0, 1, axis=1)
        magnitudes = np.abs(points)
        shifts = range(0, int(magnitudes.max()).bit_length(), LIMB_BITS)
        limbs = {
            shift: np.copysign(magnitudes >> shift & (1 << LIMB_BITS) - 1, points)
            for shift in shifts
        }
        for shift_a, shift_b in product(shifts, repeat=2):
            sums[shift_a + shift_b] += (
                (limbs[shift_a].T @ limbs[shift_b]).astype(np.int64).ravel()
            )
        if n_chunks % PRODUCTS_PER_SUM == 0:
            yield from flush()
    yield from flush()


def _compute_deviations(
    centred: np.ndarray, remainders: np.ndarray, n: int
) -> pa.Array:
    """Sum squared deviations exactly in int64. Overflow wraps around, so detect it with a float64 estimate."""
    wrapped_sums = np.square(n * centred - remainders).sum(axis=1)
    approx_sums = np.square(float(n) * centred - remainders).sum(axis=1)
    return pa.array(
        wrapped_sums, mask=(approx_sums > 1.5 * LONG_MAX) | (wrapped_sums < 0)
    )


def _map_on_executors(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply an expensive `func` to a small number of `items` on the executors, returning the results in order."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                pickle.dumps(func(items[index])) for index in batch["id"].to_pylist()
            ]
            yield batch.append_column("result", pa.array(results, pa.binary()))

    indices = spark.range(
        0,
        len(items),
        numPartitions=min(len(items), spark.sparkContext.defaultParallelism),
    )
    return [
        pickle.loads(row.result)
        for row in sorted(
            indices.mapInArrow(apply, "id BIGINT, result BINARY").collect()
        )
    ]
