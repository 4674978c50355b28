"""Randomised SVD of a tall sparse matrix stored as DataFrame rows (Halko, Martinsson and Tropp, SIAM Review 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelstar.llm.batches import Batches, Columns, map_batches

_OVERSAMPLING = 16

# A batch this small touches few columns, so it is fastest to multiply as a dense matrix over just those columns.
_ROW_BATCH_SIZE = 64

_PRODUCT_SCHEMA = "matrix int, vector int, product binary"

# Column indices and values for a batch of rows, as two arrays of the same shape. Out-of-range indices are padding.
SparseRows = tuple[np.ndarray, np.ndarray]


def randomised_svd(
    rows: DataFrame, n_columns: int, rank: int, passes: int = 3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and a matrix whose columns are the corresponding right singular vectors.

    ``rows`` must have the array columns ``columns`` and ``values``. Each pass is a power iteration that multiplies an
    initially random basis by ``A.T @ A``. Each task computes a partial product from its own rows, and one task per
    vector sums the results. Only the basis, ``n_columns`` by ``rank`` plus oversampling, has to fit on one machine.
    """
    product = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(passes):
        basis = np.linalg.qr(product).Q
        product = _compute_gram_product(rows, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return (
        np.sqrt(eigenvalues[top_indices]),
        np.linalg.qr(product @ eigenvectors[:, top_indices]).Q,
    )


def leading_basis(
    rows: SparseRows, n_columns: int, rank: int, seed: int = 0
) -> np.ndarray:
    """Return an oversampled orthonormal basis approximating the top ``rank`` right singular vectors of a few rows."""
    basis = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    # A small multiple of the random basis keeps the product full rank when there are too few rows.
    product = 1e-3 * basis
    _accumulate_gram_product(product, rows, basis)
    return np.linalg.qr(product).Q


def sketch_matrices(
    source: DataFrame,
    to_rows: Callable[[Batches], Iterable[tuple[int, SparseRows]]],
    bases: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Compute a small dense sketch ``B`` of each tall matrix ``A`` to use in its place in an SVD.

    ``to_rows`` converts batches of ``source`` into sparse rows, paired with their matrix's index in ``bases``. One pass
    accumulates ``A.T @ A @ basis`` over all rows. ``B.T @ B`` is the Nystrom approximation from that product: it equals
    ``A.T @ A`` on the span of the basis, and is exact if the basis captures the full rank of ``A``.
    """
    bases = [basis.astype(np.float32) for basis in bases]

    def multiply(batches: Batches) -> Iterator[Columns]:
        products = [np.zeros(basis.shape) for basis in bases]
        for matrix_id, rows in to_rows(batches):
            _accumulate_gram_product(products[matrix_id], rows, bases[matrix_id])
        for matrix_id, product in enumerate(products):
            yield from _product_rows(matrix_id, product.T.astype(np.float32))

    sketches = []
    for basis, product in zip(
        bases,
        _sum_products(
            map_batches(source, multiply, _PRODUCT_SCHEMA), bases, np.float32
        ),
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        is_significant = eigenvalues > 1e-6 * eigenvalues.max(initial=0)
        sketches.append(
            (
                product
                @ eigenvectors[:, is_significant]
                / np.sqrt(eigenvalues[is_significant])
            ).T
        )
    return sketches


def _accumulate_gram_product(
    product: np.ndarray, rows: SparseRows, basis: np.ndarray
) -> None:
    dense_indices = np.zeros(rows[0].max(initial=0) + 1, int)
    for start in range(0, len(rows[0]), _ROW_BATCH_SIZE):
        columns, values = (part[start : start + _ROW_BATCH_SIZE] for part in rows)
        used_cols = np.flatnonzero(np.bincount(columns.ravel()) > 0)
        dense_indices[used_cols] = np.arange(len(used_cols))
        dense = np.zeros((len(used_cols), len(columns)), np.float32)
        dense[dense_indices[columns], np.arange(len(columns))[:, None]] = values
        used_cols = used_cols[used_cols < len(basis)]
        product[used_cols] += dense[: len(used_cols)] @ (
            dense[: len(used_cols)].T @ basis.take(used_cols, axis=0)
        )


def _compute_gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    vectors = np.ascontiguousarray(basis.T, np.float32)

    def multiply(batches: Batches) -> Iterator[Columns]:
        products = np.zeros(vectors.shape)
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["columns"]).to_numpy()
            columns = batch["columns"].flatten().to_numpy().astype(int)
            values = batch["values"].flatten().to_numpy()
            for vector, product in zip(vectors, products):
                projection = np.bincount(row_indices, values * vector[columns])
                product += np.bincount(
                    columns, values * projection[row_indices], len(vector)
                )
        yield from _product_rows(0, products)

    return _sum_products(
        map_batches(rows, multiply, _PRODUCT_SCHEMA), [basis], np.float64
    )[0]


def _product_rows(matrix_id: int, products: np.ndarray) -> Iterator[Columns]:
    if products.any():
        vector_ids = np.arange(len(products))
        yield {
            "matrix": [matrix_id] * len(vector_ids),
            "vector": vector_ids,
            "product": [row.tobytes() for row in products],
        }


def _sum_products(
    products: DataFrame, bases: Sequence[np.ndarray], dtype: type
) -> list[np.ndarray]:
    """Sum the partial products for each vector. There is one per task, so they are streamed rather than buffered."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(part.as_buffer(), dtype).astype(float)
            for batch in batches
            for part in batch["product"]
        )
        matrix_id, vector_id = (pa.array([value], pa.int32()) for value in key)
        yield pa.record_batch(
            {
                "matrix": matrix_id,
                "vector": vector_id,
                "product": [sum(parts).tobytes()],
            }
        )

    results = [np.zeros(basis.shape) for basis in bases]
    for matrix_id, vector_id, product in (
        products.groupBy("matrix", "vector")
        .applyInArrow(sum_group, _PRODUCT_SCHEMA)
        .collect()
    ):
        results[matrix_id][:, vector_id] = np.frombuffer(product)
    return results
