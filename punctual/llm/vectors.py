"""Vector validation and normalisation helpers shared by the embedding operators."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable_vector(column: str) -> Column:
    """Check that all of a vector's components are finite and at least one is non-zero."""
    all_finite = F.forall(column, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(column, lambda value: value != 0), F.lit(False)
    )


def normalise_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. A zero row stays zero.

    Rows are rescaled before squaring to avoid underflow and overflow.
    """
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.maximum(norms, 1), (norms * max_abs).ravel()
