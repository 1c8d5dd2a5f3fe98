"""Linear algebra for the models. Spark aggregates the rows, and NumPy uses only the aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit, when

from platelot.operators.skew import skew_aware_join
from platelot.sources.scratch import materialize, release

# Columns are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_THRESHOLD = 1e-12
_RESIDUAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The row count, means and sample covariances of a few numeric columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of non-null ``columns`` in a single pass."""
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        count, means, is_constant, covariances = df.agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(*(F.min(name).eqNullSafe(F.max(name)) for name in columns)),
            array(*(covar_samp(columns[i], columns[j]) for i, j in pairs)),
        ).first()
        covariance = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, covariances):
            # Rounding error from merging partial sums can give a constant column non-zero variance.
            if not (is_constant[i] or is_constant[j]):
                covariance[i, j] = covariance[j, i] = value
        return cls(count, np.array([mean or 0.0 for mean in means]), covariance)


def invert_covariance(covariance: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or None if columns are constant or collinear, regardless of scale."""
    std_devs = np.sqrt(np.diag(covariance))
    if not std_devs.all():
        return None
    scaling = np.outer(std_devs, std_devs)
    correlation = covariance / scaling
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_THRESHOLD:
        return None
    return np.linalg.inv(correlation) / scaling


def solve_sparse_system(matrix: DataFrame, rhs: DataFrame) -> DataFrame:
    """Solve a sparse symmetric positive definite system of any size.

    ``matrix`` has ``row``, ``column`` and ``entry`` columns, and ``rhs`` has ``row`` and ``target``
    for every unknown. Returns ``row`` and ``solution``.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with a Jacobi (diagonal)
    preconditioner. It computes both inner products together, so each iteration materializes once
    and collects them as observed metrics. All vectors remain distributed as DataFrames.
    """
    diagonal = matrix.where(col("row") == col("column")).select("row", "entry")
    initial_state = rhs.join(diagonal, "row").select(
        "row",
        col("entry").alias("diagonal"),
        col("target").cast("double").alias("residual"),
        *(
            lit(0.0).alias(name)
            for name in ("solution", "direction", "direction_image")
        ),
    )
    if initial_state.isEmpty():
        return initial_state.select("row", "solution")
    state, residual_sq, curvature = _materialize_matvec(matrix, initial_state)
    threshold = residual_sq * _RESIDUAL_TOLERANCE**2
    beta = 0.0
    while not residual_sq <= threshold:
        if not curvature > 0:
            raise ArithmeticError("the matrix is not positive definite")
        alpha = residual_sq / curvature
        direction = col("residual") / col("diagonal") + beta * col("direction")
        direction_image = col("image") + beta * col("direction_image")
        updates = {
            "solution": col("solution") + alpha * direction,
            "residual": col("residual") - alpha * direction_image,
            "direction": direction,
            "direction_image": direction_image,
        }
        prev_state, prev_residual_sq = state, residual_sq
        state, residual_sq, curvature = _materialize_matvec(
            matrix, state.withColumns(updates).drop("image")
        )
        release(prev_state)
        beta = residual_sq / prev_residual_sq
        curvature -= beta * residual_sq / alpha
    return state.select("row", "solution")


def _materialize_matvec(
    matrix: DataFrame, state: DataFrame
) -> tuple[DataFrame, float, float]:
    """Return the materialized state with Az, dot(z, r) and dot(z, Az), where z = r / diag(A)."""
    preconditioned = col("residual") / col("diagonal")
    inner_products = Observation()
    on_diagonal = col("row") == col("column")
    state_cols = (
        F.max(when(on_diagonal, col(name))).alias(name) for name in state.columns[1:]
    )
    new_state = materialize(
        skew_aware_join(matrix, state.withColumnRenamed("row", "column"), ["column"])
        .groupBy("row")
        .agg(*state_cols, F.sum(col("entry") * preconditioned).alias("image"))
        .observe(
            inner_products,
            *(F.sum(preconditioned * col(c)).alias(c) for c in ("residual", "image")),
        )
    )
    return new_state, inner_products.get["residual"], inner_products.get["image"]
