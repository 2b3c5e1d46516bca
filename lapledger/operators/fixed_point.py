"""Solving a linear system whose unknowns are the rows of a table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero
from lapledger.runtime.scratch import RollingCheckpoint

_HISTORY_SIZE = 8


def solve_fixed_point(
    constants: DataFrame,
    key: str,
    spread: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
) -> DataFrame:
    """The ``value`` per key that satisfies ``value = constant + spread(value)``.

    ``constants`` has the key and a ``constant``. ``spread`` is a linear contraction from a table
    of key and ``value`` to another; a key that it leaves out gets zero. Each guess blends the
    last few steps so as to minimize the residual (Anderson acceleration), which needs about a
    quarter of the passes of plain iteration. Only a handful of dot products leave the cluster,
    and each step frees the table of the one before.
    """
    table = RollingCheckpoint(constants.sparkSession)
    state = table.write(constants)
    guess = F.col("constant")
    steps: list[int] = []
    products = np.zeros((0, 0))
    for step in count():
        steps = [*steps, step][-_HISTORY_SIZE:]
        image = F.col("constant") + coalesce_zero(F.col("value"))
        state = table.write(
            state.join(
                spread(state.select(key, guess.alias("value"))), key, "left"
            ).select(
                key,
                "constant",
                *(
                    f"{kept}_{earlier}"
                    for earlier in steps[:-1]
                    for kept in ("image", "residual")
                ),
                image.alias(f"image_{step}"),
                (image - guess).alias(f"residual_{step}"),
            )
        )
        residual = F.col(f"residual_{step}")
        error, *dots = state.agg(
            F.max(F.abs(residual) / F.greatest(F.abs(f"image_{step}"), F.lit(1.0))),
            *(F.sum(residual * F.col(f"residual_{other}")) for other in steps),
        ).first()
        if error is None or error <= tolerance:
            return state.select(key, F.col(f"image_{step}").alias("value"))
        if not np.isfinite(error):
            raise ArithmeticError(
                "the iteration diverges, so the spread is no contraction"
            )
        products = np.pad(products, (0, 1))[-len(steps) :, -len(steps) :]
        products[-1] = products[:, -1] = dots
        weights = _anderson_weights(products)
        guess = sum(
            F.col(f"image_{other}") * weight for other, weight in zip(steps, weights)
        )


def _anderson_weights(products: np.ndarray) -> list[float]:
    """Weights that sum to 1 and give the shortest blend of residuals with these dot products."""
    lengths = np.sqrt(np.diag(products))
    cosines = products / np.outer(lengths, lengths) + 1e-12 * np.eye(len(lengths))
    weights = np.linalg.solve(cosines, 1 / lengths) / lengths
    return (weights / weights.sum()).tolist()
