"""A fixed-point solver for x = step(x), where x has one value per key and is too large to collect to the driver."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from touchline.operators.limits import compute_partition_count
from touchline.session import overridden
from touchline.sources.scratch import materialize_with_metrics, get_checkpoint_strategy

logger = logging.getLogger(__name__)

# Number of previous steps combined by Anderson acceleration.
_HISTORY_SIZE = 16

# An accelerated step is rejected if it increases the squared residual by more than this factor.
_MAX_RESIDUAL_GROWTH = 4.0

# The solver has stalled if this many steps have not halved the residual.
_STALL_WINDOW_STEPS = 30


def solve_fixed_point(
    initial_values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    tolerance: float,
    max_steps: int = 1000,
    stall_tolerance: float = 0.0,
) -> DataFrame:
    """Iterate a convergent `step` until no value changes by more than `tolerance`.

    The DataFrames have one row per key: the `key` columns and a double `value`. Each step scans the data, so Anderson
    acceleration is used to reduce the step count: the next x is the weighted sum of recent results that minimizes the
    combined residual. That history stays distributed as short arrays per key; only residual metrics are collected.

    Args:
        stall_tolerance: A nearly singular problem can stall before reaching `tolerance`. If the residual is then
            within this looser tolerance, the result is returned with a warning.

    Raises:
        ArithmeticError: If the solver does not converge within `max_steps`, or the residual does not improve for
            three stall windows.
    """
    # A checkpoint only preserves its partitioning when adaptive execution is off. The history arrays then stay in
    # their partitions between steps, and only the new values are shuffled.
    num_partitions = compute_partition_count(
        initial_values.sparkSession, initial_values.count()
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with overridden(initial_values.sparkSession, conf_overrides):
        return _iterate(
            initial_values, step, key, tolerance, max_steps, stall_tolerance
        )


def _iterate(
    initial_values: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    tolerance: float,
    max_steps: int,
    stall_tolerance: float,
) -> DataFrame:
    state = initial_values.selectExpr(
        *key, "array(value) AS results", "CAST(array() AS ARRAY<DOUBLE>) AS residuals"
    )
    weights = np.ones(1)
    gram_matrix = np.zeros((0, 0))
    residual_norms: list[float] = []
    inner_products_sql = ", ".join(
        f"sum(residuals[0] * get(residuals, {lag}))" for lag in range(_HISTORY_SIZE)
    )

    for iteration in range(max_steps):
        current = state.selectExpr(
            "*", f"{_weighted_sum_sql('results', weights)} AS tried"
        )
        next_values = step(current.selectExpr(*key, "tried AS value"))
        candidate_state, metrics = materialize_with_metrics(
            next_values.join(current, list(key)).selectExpr(
                *key,
                f"slice(array(value) || results, 1, {_HISTORY_SIZE}) AS results",
                f"slice(array(value - tried) || residuals, 1, {_HISTORY_SIZE}) AS residuals",
            ),
            "coalesce(max(abs(residuals[0])), 0D) AS largest",
            f"array({inner_products_sql}) AS products",
            keep=get_checkpoint_strategy(iteration),
        )
        residual_norms.append(metrics["largest"])
        if residual_norms[-1] <= (
            max(stall_tolerance, tolerance)
            if _has_stalled(residual_norms)
            else tolerance
        ):
            if residual_norms[-1] > tolerance:
                logger.warning(
                    "The solver stalled at a residual of %.1e, above its tolerance.",
                    residual_norms[-1],
                )
            return candidate_state.selectExpr(*key, "results[0] AS value")
        if (
            len(residual_norms) - residual_norms.index(min(residual_norms))
            > 3 * _STALL_WINDOW_STEPS
        ):
            break

        history_size = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        inner_products = np.array(metrics["products"][:history_size])
        if (
            len(weights) > 1
            and not inner_products[0] <= _MAX_RESIDUAL_GROWTH * gram_matrix[0, 0]
        ):
            # The accelerated step overshot. Reset the history and take a plain step from the last accepted state.
            gram_matrix = gram_matrix[:1, :1]
        else:
            state = candidate_state
            gram_matrix = np.block(
                [
                    [inner_products[None, :]],
                    [
                        inner_products[1:, None],
                        gram_matrix[: history_size - 1, : history_size - 1],
                    ],
                ]
            )
        weights = _solve_mixing_weights(gram_matrix)
    raise ArithmeticError(
        f"No fixed point after {len(residual_norms)} steps; the least residual was {min(residual_norms):.1e}."
    )


def _has_stalled(residual_norms: Sequence[float]) -> bool:
    return (
        len(residual_norms) > _STALL_WINDOW_STEPS
        and min(residual_norms[-_STALL_WINDOW_STEPS:])
        > min(residual_norms[:-_STALL_WINDOW_STEPS]) / 2
    )


def _weighted_sum_sql(array_column: str, weights: np.ndarray) -> str:
    """Return SQL for the weighted sum of an array's leading elements."""
    weight_literals = ", ".join(f"{float(weight)}D" for weight in weights)
    terms = f"transform(array({weight_literals}), (weight, age) -> weight * {array_column}[age])"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of a weighted sum of vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
