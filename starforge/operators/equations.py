"""Solve a large, sparse linear system stored in two tables.

Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, in the Chronopoulos and
Gear (1989) variant that needs one matrix-vector product and one reduction per iteration.
"""

from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starforge.operators.products import (
    Arrays,
    BlockMatrixIteration,
    compute_block_count,
    assign_node_ids,
)

MAX_STEPS = 10_000
COUPLINGS_PER_PART = 100_000

ConvergenceCheck = Callable[[float, float], bool]


def index_unknowns(
    equations: DataFrame, order: Sequence[str], n_couplings: int
) -> DataFrame:
    """Materialize the equations, assigning each a numeric index in the `unknown` column.

    `order` does not affect the solution, but placing coupled equations close together reduces
    the shuffle in `solve`.
    """
    n_blocks = compute_block_count(
        equations.sparkSession, n_couplings, COUPLINGS_PER_PART
    )
    return assign_node_ids(equations, order, n_blocks, "unknown")


def solve(
    equations: DataFrame, couplings: DataFrame, has_converged: ConvergenceCheck
) -> DataFrame:
    """Solve a symmetric positive definite system, returning each `unknown` and its value `x`.

    `equations` comes from `index_unknowns` and has a `diagonal` and a `constant` per equation.
    `couplings` is a materialized table of off-diagonal entries: `unknown`, `other` and
    `coefficient`. `has_converged` takes the maximum absolute residual and the minimum `x`, and
    returns whether to stop.

    The couplings are shuffled once and reused across iterations. To avoid skew, those of a
    high-degree unknown are distributed across the blocks of its neighbours.
    """
    initial_state = equations.select(
        col("unknown").alias("node"),
        col("diagonal").cast("double"),
        col("constant").cast("double").alias("residual"),
    )
    entries = couplings.select("unknown", "other", "coefficient").toDF(
        "target", "source", "value"
    )
    n_blocks = compute_block_count(
        entries.sparkSession, entries.count(), COUPLINGS_PER_PART
    )
    with closing(
        BlockMatrixIteration(initial_state, entries, n_blocks, COUPLINGS_PER_PART)
    ) as system:
        _iterate_until_converged(system, has_converged)
        return system.table("x").toDF("unknown", "x")


def _iterate_until_converged(
    system: BlockMatrixIteration, has_converged: ConvergenceCheck
) -> None:
    def compute_metrics(state: Arrays) -> dict[str, float]:
        preconditioned_residual = state["operand"]
        residual = state["residual"]
        return {
            "gamma": (preconditioned_residual * residual).sum(),
            "delta": (preconditioned_residual * (residual + state["product"])).sum(),
            "worst": abs(residual).max(),
            "least": state["x"].min(),
        }

    alpha = beta = gamma = 0.0
    for _ in range(MAX_STEPS):
        system.step(_conjugate_gradient_step(alpha, beta))
        metrics = system.figures(compute_metrics)
        max_residual = metrics["worst"].max() if metrics else 0.0
        if not max_residual or has_converged(max_residual, metrics["least"].min()):
            return
        beta = metrics["gamma"].sum() / gamma if gamma else 0.0
        gamma = metrics["gamma"].sum()
        alpha = gamma / (
            metrics["delta"].sum() - (beta * gamma / alpha if alpha else 0.0)
        )
    raise RuntimeError(f"The equations did not settle within {MAX_STEPS} steps.")


def _conjugate_gradient_step(alpha: float, beta: float) -> Callable[[Arrays], Arrays]:
    """Build the update for one iteration. `operand` is the residual divided by the diagonal, so
    the full matrix times `operand` is the residual plus `product`. Missing vectors default to 0.
    """

    def update_state(state: Arrays) -> Arrays:
        vector_names = ("x", "operand", "product", "direction", "direction_product")
        state = dict.fromkeys(vector_names, 0 * state["diagonal"]) | state
        direction = state["operand"] + beta * state["direction"]
        direction_product = (
            state["residual"] + state["product"] + beta * state["direction_product"]
        )
        residual = state["residual"] - alpha * direction_product
        return {
            "diagonal": state["diagonal"],
            "direction": direction,
            "direction_product": direction_product,
            "x": state["x"] + alpha * direction,
            "residual": residual,
            "operand": residual / state["diagonal"],
        }

    return update_state
