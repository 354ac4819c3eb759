"""Runner ratings adjusted for customer rating bias.

A rating is modelled as the global mean plus a runner effect plus a customer effect, with a ridge
penalty on all effects. Given the runner effects, each customer effect has a closed form.
Substituting it leaves a positive definite system over runners, which the conjugate gradient method
solves in about ten iterations. The numbers of runners and customers both grow with the data, so
all vectors are kept in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.plans.delivery.runners import is_valid_rating
from tillwise.plans.delivery.runs import build_order_headers
from tillwise.scratch import materialize

PENALTY = 5.0
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


def compute_adjusted_runner_ratings(
    ratings: DataFrame,
    order_lines: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each rated runner's mean rating and expected rating from an average customer.

    Only valid ratings on orders with a known customer are included. Every adjusted rating is
    within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique")
    pairs = materialize(_aggregate_rating_pairs(ratings, order_lines), "rating-pairs")
    global_mean = pairs.agg(F.sum("total") / F.sum("ratings")).first()[0] or 0.0
    solution = _solve_conjugate_gradient(
        _build_initial_state(pairs, global_mean, penalty), pairs, penalty, tolerance
    )
    adjusted_rating = (F.col("effect") + global_mean).alias("adjusted_rating")
    return solution.select("runner_id", "ratings", "mean_rating", adjusted_rating)


def _aggregate_rating_pairs(ratings: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the rating count (`ratings`) and sum (`total`) for each runner-customer pair."""
    valid_ratings = drop_null_rows(ratings, "runner_id").filter(is_valid_rating())
    return (
        lookup(
            valid_ratings,
            build_order_headers(drop_null_rows(order_lines, "customer_id")),
            "order_id",
        )
        .groupBy("runner_id", "customer_id")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("total"))
    )


def _with_customer_effects(
    pairs: DataFrame, source_df: DataFrame, penalty: float, **targets: Column
) -> DataFrame:
    """Add the fitted customer effect for each target, multiplied by the pair's rating count."""
    penalised_count = F.sum("ratings") + penalty
    effects = source_df.groupBy("customer_id").agg(
        *(
            (F.sum(target) / penalised_count).alias(name)
            for name, target in targets.items()
        )
    )
    return lookup(pairs, effects, "customer_id").withColumns(
        {name: F.col(name) * F.col("ratings") for name in targets}
    )


def _build_initial_state(
    pairs: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Build the initial solver state, with all runner effects set to zero.

    `margin` is the matrix row sum, which equals the row's diagonal dominance margin.
    """
    centred_total = F.col("total") - F.col("ratings") * global_mean
    state = (
        _with_customer_effects(
            pairs, pairs, penalty, of_surplus=centred_total, of_ratings=F.col("ratings")
        )
        .groupBy("runner_id")
        .agg(
            F.sum("ratings").alias("ratings"),
            (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
            (F.sum(F.col("ratings") - F.col("of_ratings")) + penalty).alias("margin"),
            F.sum(centred_total - F.col("of_surplus")).alias("residual"),
        )
    )
    return materialize(state, "effects").withColumns(
        {"effect": F.lit(0.0), "step": F.lit(0.0)}
    )


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the system matrix times `step`, and materialize to truncate the lineage."""
    pairs_with_step = lookup(pairs, state.select("runner_id", "step"), "runner_id")
    customer_terms = (
        _with_customer_effects(
            pairs, pairs_with_step, penalty, absorbed=F.col("ratings") * F.col("step")
        )
        .groupBy("runner_id")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    matvec = (F.col("ratings") + penalty) * F.col("step") - F.col("absorbed")
    joined_df = state.join(customer_terms, "runner_id")
    return materialize(
        joined_df.withColumn("image", matvec).drop("absorbed"), "effects"
    )


def _solve_conjugate_gradient(
    state: DataFrame, pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("step")
    matvec = F.col("image")
    preconditioned_residual = residual / (F.col("ratings") + penalty)
    # The matrix is diagonally dominant, so this bounds the error of each effect.
    error_bound = F.max(F.abs(residual) / F.col("margin"))
    prev_norm_sq = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm_sq, error = state.agg(
            F.sum(residual * preconditioned_residual), error_bound
        ).first()
        if error is None or error <= tolerance:
            return state
        state = state.withColumn(
            "step", preconditioned_residual + direction * (norm_sq / prev_norm_sq)
        )
        state = _with_matrix_vector_product(state, pairs, penalty)
        step_size = norm_sq / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        prev_norm_sq = norm_sq
    raise ArithmeticError(
        f"The effects did not converge in {MAX_ITERATIONS} iterations"
    )
