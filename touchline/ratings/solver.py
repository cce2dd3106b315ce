"""Finding the ratings under which every team's expected total equals what it achieved.

The equations are the optimum of a convex likelihood, found by preconditioned nonlinear conjugate
gradients on the log ratings. Plain fixed-point updates would stall where two teams meet very often.
Every scope has its own step lengths and stops by its own error, so its ratings depend neither on
its size nor on the scopes beside it. A scope that fits one task makes all its passes there. For the
larger ones, a pass is a join, an aggregation and a checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchline.errors import ConvergenceError
from touchline.operators.sizing import broadcast_if_small, split_hot
from touchline.schemas import to_ddl
from touchline.session import get_parallelism
from touchline.workspace import cached, materialize, pin_pass

# The Hessian is diagonally dominant by the prior's slope, so the greatest residual over that
# slope bounds every rating's relative error. A scope is done once the bound is below this value.
TOLERANCE = 1e-3

_MAX_ITERATIONS = 1000
_PAIRS_PER_TASK = 1_000_000
# No log rating moves further than this at once, which makes every step improve the fit.
_MAX_STEP_SIZE = 0.8
# Below this share of a team's curvature, its residual is floating-point noise.
_EPSILON = 1e-9


@dataclass(frozen=True)
class PairModel:
    """What a rating is `expected` to yield against another, per unit of weight.

    `slope` is the derivative of that by the own log rating, and `coupling` the sign of the one by
    the other's. Every rating also achieves `prior_observed` in made-up games of `prior_weight`
    against a rating of 1. Both functions are plain arithmetic, for columns and arrays alike.
    """

    expected: Callable[[Column, Column], Column]
    slope: Callable[[Column, Column], Column]
    coupling: int
    prior_weight: float
    prior_observed: float


def fit(terms: DataFrame, scope: Sequence[str], model: PairModel) -> DataFrame:
    """Solve every `scope` for one `value` per team and role, beside its `played` and `observed`.

    A term says that `team_id` in `role` met `opp_id` in `opp_role` with some `weight` and achieved
    `observed`. Every term must come with its mirror image.
    """
    scope = list(scope)
    amounts = ("double(weight) AS weight", "double(observed) AS observed")
    terms = terms.selectExpr(*scope, "team_id", "role", "opp_id", "opp_role", *amounts)
    small, large = split_hot(terms, scope)
    result = terms.selectExpr(
        *scope, "team_id", "role", "0L AS played", "observed", "0D AS value"
    )
    rated = small.groupBy(scope).applyInArrow(
        lambda rows: _fit_local(rows, scope, model), to_ddl(dict(result.dtypes))
    )
    return (
        rated if large is None else rated.union(_fit_distributed(large, scope, model))
    )


def _fit_local(terms: pa.Table, scope: list[str], model: PairModel) -> pa.Table:
    """Solve one scope by the steps of `_evaluated`, `_steps` and `_moved`."""
    names = ("team_id", "role", "opp_id", "opp_role", "weight", "observed")
    # A fixed order of the sums makes reruns agree to the last digit.
    terms = terms.sort_by([(name, "ascending") for name in names])
    team, role, opp, opp_role, weight, achieved = (
        terms[name].to_numpy() for name in names
    )
    teams, roles = np.unique(team), np.unique(role)
    own_code, other_code = (
        teams.searchsorted(ids) * len(roles) + roles.searchsorted(kinds)
        for ids, kinds in ((team, role), (opp, opp_role))
    )
    codes, starts, own = np.unique(own_code, return_index=True, return_inverse=True)
    other = codes.searchsorted(other_code)
    observed = np.bincount(own, achieved)

    value = np.ones(len(codes))
    direction = np.zeros(len(codes))
    for _ in range(_MAX_ITERATIONS):
        pair = value[own], value[other]
        slope = weight * model.slope(*pair)
        surplus = model.prior_observed - model.prior_weight * model.expected(value, 1.0)
        residual = observed - np.bincount(own, weight * model.expected(*pair)) + surplus
        prior_slope = model.prior_weight * model.slope(value, 1.0)
        curvature = np.bincount(own, slope) + prior_slope
        error = (np.abs(residual) / (prior_slope + _EPSILON * curvature)).max()
        if error < TOLERANCE:
            nodes = terms.select([*scope, "team_id", "role"]).take(starts)
            return pa.table(
                [*nodes.columns, np.bincount(own), observed, value],
                names=[*nodes.column_names, "played", "observed", "value"],
            )
        pull = np.bincount(own, slope * direction[other])
        product = curvature * direction + model.coupling * pull
        bend = (direction * product).sum()
        newton = (direction * residual).sum() / bend if bend else 0.0
        furthest = max(abs(newton) * np.abs(direction).max(), _MAX_STEP_SIZE)
        length = newton * _MAX_STEP_SIZE / furthest
        steepest = (residual - length * product) / curvature
        kept = (
            -(steepest * product).sum() / bend
            if bend and furthest == _MAX_STEP_SIZE
            else 0.0
        )
        value = value * np.exp(length * direction)
        direction = steepest + kept * direction
    raise ConvergenceError(f"Ratings did not settle; the error bound is {error}.")


def _fit_distributed(terms: DataFrame, scope: list[str], model: PairModel) -> DataFrame:
    """Solve scopes of any size. The pairs stay where their opponent's rating is sent, so a pass
    shuffles them once and broadcasts nothing but each scope's step."""
    node = [*scope, "team_id", "role"]
    opponent = [*scope, "opp_id", "opp_role"]
    pairs = materialize(
        terms.groupBy(*node, "opp_id", "opp_role").agg(
            count("*").alias("played"),
            *(F.sum(n).alias(n) for n in ("weight", "observed")),
        )
    )
    tasks = max(get_parallelism(terms.sparkSession), pairs.count // _PAIRS_PER_TASK)
    at_rest = expr("named_struct('value', 1D, 'direction', 0D)")
    rated = pairs.rows.withColumns({"own": at_rest, "other": at_rest})
    totals = pairs.rows.groupBy(node).agg(
        *(F.sum(n).alias(n) for n in ("played", "observed"))
    )

    solved = []
    with cached(pairs.rows.drop("played").repartition(tasks, *opponent)) as by_opponent:
        for _ in range(_MAX_ITERATIONS):
            nodes = pin_pass(
                _compute_derivatives(rated, node, model),
                error=zeroifnull(F.max("error")),
            )
            if nodes.metrics["error"] < TOLERANCE:
                parts = (rows.select(*node, "value") for rows in [*solved, nodes.rows])
                return totals.join(reduce(DataFrame.union, parts).hint("merge"), node)
            judged = nodes.rows.join(
                broadcast_if_small(_compute_step_sizes(nodes.rows, scope)), scope
            )
            solved.append(judged.where("settled"))

            moved = judged.where("NOT settled").select(
                *node, _apply_step().alias("own")
            )
            others = moved.toDF(*opponent, "other").repartition(tasks, *opponent)
            rated = (
                by_opponent.join(others.hint("shuffle_hash"), opponent)
                .select(*node, "weight", "observed", "other")
                .repartition(tasks, *node)
                .join(moved.repartition(tasks, *node).hint("shuffle_hash"), node)
            )
    raise ConvergenceError(
        f"Ratings did not settle; the error bound is {nodes.metrics['error']}."
    )


def _compute_derivatives(
    rated: DataFrame, node: list[str], model: PairModel
) -> DataFrame:
    """Per node its `residual`, its `curvature`, and the Hessian's `product` with the direction."""
    own = col("own.value")
    other = col("other.value")
    weight = col("weight")
    slope = weight * model.slope(own, other)
    sums = rated.groupBy(node).agg(
        *(F.max(f"own.{name}").alias(name) for name in ("value", "direction")),
        F.sum("observed").alias("observed"),
        F.sum(weight * model.expected(own, other)).alias("expected"),
        F.sum(slope).alias("slope"),
        F.sum(slope * col("other.direction")).alias("pull"),
    )
    value, average = col("value"), lit(1.0)
    surplus = model.prior_observed - model.prior_weight * model.expected(value, average)
    residual = col("observed") - col("expected") + surplus
    prior_slope = model.prior_weight * model.slope(value, average)
    curvature = col("slope") + prior_slope
    return sums.select(
        *node,
        *("value", "direction"),
        residual.alias("residual"),
        curvature.alias("curvature"),
        (curvature * col("direction") + model.coupling * col("pull")).alias("product"),
        (F.abs(residual) / (prior_slope + _EPSILON * curvature)).alias("error"),
    )


def _compute_step_sizes(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """Per scope whether it is `settled`, the `length` of Newton's step along the direction, and
    how much of that direction is `kept` to make the next one conjugate to it.

    After a step that had to be shortened, the directions start afresh.
    """
    bend = expr("sum(direction * product)")
    newton = zeroifnull(try_divide(expr("sum(direction * residual)"), bend))
    furthest = greatest(F.abs(newton) * F.max(F.abs("direction")), lit(_MAX_STEP_SIZE))
    length = newton * _MAX_STEP_SIZE / furthest
    overlap = expr("sum(residual * product / curvature)")
    overlap -= length * expr("sum(product * product / curvature)")
    return nodes.groupBy(scope).agg(
        (F.max("error") < TOLERANCE).alias("settled"),
        length.alias("length"),
        zeroifnull(when(furthest == _MAX_STEP_SIZE, try_divide(-overlap, bend))).alias(
            "kept"
        ),
    )


def _apply_step() -> Column:
    return struct(
        expr("value * exp(length * direction) AS value"),
        expr(
            "(residual - length * product) / curvature + kept * direction AS direction"
        ),
    )
