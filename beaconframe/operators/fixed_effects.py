"""Least squares with one constant per unit and one per period, for any number of both.

Subtracting each unit's means removes the unit constants (Frisch-Waugh-Lovell). The period constants
that best explain each variable are then found by preconditioned conjugate gradients. They stay in a
table with a row per period, and a step is one pass over the panel; no matrix is ever formed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from beaconframe.runtime import materialize_as_table

# Both are shares of a variable's sum of squares within units.
_STEP_TOLERANCE = 1e-15
_RANK_TOLERANCE = 1e-10


class PanelFit(NamedTuple):
    """``effects`` has the treatment's coefficient per response; None if the constants already explain it."""

    effects: dict[str, float | None]
    observations: int
    treated_observations: int


def fit_two_way_fixed_effects(
    panel: DataFrame, unit: str, period: str, treatment: str, responses: Sequence[str]
) -> PanelFit:
    """Fit each response on the boolean ``treatment``, given at most one row per unit and period.

    Working columns end in the number of their variable, and the treatment's is 0.
    """
    variables = [F.col(name).cast("double") for name in (treatment, *responses)]
    numbers = range(len(variables))
    centred = panel.select(
        F.col(unit).alias("unit"),
        F.col(period).alias("period"),
        F.col(treatment).alias("treated"),
        *(_demean(value, unit).alias(f"value{n}") for n, value in enumerate(variables)),
    )
    sums = ["count(*) AS size", "count_if(treated) AS treated"]
    for n in numbers:
        sums += [f"sum(value{n}) AS sum{n}", f"sum(value{n} * value{n}) AS squares{n}"]
        sums += [f"sum(value0 * value{n}) AS products{n}"]

    # Cached, the panel stays partitioned by unit, and a lost part of it is simply computed again.
    centred.persist()
    try:
        periods = materialize_as_table(
            centred.groupBy("period").agg(*map(F.expr, sums))
        )
        totals = periods.agg(
            *(F.sum(name).alias(name) for name in periods.columns[1:])
        ).first()
        if not totals["treated"]:
            return PanelFit(dict.fromkeys(responses), totals["size"] or 0, 0)
        solved = _solve_normal_equations(
            centred.select("unit", "period"),
            periods,
            [totals[f"squares{n}"] for n in numbers],
        )
    finally:
        centred.unpersist()

    # With the second term, the error is the product of the two variables' remaining errors.
    explained = solved.selectExpr(
        [f"sum(sum0 * constant{n} + constant0 * residual{n})" for n in numbers]
    ).first()
    variance, *covariances = (totals[f"products{n}"] - explained[n] for n in numbers)
    is_determined = variance > _RANK_TOLERANCE * max(totals["squares0"], 1)
    effects = [
        covariance / variance if is_determined else None for covariance in covariances
    ]
    return PanelFit(dict(zip(responses, effects)), totals["size"], totals["treated"])


def _demean(value: Column, unit: str) -> Column:
    return value - F.avg(value).over(Window.partitionBy(unit))


def _solve_normal_equations(
    presence: DataFrame, periods: DataFrame, squares: Sequence[float]
) -> DataFrame:
    """Add each variable's ``constant`` and ``residual``, stepping until all residuals are negligible."""
    numbers = range(len(squares))
    start = (
        "sum{0}",
        "0D AS constant{0}",
        "sum{0} AS residual{0}",
        "sum{0} / size AS direction{0}",
    )
    state = periods.selectExpr(
        "period", "size", *(column.format(n) for n in numbers for column in start)
    )
    unsettled = set(numbers)
    while unsettled:
        probed, dots = _apply_normal_matrix(presence, state, sorted(unsettled))
        changes = {}
        for n in sorted(unsettled):
            error = dots[f"error{n}"]
            enough = _STEP_TOLERANCE * max(squares[n], 1)
            if error > enough and dots[f"curvature{n}"] > 0:
                length = error / dots[f"curvature{n}"]
                next_error = (
                    error
                    - 2 * length * dots[f"overlap{n}"]
                    + length**2 * dots[f"reach{n}"]
                )
                direction = F.col(f"direction{n}")
                residual = F.col(f"residual{n}") - length * F.col(f"image{n}")
                changes[f"constant{n}"] = F.col(f"constant{n}") + length * direction
                changes[f"residual{n}"] = residual
                changes[f"direction{n}"] = (
                    residual / F.col("size") + next_error / error * direction
                )
                if next_error > enough:
                    continue
            unsettled.remove(n)
        state = probed.withColumns(changes).select(state.columns)
    return state


def _apply_normal_matrix(
    presence: DataFrame, state: DataFrame, numbers: Sequence[int]
) -> tuple[DataFrame, dict[str, float]]:
    """Add each direction's ``image`` under the normal equations, and take a step's dot products in the same job."""
    images = [
        _demean(F.col(f"direction{n}"), "unit").alias(f"image{n}") for n in numbers
    ]
    stacked = state.unionByName(
        presence.join(state, "period").select("period", *images),
        allowMissingColumns=True,
    )
    probed = stacked.groupBy("period").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in stacked.columns[1:])
    )
    dots = (
        "sum(residual{0} * residual{0} / size) AS error{0}",
        "sum(direction{0} * image{0}) AS curvature{0}",
        "sum(residual{0} * image{0} / size) AS overlap{0}",
        "sum(image{0} * image{0} / size) AS reach{0}",
    )
    observed = Observation()
    stored = materialize_as_table(
        probed.observe(
            observed, *(F.expr(dot.format(n)) for n in numbers for dot in dots)
        )
    )
    return stored, observed.get
