"""Distributed least-squares solver that keeps any number of unknowns in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardsight.workspace import Snapshot, create_snapshot, write_aside

STATE_COLUMNS = ("effect", "residual", "direction")


def solve_conjugate_gradient(
    rhs: DataFrame,
    matvec: Callable[[Snapshot], DataFrame],
    keys: Sequence[str],
    tolerance: float,
) -> Snapshot:
    """Solve the normal equations for each key's ``effect``. Only dot products reach the driver.

    ``rhs`` holds each key's right-hand side as ``image`` and its diagonal preconditioner as
    ``size``. ``matvec`` receives the keys with their ``STATE_COLUMNS`` and adds ``size`` and
    ``image``, the product of the matrix and ``direction``. Iteration stops when the size-weighted
    root mean square of ``residual / size`` falls below ``tolerance``.
    """
    initial_exprs = "0D AS effect", "image AS residual", "image / size AS direction"
    state = create_snapshot(rhs.selectExpr(*keys, *initial_exprs))
    while True:
        product = create_snapshot(
            matvec(state),
            write_aside,
            size=expr("sum(size)"),
            error=expr("sum(residual * residual / size)"),
            cross=expr("sum(residual * image / size)"),
            square=expr("sum(image * image / size)"),
            curvature=expr("sum(direction * image)"),
        )
        sums = product.measures
        if not sums["error"] or not sums["curvature"] > 0:
            return state
        step_size = sums["error"] / sums["curvature"]
        # Expand the squared residual norm to get the next error without another pass.
        next_error = (
            sums["error"]
            - 2 * step_size * sums["cross"]
            + step_size**2 * sums["square"]
        )
        residual_sql = f"(residual - {step_size}D * image)"
        updated = product.rows.selectExpr(
            *keys,
            f"effect + {step_size}D * direction AS effect",
            f"{residual_sql} AS residual",
            f"{residual_sql} / size + {next_error / sums['error']}D * direction AS direction",
        )
        state = replace(product, rows=updated)
        if next_error < sums["size"] * tolerance**2:
            return state
