"""Estimate the extra units sold per point of discount, controlling for price and rating."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

#: Predictors of ``quantity_sold``, keyed by coefficient name.
PREDICTORS = {
    "discount_effect": "discount_percent",
    "price_effect": "ln(price)",
    "rating_effect": "rating",
}

#: A predictor is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_per_category(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit an ordinary least squares regression per category.

    Estimates are null if a category has too few orders or no unique solution. A single aggregation
    computes each category's means and covariances, regardless of its size. The normal equations
    are then solved column by column, for all categories at once.
    """
    variables = [*PREDICTORS.values(), "double(quantity_sold)"]
    predictors = range(len(PREDICTORS))
    y = len(PREDICTORS)
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    predictors_vary = " AND ".join(f"min(x{i}) < max(x{i})" for i in predictors)
    moments = [
        "count(*) AS order_count",
        f"count(*) >= {min_orders} AND {predictors_vary} AS is_fitted",
        *(f"avg(x{i}) AS mean{i}" for i in range(len(variables))),
        *(f"covar_pop(x{i}, x{j}) AS {_cell_name(i, j)}" for i, j in pairs),
    ]
    fits = (
        orders.selectExpr(
            "product_category", *(f"{x} AS x{i}" for i, x in enumerate(variables))
        )
        .groupBy("product_category")
        .agg(*map(F.expr, moments))
        .withColumns({f"variance{i}": col(_cell_name(i, i)) for i in predictors})
    )

    # Applying the sweep operator to the covariance matrix for each predictor leaves the
    # coefficients in its last column and the mean squared residual in its last cell.
    for k in predictors:
        is_fitted = f"is_fitted AND {_cell_name(k, k)} > {_COLLINEARITY_TOLERANCE} * variance{k}"
        swept = {_cell_name(i, j): F.expr(_sweep(i, j, k)) for i, j in pairs}
        fits = fits.withColumns({**swept, "is_fitted": F.expr(is_fitted)})

    estimates = {
        "intercept": " - ".join(
            [f"mean{y}", *(f"{_cell_name(i, y)} * mean{i}" for i in predictors)]
        ),
        **{name: _cell_name(i, y) for i, name in enumerate(PREDICTORS)},
        "rmse": f"sqrt(greatest({_cell_name(y, y)}, 0))",
    }
    return fits.selectExpr(
        "product_category",
        "order_count",
        *(f"if(is_fitted, {expr}, NULL) AS {name}" for name, expr in estimates.items()),
    )


def _cell_name(i: int, j: int) -> str:
    return f"cell{min(i, j)}_{max(i, j)}"


def _sweep(i: int, j: int, k: int) -> str:
    """Return SQL for cell ``(i, j)`` of a symmetric matrix after sweeping on pivot ``k``."""
    pivot = _cell_name(k, k)
    if i == j == k:
        return f"try_divide(-1D, {pivot})"
    if k in (i, j):
        return f"try_divide({_cell_name(i, j)}, {pivot})"
    return f"{_cell_name(i, j)} - try_divide({_cell_name(i, k)} * {_cell_name(k, j)}, {pivot})"
