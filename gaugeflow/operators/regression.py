"""Per-group linear regression, fitted in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.codes import CONSTANT_RANGE_TOLERANCE

# A feature is collinear if the preceding features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    l2_penalty: float = 0.0,
    derived_from: Mapping[str, str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit a model per group, returning `fit_rows`, `intercept`, each `<feature>_weight` and `rmse`.

    Rows are partially aggregated to means and covariances, so groups can be any size. Constant or
    collinear features get weight 0. Features and target must not be null. `l2_penalty` times the
    squared weights is added to the sum of squared errors (ridge regression) and is included in
    `rmse`. A feature in `derived_from` is treated as constant if and only if its source column is.

    The `carry` columns are collected into the `members` array, one struct per input row. For
    groups of bounded size, this avoids joining the fitted model back to its rows.
    """

    def mean(term: str) -> str:
        return f"try_divide(sum({term}), count(*))"

    def covariance(x: str, y: str) -> str:
        # Plain sums are much faster than covar_pop, and the L2 penalty outweighs the precision loss.
        return (
            f"{mean(f'{x} * {y}')} - {mean(x)} * {mean(y)}"
            if l2_penalty
            else f"covar_pop({x}, {y})"
        )

    terms = [*features, target]
    source_columns = [(derived_from or {}).get(name, name) for name in features]
    num_features = len(features)
    carry_aggs = {"members": F.collect_list(F.struct(*carry))} if carry else {}
    moments_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS fit_rows"),
        *(F.expr(f"{mean(term)} AS mean_{i}") for i, term in enumerate(terms)),
        *(
            F.expr(
                f"max({term}) - min({term}) > {CONSTANT_RANGE_TOLERANCE} AS varies_{i}"
            )
            for i, term in enumerate(source_columns)
        ),
        *(
            F.expr(f"{covariance(terms[i], terms[j])} AS cov_{i}_{j}")
            for i, j in combinations_with_replacement(range(num_features + 1), 2)
        ),
        *(agg_expr.alias(name) for name, agg_expr in carry_aggs.items()),
    )
    solved_df = _gauss_jordan_eliminate(moments_df, num_features, l2_penalty)
    weights = [f"cell_{i}_{num_features}" for i in range(num_features)]
    weighted_sum_of_means = " + ".join(
        f"{weight} * mean_{i}" for i, weight in enumerate(weights)
    )
    return solved_df.selectExpr(
        *keys,
        "fit_rows",
        f"mean_{num_features} - ({weighted_sum_of_means}) AS intercept",
        *(f"{weight} + 0D AS {name}_weight" for weight, name in zip(weights, features)),
        f"sqrt(greatest(cell_{num_features}_{num_features}, 0)) AS rmse",
        *carry_aggs,
    )


def _gauss_jordan_eliminate(
    moments_df: DataFrame, num_features: int, l2_penalty: float
) -> DataFrame:
    """Run Gauss-Jordan elimination on each group's covariance matrix, stored as `cell_i_j` columns.

    The last column of the resulting matrix holds the weights, followed by the residual variance.
    """
    input_columns = moments_df.columns
    indices = range(num_features + 1)
    matrix_df = moments_df.selectExpr(
        "*",
        *(
            f"cov_{min(i, j)}_{max(i, j)}"
            + (
                f" + try_divide({l2_penalty}D, fit_rows)"
                if i == j < num_features
                else ""
            )
            + f" AS cell_{i}_{j}"
            for i, j in product(indices, indices)
        ),
    )
    for p in range(num_features):
        is_valid_pivot = (
            f"varies_{p} AND cell_{p}_{p} > {_COLLINEARITY_TOLERANCE} * cov_{p}_{p}"
        )
        cell_exprs = []
        for i, j in product(indices, range(p + 1, num_features + 1)):
            scaled = f"if({is_valid_pivot}, cell_{p}_{j} / cell_{p}_{p}, 0)"
            reduced = scaled if i == p else f"cell_{i}_{j} - cell_{i}_{p} * {scaled}"
            cell_exprs.append(f"{reduced} AS cell_{i}_{j}")
        matrix_df = matrix_df.selectExpr(*input_columns, *cell_exprs)
    return matrix_df


def prediction(features: Sequence[str]) -> Column:
    """Return the predicted value for rows with both the features and their group's coefficients."""
    return F.expr(
        " + ".join(["intercept", *(f"{name}_weight * {name}" for name in features)])
    )
