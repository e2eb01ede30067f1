"""Fit small models to large tables. Callers should stage `df`, as every iteration reads it."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, expr, lit

MAX_ITERATIONS = 100
TOLERANCE = 1e-6


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    output_col: str,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on the standardized `features` and add each row's cluster ID as `output_col`.

    Clusters are numbered from 1 in descending order of their centroid's first feature, so IDs
    keep roughly the same meaning across runs.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(1))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(
        df
    )
    scaler = StandardScaler(inputCol="_raw", outputCol="_point", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=2e-3,
        seed=seed,
    ).fit(scaled)
    ranks = np.argsort(
        np.argsort([-centroid[0] for centroid in model.clusterCenters()])
    )
    cluster_id = lit((ranks + 1).tolist())[col(output_col)]
    return model.transform(scaled).select(*df.columns, cluster_id.alias(output_col))


def logistic_score(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> Column:
    """Fit a logistic regression with an intercept and return the predicted probability of `label`.

    The objective is the mean log loss plus `l2_penalty` times the sum of squared feature weights.
    Newton's method converges in a few aggregations, far fewer than gradient descent would need.
    """
    (base_rate,) = df.agg(avg(col(label).cast("double"))).first()
    if base_rate in (None, 0.0, 1.0):
        return lit(base_rate).cast("double")
    terms = ["1D", *(f"`{name}`" for name in features)]
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(features))
    weights = np.array([np.log(base_rate / (1 - base_rate))] + [0.0] * len(features))
    best_objective = np.inf
    step = np.zeros_like(weights)
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _log_loss_and_derivatives(df, terms, label, weights)
        objective = loss + weights @ ridge @ weights / 2
        if objective > best_objective:
            step /= 2
            weights -= step
        else:
            best_objective = objective
            step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
            weights += step
        if np.abs(step).max() < TOLERANCE:
            return 1 / (1 + exp(-_margin(terms, weights)))
    raise ArithmeticError(
        f"the model of {label} did not converge in {MAX_ITERATIONS} passes"
    )


def _margin(terms: Sequence[str], weights: np.ndarray) -> Column:
    return sum(expr(term) * weight for term, weight in zip(terms, weights.tolist()))


def _log_loss_and_derivatives(
    df: DataFrame, terms: Sequence[str], label: str, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at `weights`."""
    scored = df.withColumns(
        {"_z": _margin(terms, weights), "_y": col(label).cast("double")}
    )
    means = scored.withColumn("_p", expr("1 / (1 + exp(-_z))")).selectExpr(
        "avg(greatest(_z, 0) + log1p(exp(-abs(_z))) - _y * _z)",
        *(f"avg((_p - _y) * {term})" for term in terms),
        *(
            f"avg(_p * (1 - _p) * {term_i} * {term_j})"
            for term_i in terms
            for term_j in terms
        ),
    )
    loss, *derivatives = means.first()
    dim = len(terms)
    return (
        loss,
        np.array(derivatives[:dim]),
        np.array(derivatives[dim:]).reshape(dim, dim),
    )
