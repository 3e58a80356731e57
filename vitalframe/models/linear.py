"""Linear and logistic regression, fitted with MLlib and applied as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions.numeric import sum_columns

log = logging.getLogger(__name__)

# A small L2 penalty keeps the fit well defined for constant or collinear features.
_RIDGE = 1e-3


def fit_linear(train_df: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit a linear regression and return its prediction of ``target``; 0 without labelled rows."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE), train_df, features, target
    )


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return P(``label`` is true); 0.5 without labelled rows."""
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-4)
    return 1 / (1 + F.exp(-_fit_linear_predictor(estimator, train_df, features, label)))


def _fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit ``estimator`` and return its linear predictor. Null features are imputed as 0."""
    feature_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in features
    ]
    labelled_df = train_df.filter(label.isNotNull())
    if labelled_df.isEmpty():
        log.warning("no examples to learn from for %s", list(features))
        return F.lit(0.0)
    model = estimator.fit(
        labelled_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            label.cast("double").alias("label"),
        )
    )
    weights = model.coefficients.toArray().tolist()
    log.info(
        "intercept %s, weights %s",
        model.intercept,
        dict(zip(features, weights, strict=True)),
    )
    return (
        sum_columns(x * weight for x, weight in zip(feature_cols, weights, strict=True))
        + model.intercept
    )
