"""Logistic regression that is fitted by Spark ML and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

from tallyhouse.runtime.scratch import ScratchSpace

REGULARISATION = 1e-3


def fit_probability(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression.

    The expression applies to any rows on which ``features`` are defined. Iteratively reweighted
    least squares needs only a few passes over the training data. If the data does not contain
    both classes, no model is fitted and the smoothed base rate is returned.
    """
    columns = {
        "features": array_to_vector(array(*features).cast("array<double>")),
        "label": label.cast("double"),
        "weight": lit(1.0) if weight is None else weight.cast("double"),
    }
    with ScratchSpace(examples.sparkSession, "examples") as scratch:
        training = scratch.keep(examples.withColumns(columns).select(*columns))
        weight_by_label = dict(training.groupBy("label").sum("weight").collect())
        if len(weight_by_label) < 2:
            return lit(
                (weight_by_label.get(1.0, 0) + 1) / (sum(weight_by_label.values()) + 2)
            )
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=REGULARISATION, tol=1e-4
        ).fit(training)
    terms = (
        float(c) * feature
        for c, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
