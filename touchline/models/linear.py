"""Linear and logistic regression, fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

# Ids divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 4

# Partial sums are merged in nondeterministic order, which affects the coefficients' lowest bits.
# Rounding makes the model reproducible for the same input.
_DECIMALS = 6


def held_out(id_col: str) -> Column:
    """Flag holdout rows by id, so that related rows never leak across the train/test split."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def fit_linear(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column | None:
    """Return the least-squares prediction of the label, or None if the training set is empty."""
    examples_df = _to_training_data(train_df, label, features)
    if examples_df.isEmpty():
        return None
    model = LinearRegression(solver="normal", regParam=1e-3).fit(examples_df)
    return _linear_predictor(model, features)


def fit_logistic(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    max_iterations: int = 500,
) -> Column:
    """Fit a logistic regression and return the predicted probability that the label is true.

    Falls back to the smoothed base rate unless the training set contains both classes.
    Raises ``RuntimeError`` if the fit does not converge within ``max_iterations``.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(regParam=1e-2, maxIter=max_iterations, tol=1e-5)
    model = estimator.fit(_to_training_data(train_df, label, features))
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the logistic model did not converge in {max_iterations} iterations"
        )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _to_training_data(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return train_df.select(
        label.cast("double").alias("label"), vector.alias("features")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
    terms = (
        feature.cast("double") * w for feature, w in zip(features, weights, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))
