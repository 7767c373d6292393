"""Linear models, fitted by MLlib and handed back as column expressions.

Scoring is then plain generated code that works on batches and streams alike, and only the
coefficients ever leave the cluster. Training rows are read more than once, so pass stored ones.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, log

# Expressions by name. None of them may be null.
Features = Mapping[str, Column]

# One id in this many is kept out of training, so that a model can be judged on it.
HOLDOUT_MODULUS = 5
# A light ridge penalty keeps the fit stable on related features.
RIDGE = 1e-3
# A prior adds to it with the weight of this many cases, which guards against overconfidence.
PRIOR_CASES = 3


def is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_training_data(
    rows: DataFrame, features: Features, label: Column
) -> DataFrame:
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    return rows.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_predictor(
    features: Features, weights: list[float], intercept: float
) -> Column:
    terms = (
        value.cast("double") * weight
        for value, weight in zip(features.values(), weights)
    )
    return sum(terms, lit(intercept))


def fit_log_odds(
    rows: DataFrame,
    features: Features,
    label: Column,
    rows_per_case: int = 1,
    ridge: float = RIDGE,
    prior_cases: float = PRIOR_CASES,
) -> Column:
    """The log-odds that ``label`` is true. Without both outcomes, just the smoothed base rate.

    ``rows_per_case`` tells how many rows share one outcome, like the overs of a match. At every
    size, the L2 penalty is ``ridge + prior_cases / cases``.
    """
    examples = _build_training_data(rows, features, label)
    true, false = examples.agg(
        *(count_if(col("label") == value) for value in (1, 0))
    ).first()
    if not (true and false):
        return log(lit((true + 1) / (false + 1)))
    penalty = ridge + prior_cases * rows_per_case / (true + false)
    model = LogisticRegression(regParam=penalty).fit(examples)
    return _linear_predictor(
        features, model.coefficients.toArray().tolist(), model.intercept
    )


def fit_mean(
    rows: DataFrame, features: Features, label: Column, default: Column
) -> Column:
    """The expected ``label`` by least squares, in one pass; ``default`` if there are no rows."""
    examples = _build_training_data(rows, features, label)
    lowest, highest = examples.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return default if lowest is None else lit(lowest)
    model = LinearRegression(regParam=RIDGE, solver="normal").fit(examples)
    return _linear_predictor(
        features, model.coefficients.toArray().tolist(), model.intercept
    )
