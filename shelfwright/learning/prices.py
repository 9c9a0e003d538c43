"""Estimate a product's price from its text, using ridge regression on the log price."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfwright.functions.slots import slot_exists
from shelfwright.learning.features import (
    TEXT_FEATURE_COLUMNS,
    IS_HELD_OUT,
    categorical_features,
    words,
)
from shelfwright.toolkit.workspace import materialize

# A price is an outlier if it differs from the estimate by more than this factor, e.g. due to a misplaced decimal point.
OUTLIER_FACTOR = 10

_PACKAGING_COLUMNS = ("size_1", "unit_1", "unitqty_1")
_NUM_HASHED_FEATURES = 1 << 16
_MAX_ITERATIONS = 30

# The L2 penalty acts like this many examples in which a feature had no effect, shrinking the weights of rare words.
_PRIOR_EXAMPLES = 5


def estimate_prices(products: DataFrame) -> DataFrame:
    """Return the expected price and an outlier flag for each product with a positive first list price."""
    priced = products.filter(f"{slot_exists(1)} AND list_1 > 0").selectExpr(
        "product_id",
        f"{IS_HELD_OUT} AS held_out",
        "list_1",
        "ln(list_1) AS label",
        f"concat({words(TEXT_FEATURE_COLUMNS)}, {categorical_features(_PACKAGING_COLUMNS)}) AS terms",
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    examples = materialize(hashing_tf.transform(priced).drop("terms"))
    training = examples.filter("NOT held_out AND label < double('infinity')")
    n_training = training.count()
    if n_training:
        regression = LinearRegression(
            solver="l-bfgs",
            standardization=False,
            regParam=_PRIOR_EXAMPLES / n_training,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        scored = regression.fit(training).transform(examples)
    else:
        scored = examples.selectExpr("*", "0D AS prediction")
    estimated = scored.selectExpr(
        "product_id", "held_out", "list_1", "exp(prediction) AS expected_price"
    )
    is_outlier = f"list_1 > expected_price * {OUTLIER_FACTOR} OR list_1 < expected_price / {OUTLIER_FACTOR}"
    return estimated.selectExpr("*", f"{is_outlier} AS suspect")
