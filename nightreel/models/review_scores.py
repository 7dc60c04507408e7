"""Estimate a score for every review from its text, state, sentiment, critic and publication."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, avg, col, concat, expr, lit

from nightreel.functions.text import words
from nightreel.models.cross_fit import cross_fit

CATEGORICAL_COLUMNS = (
    "review_state",
    "score_sentiment",
    "critic_name",
    "publication_name",
)


def estimate_scores(
    reviews: DataFrame,
    folds: int = 3,
    num_features: int = 1 << 15,
    penalty: float = 10.0,
) -> DataFrame:
    """Predict each cleaned review's `estimated_score` (0 to 100) by cross-fitted ridge regression.

    Duplicate reviews share a fold to prevent leakage between scrapes of the same review.
    """

    def fit_predict(
        training: DataFrame, train_count: int, held_out: DataFrame
    ) -> DataFrame:
        regression = LinearRegression(
            solver="l-bfgs", regParam=penalty / train_count, maxIter=15, tol=1e-3
        )
        return regression.fit(training).transform(held_out)

    categorical_terms = [concat(lit(f"{name}="), name) for name in CATEGORICAL_COLUMNS]
    terms = concat(words("review_text"), array_compact(array(*categorical_terms)))
    examples = reviews.select(
        "rt_id",
        "review_id",
        "normalized_score",
        expr("coalesce(review_id, concat_ws('|', rt_id, critic_name)) AS unit"),
        expr(
            f"IF(normalized_score IS NULL, NULL, {_clamp_score('normalized_score')}) AS label"
        ),
        terms.alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    estimates = cross_fit(
        hashing_tf.transform(examples).drop("terms"),
        col("unit"),
        fit_predict,
        folds,
        50.0,
    )
    return estimates.selectExpr(
        "rt_id",
        "review_id",
        "normalized_score",
        f"{_clamp_score('prediction')} AS estimated_score",
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the MAE on scored reviews for the model and a predict-the-mean baseline."""
    scored = estimates.filter("normalized_score IS NOT NULL")
    return scored.withColumn(
        "mean", scored.select(avg("normalized_score")).scalar()
    ).selectExpr(
        "count(*) AS scored_reviews",
        "avg(abs(normalized_score - estimated_score)) AS mean_error",
        "avg(abs(normalized_score - mean)) AS baseline_error",
    )


def _clamp_score(score: str) -> str:
    return f"least(greatest({score}, 0), 100)"
