"""Model what distinguishes films with a very high ROI (winners) from the rest.

Votes and popularity are partly a result of success, so the model is explanatory. It cannot
forecast winners before release.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    exp,
    expr,
    lit,
    zip_with,
)

from nightreel.models.cross_fit import cross_fit
from nightreel.operators.ranking import with_running_totals
from nightreel.plans import tmdb
from nightreel.rules import DEFAULT_RULES, Rules

# Feature expressions. Missing and out-of-range values are imputed or clamped.
FEATURES = (
    "ln(greatest(budget, 1))",
    "ln(greatest(vote_count, 1))",
    "log1p(greatest(coalesce(popularity, 3), 0))",
    "least(greatest(coalesce(vote_average, 6), 0), 10)",
    "IF(release_year BETWEEN 1880 AND 2100, release_year, 2005)",
    "double(release_month <=> 10)",
    "double(coalesce(release_month BETWEEN 6 AND 8, false))",
    "double(original_language <=> 'en')",
)


def predict_win_probabilities(
    financial: DataFrame,
    rules: Rules = DEFAULT_RULES,
    folds: int = 4,
    penalty: float = 1.0,
) -> DataFrame:
    """Return each film's `is_winner` and its `win_probability` by cross-fitted logistic regression."""

    def fit_predict(
        train_df: DataFrame, train_size: int, test_df: DataFrame
    ) -> DataFrame:
        model = LogisticRegression(
            regParam=penalty / train_size, maxIter=50, tol=1e-4
        ).fit(train_df)
        # The fitted model references the session, so it cannot be serialized to the executors.
        weights = lit(model.coefficients.toArray().tolist())
        terms = zip_with(vector_to_array(col("features")), weights, lambda x, w: x * w)
        log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
        return test_df.withColumn("prediction", 1 / (1 + exp(-log_odds)))

    films = tmdb.with_release_year_month(financial).select(
        "id",
        (col("roi") > rules.winner_roi).cast("double").alias("label"),
        array_to_vector(array(*map(expr, FEATURES))).alias("features"),
    )
    return cross_fit(films, col("id"), fit_predict, folds, prior=0.5).selectExpr(
        "id", "label = 1 AS is_winner", "prediction AS win_probability"
    )


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the film count, ROC AUC, winner share and mean predicted probability."""
    per_probability = predictions.groupBy("win_probability").agg(
        count_if("is_winner").alias("winners"),
        expr("count_if(NOT is_winner) AS others"),
    )
    return with_running_totals(
        per_probability, [], ["win_probability"], col("others")
    ).selectExpr(
        "coalesce(sum(winners + others), 0) AS films",
        "try_divide(sum(winners * (before + others / 2)), 1D * sum(winners) * sum(others)) AS auc",
        "sum(winners) / sum(winners + others) AS winner_share",
        "sum(win_probability * (winners + others)) / sum(winners + others) AS mean_probability",
    )
