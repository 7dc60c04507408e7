"""Confidence intervals, hypothesis tests and ML models built on the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.models import (
    assumptions,
    bootstrap,
    critic_bias,
    hand_labels,
    review_scores,
    subgenres,
    tier_effects,
    winners,
)
from nightreel.plans import reception
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def core_assumption_verdicts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mark each of the study's seven core assumptions as confirmed or rejected."""
    return assumptions.verdicts(core_assumption_evidence(spark, folder, rules))


def core_assumption_evidence(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each test of the core assumptions with its samples, t-statistic and p-value."""
    return assumptions.evaluate_claims(Study.open(spark, folder, rules))


def roi_bootstrap_intervals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Bootstrap a confidence interval for each tier's mean ROI, excluding outliers."""
    return bootstrap.bootstrap_roi_intervals(
        Study.open(spark, folder, rules).films_financial, rules
    )


def tier_effect_regression(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate whether micro budgets still outperform after controlling for genre."""
    study = Study.open(spark, folder, rules)
    return tier_effects.fit_tier_effects(study.films_financial, study.genres)


def critic_bias_model(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate critic and movie effects on review scores, each adjusted for the other."""
    return critic_bias.fit_critic_and_movie_effects(
        Study.open(spark, folder, rules).rt_reviews
    )


def roi_winner_classifier(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict ROI winner probabilities for `films_financial` and record evaluation metrics."""
    study = Study.open(spark, folder, rules)
    predictions = winners.predict_win_probabilities(study.films_financial, rules)
    Warehouse(spark, output).note(
        "winner_model_quality", winners.held_out_quality(predictions)
    )
    return predictions


def review_score_estimator(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate scores for all reviews, including unscored ones, and record error metrics."""
    estimates = review_scores.estimate_scores(
        Study.open(spark, folder, rules).rt_reviews
    )
    Warehouse(spark, output).note(
        "score_model_error", review_scores.evaluate_estimates(estimates)
    )
    return estimates


def film_subgenre_classifier(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict subgenres for `films_clean` from manual labels and record evaluation metrics."""
    study = Study.open(spark, folder, rules)
    predictions = hand_labels.predict_subgenres(
        study.films_clean, study.subgenre_labels
    )
    metrics = hand_labels.evaluate_predictions(predictions)
    Warehouse(spark, output).note("subgenre_model_quality", metrics)
    return predictions


def overview_subgenre_discovery(
    spark: SparkSession, folder: str, k: int | None = None
) -> DataFrame:
    """Cluster `films_raw` by overview text to discover subgenres such as slasher."""
    return subgenres.cluster_overviews(Study.open(spark, folder).films_raw, k)


def overview_subgenre_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int | None = None
) -> DataFrame:
    """Compare subgenre clusters by ROI and by reception among critics and top critics."""
    study = Study.open(spark, folder, rules)
    clusters = subgenres.cluster_overviews(study.films_raw, k)
    return reception.summarise_by_subgenre(
        clusters,
        study.films_financial,
        study.reception_films,
        study.joinable_reviews,
        rules,
    )
