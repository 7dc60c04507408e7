"""Score divergence between critics, top critics and audiences, and its link to revenue and ROI."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.plans import reception
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.study import Study


def genre_divergence(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute critic-audience score divergence, overall and by genre."""
    study = Study.open(spark, folder, rules)
    return reception.compute_genre_divergence(study.reception_films, study.genres)


def genre_divergence_finance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each genre's critic-audience divergence with its revenue and ROI."""
    study = Study.open(spark, folder, rules)
    return reception.compare_divergence_and_finance(
        study.reception_films, study.genres, rules
    )


def most_divisive_films(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 5
) -> DataFrame:
    """Find each genre's films with the largest critic-audience divergence in either direction."""
    study = Study.open(spark, folder, rules)
    return reception.find_most_divisive(study.reception_films, study.genres, k)


def divergence_by_language(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare critic-audience divergence by original language and for English vs. non-English."""
    return reception.compute_language_divergence(
        Study.open(spark, folder, rules).reception_films
    )


def divergence_by_country(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare critic-audience divergence by production country."""
    return reception.compute_country_divergence(
        Study.open(spark, folder, rules).reception_films
    )


def english_divergence_test(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a t-test of whether critics favour non-English films more than English ones."""
    return reception.run_language_t_test(
        Study.open(spark, folder, rules).reception_films
    )


def divergence_roi_correlation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Test whether critic-audience divergence correlates with ROI and revenue."""
    return reception.compute_finance_correlation(
        Study.open(spark, folder, rules).reception_films, rules
    )


def top_critic_effect(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the scores of top critics and other critics in each genre."""
    study = Study.open(spark, folder, rules)
    return reception.compute_top_critic_effect(
        study.reception_films, study.joinable_reviews, study.genres
    )


def compare_top_critic_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a paired test of top critics' and other critics' scores for the same movies."""
    study = Study.open(spark, folder, rules)
    return reception.run_top_critic_paired_test(
        study.reception_films, study.joinable_reviews
    )


def film_review_scorecard(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute each movie's share of fresh reviews and mean review score."""
    study = Study.open(spark, folder, rules)
    return reception.build_review_scorecard(study.rt_movies, study.joinable_reviews)


def approx_critic_reach(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts of critics, publications and movies per review year."""
    return reception.estimate_critic_reach(Study.open(spark, folder, rules).rt_reviews)
