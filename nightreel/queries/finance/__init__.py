"""Film budget, revenue and ROI queries, based on TMDB financial data."""

from pyspark.sql import DataFrame, SparkSession

from nightreel.plans import finance, tmdb
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.warehouse import Warehouse
from nightreel.study import Study


def roi_by_budget_tier(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare mean ROI across budget tiers, with and without outliers."""
    study = Study.open(spark, folder, rules)
    return finance.summarise_roi(study.films_financial, ["budget_tier"], rules)


def roi_by_decade(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank release decades by mean ROI."""
    return finance.rank_decades(Study.open(spark, folder, rules).films_financial, rules)


def roi_by_tier_and_decade(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise ROI by decade and tier to check whether micro budgets consistently outperform."""
    study = Study.open(spark, folder, rules)
    return finance.summarise_roi(
        study.films_financial, ["decade", "budget_tier"], rules
    )


def roi_by_genre_and_tier(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise ROI by genre and tier to check whether micro budgets consistently outperform."""
    study = Study.open(spark, folder, rules)
    films = tmdb.explode_genres(study.films_financial, study.genres)
    return finance.summarise_roi(films, ["genre_name", "budget_tier"], rules)


def tier_risk_profile(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of loss-making films and high-ROI winners in each budget tier."""
    return finance.compute_risk_profile(
        Study.open(spark, folder, rules).films_financial, rules
    )


def micro_winners_vs_losers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare rating, votes and runtime of winners and losers in the lowest budget tier."""
    study = Study.open(spark, folder, rules)
    return finance.compare_winners_and_losers(
        study.films_financial, rules.tier_names[0], rules
    )


def release_month_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise film count, revenue and ROI by release month."""
    return finance.summarise_by_month(
        Study.open(spark, folder, rules).films_financial, rules
    )


def roi_distribution_by_tier(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact ROI percentiles per tier to show how much outliers skew the mean."""
    return finance.compute_roi_distribution(
        Study.open(spark, folder, rules).films_financial
    )


def approx_roi_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate ROI percentiles per decade and tier in a single pass without sorting."""
    return finance.estimate_roi_quantiles(
        Study.open(spark, folder, rules).films_financial
    )


def roi_budget_curve(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, bands: int = 20
) -> DataFrame:
    """Compute ROI by budget band to find the point of diminishing returns."""
    return finance.compute_budget_curve(
        Study.open(spark, folder, rules).films_financial, bands, rules
    )


def distributor_tier_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare ROI and revenue of major, mid-tier and independent distributors by decade."""
    study = Study.open(spark, folder, rules)
    return finance.summarise_by_distributor_tier(
        study.distributed_films, "decade", rules
    )


def distributor_streaming_shift(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    first_year: int = 2007,
) -> DataFrame:
    """Compare distributor tiers before and during the streaming era, starting in `first_year`."""
    study = Study.open(spark, folder, rules)
    films = finance.with_era(study.distributed_films, first_year)
    return finance.summarise_by_distributor_tier(films, "era", rules)


def top_films_by_revenue(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 3
) -> DataFrame:
    """Return the top `k` films in `films_financial` by revenue."""
    return finance.get_top_films(
        Study.open(spark, folder, rules).films_financial, "revenue", k
    )


def top_films_by_roi(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 20
) -> DataFrame:
    """Return the top `k` films in `films_financial` by ROI."""
    return finance.get_top_films(
        Study.open(spark, folder, rules).films_financial, "roi", k
    )


def top_films_by_popularity(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 20
) -> DataFrame:
    """Return the top `k` films in `films_clean` by popularity."""
    columns = [
        "id",
        "title",
        "release_date",
        "popularity",
        "vote_average",
        "vote_count",
    ]
    return finance.get_top_films(
        Study.open(spark, folder, rules).films_clean, "popularity", k, columns
    )


def unicorn_films(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List all ROI outliers excluded from the adjusted metrics."""
    return finance.rank_roi_outliers(
        Study.open(spark, folder, rules).films_financial, rules
    )


def month_roi_leaders(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 5
) -> DataFrame:
    """Find the films that contribute most to each release month's mean ROI."""
    films = tmdb.with_release_year_month(
        Study.open(spark, folder, rules).films_financial
    )
    return finance.find_top_roi_contributors(films, "release_month", k)


def genre_roi_leaders(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, k: int = 5
) -> DataFrame:
    """Find the films that contribute most to each genre's mean ROI."""
    study = Study.open(spark, folder, rules)
    return finance.find_top_roi_contributors(
        tmdb.explode_genres(study.films_financial, study.genres), "genre_name", k
    )


def finance_dashboard_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save a cube of financial metrics, including all subtotals, for use in dashboards."""
    cube = finance.build_dashboard_cube(
        Study.open(spark, folder, rules).films_financial, rules
    )
    return Warehouse(spark, output).save("finance_dashboard", cube)


def financial_csv_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export `films_financial` as CSV and return the data read back from the export."""
    study = Study.open(spark, folder, rules)
    return Warehouse(spark, output).export("films_financial", study.films_financial)


def release_crowding_effect(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare films released in weeks with many versus few competing releases."""
    return finance.compute_crowding_effect(
        Study.open(spark, folder, rules).films_clean, rules
    )
