"""Return on investment (ROI) by budget, time, genre and distributor.

Every mean is reported with its sample size. ROI is also reported without high outliers, since a
few of them can dominate the mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    percentile_approx,
    row_number,
    unix_date,
    when,
)

from nightreel.functions.dates import UNKNOWN_YEAR, iso_day
from nightreel.functions.finance import roi_aggregates, exclude_outliers
from nightreel.functions.statistics import percentage
from nightreel.operators import ranking
from nightreel.operators.joins import skew_join
from nightreel.plans import tmdb
from nightreel.rules import DEFAULT_RULES, Rules

FILM_FINANCE_COLUMNS = [
    "id",
    "title",
    "release_date",
    "budget",
    "revenue",
    "roi",
    "decade",
    "budget_tier",
]


def summarise_roi(
    financial: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the film count and mean ROI per group, with and without outliers."""
    return financial.groupBy(*keys).agg(*roi_aggregates(rules))


def rank_decades(financial: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarise ROI by decade and add `roi_rank`, ordered by descending mean ROI.

    The window is unpartitioned, but covers only one row per decade.
    """
    rank = row_number().over(Window.orderBy(desc("avg_roi"), "decade"))
    return summarise_roi(financial, ["decade"], rules).withColumn("roi_rank", rank)


def compute_risk_profile(
    financial: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count losers (negative ROI) and winners (ROI above `rules.winner_roi`) per budget tier."""
    counts = financial.groupBy("budget_tier").agg(
        count("*").alias("films"),
        expr("count_if(roi < 0) AS losers"),
        count_if(col("roi") > rules.winner_roi).alias("winners"),
    )
    return counts.withColumns(
        {
            "loser_pct": percentage("losers", "films"),
            "winner_pct": percentage("winners", "films"),
        }
    )


def compare_winners_and_losers(
    financial: DataFrame, tier: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean rating, vote count and runtime for a budget tier's winner and loser cohorts."""
    roi = col("roi")
    cohort = when(roi > rules.winner_roi, "winner").when(roi < 0, "loser")
    return (
        financial.filter(col("budget_tier") == tier)
        .groupBy(cohort.alias("cohort"))
        .agg(
            count("*").alias("films"),
            avg("vote_average").alias("avg_rating"),
            avg("vote_count").alias("avg_vote_count"),
            avg("runtime").alias("avg_runtime"),
        )
        .filter("cohort IS NOT NULL")
    )


def summarise_by_month(financial: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate film count, revenue and ROI by release month, which is null without a valid date."""
    film_count, avg_roi, adjusted_film_count, adjusted_avg_roi = roi_aggregates(rules)
    return (
        tmdb.with_release_year_month(financial)
        .groupBy("release_month")
        .agg(
            film_count,
            avg("revenue").alias("avg_revenue"),
            avg_roi,
            adjusted_film_count,
            avg(exclude_outliers("revenue", rules)).alias("adjusted_avg_revenue"),
            adjusted_avg_roi,
        )
    )


def compute_roi_distribution(financial: DataFrame) -> DataFrame:
    """Compute the range, exact percentiles and mean of ROI per budget tier."""
    quantiles = {"p25_roi": 0.25, "median_roi": 0.5, "p75_roi": 0.75, "p90_roi": 0.9}
    return (
        ranking.compute_value_positions(financial, ["budget_tier"], "roi")
        .groupBy("budget_tier")
        .agg(
            F.sum("copies").alias("films"),
            F.min("roi").alias("min_roi"),
            *ranking.exact_percentiles("roi", quantiles),
            F.max("roi").alias("max_roi"),
            expr("sum(roi * copies) / sum(copies) AS avg_roi"),
        )
    )


def estimate_roi_quantiles(financial: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate ROI percentiles per decade and tier, with relative rank error at most 1/accuracy."""
    percentiles = (10, 50, 90, 99)
    estimates = percentile_approx(
        "roi", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        financial.groupBy("decade", "budget_tier")
        .agg(count("*").alias("films"), estimates.alias("estimates"))
        .selectExpr(
            "decade",
            "budget_tier",
            "films",
            *(
                f"estimates[{index}] AS p{percentile}_roi"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_budget_curve(
    financial: DataFrame, num_bands: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise ROI in equal-frequency bands of ascending budget. Equal budgets share a band."""
    adjusted_roi = exclude_outliers("roi", rules)
    per_budget = financial.groupBy("budget").agg(
        count("*").alias("films"),
        expr("sum(double(revenue)) AS revenue"),
        F.sum("roi").alias("roi"),
        count(adjusted_roi).alias("adjusted_films"),
        F.sum(adjusted_roi).alias("adjusted_roi"),
    )
    return (
        ranking.with_running_totals(per_budget, [], ["budget"], col("films"))
        .groupBy(expr(f"int(1 + {num_bands:d} * before div total)").alias("band"))
        .agg(
            F.min("budget").alias("min_budget"),
            F.max("budget").alias("max_budget"),
            expr("sum(revenue) / sum(films) AS avg_revenue"),
            F.sum("films").alias("films"),
            expr("sum(roi) / sum(films) AS avg_roi"),
            F.sum("adjusted_films").alias("adjusted_films"),
            expr(
                "try_divide(sum(adjusted_roi), sum(adjusted_films)) AS adjusted_avg_roi"
            ),
        )
    )


def with_distributor_tier(films: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the `tier` of the film's `distributor`, or `unknown` if that is null or unlisted."""
    return skew_join(films, tiers, ["distributor"], "left").fillna("unknown", ["tier"])


def with_era(films: DataFrame, first_streaming_year: int) -> DataFrame:
    """Add the `era` of the `release_year`: `before_streaming`, `streaming` or `undated`."""
    year = col("release_year")
    era = when(year == UNKNOWN_YEAR, "undated").when(
        year >= first_streaming_year, "streaming"
    )
    return films.withColumn("era", era.otherwise("before_streaming"))


def summarise_by_distributor_tier(
    tiered_films: DataFrame, period: str = "decade", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ROI, revenue and share of films for each distributor tier in each period."""
    return (
        tiered_films.groupBy(period, "tier")
        .agg(*roi_aggregates(rules), avg("revenue").alias("avg_revenue"))
        .withColumn(
            "share_pct",
            percentage("films", F.sum("films").over(Window.partitionBy(period))),
        )
    )


def get_top_films(
    films: DataFrame,
    measure: str,
    k: int,
    columns: Sequence[str] = tuple(FILM_FINANCE_COLUMNS),
) -> DataFrame:
    """Return the top `k` films by `measure`, breaking ties by ascending id."""
    candidates = films.select(*columns).filter(isnotnull(measure))
    return ranking.top(candidates, [desc(measure), "id"], k)


def rank_roi_outliers(financial: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank all films with ROI above `rules.unicorn_roi` by descending ROI."""
    outliers = financial.filter(col("roi") > rules.unicorn_roi).select(
        FILM_FINANCE_COLUMNS
    )
    return ranking.with_row_number(outliers, [desc("roi"), "id"]).withColumn(
        "place", expr("int(place)")
    )


def find_top_roi_contributors(financial: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Return each group's top `k` films by ROI, with the group's leave-one-out mean for each."""
    films = financial.filter(isnotnull(key)).select(key, "id", "title", "roi")
    # ROI has two decimal places, so a decimal sum is exact even after subtracting a large outlier.
    exact_roi = "CAST(roi AS DECIMAL(24, 2))"
    group_totals = films.groupBy(key).agg(
        count("*").alias("n"), expr(f"sum({exact_roi}) AS total")
    )
    return (
        ranking.top_per_group(films, [key], [desc("roi"), "id"], k)
        .join(group_totals, key)
        .selectExpr(
            key,
            "place",
            "id",
            "title",
            "roi",
            "double(total) / n AS group_avg_roi",
            f"try_divide(double(total - {exact_roi}), n - 1) AS avg_roi_without",
        )
    )


def build_dashboard_cube(
    financial: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of finance measures by decade, tier and month, labelling subtotals `all`.

    Films are pre-aggregated at the finest grain, so each is aggregated once, not eight times.
    """
    dimensions = ["decade", "budget_tier", "release_month"]
    month = expr("coalesce(lpad(string(release_month), 2, '0'), 'unknown')")
    adjusted_roi = exclude_outliers("roi", rules)
    pre_aggregated = (
        tmdb.with_release_year_month(financial)
        .withColumn("release_month", month)
        .groupBy(dimensions)
        .agg(
            count("*").alias("films"),
            count(adjusted_roi).alias("adjusted_films"),
            F.sum(adjusted_roi).alias("adjusted_roi"),
            *(F.sum(name).alias(name) for name in ("roi", "budget", "revenue")),
        )
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.sum("films").alias("films"),
        expr("sum(roi) / sum(films) AS avg_roi"),
        F.sum("adjusted_films").alias("adjusted_films"),
        expr("try_divide(sum(adjusted_roi), sum(adjusted_films)) AS adjusted_avg_roi"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    return totals.fillna("all", dimensions)


def compute_crowding_effect(
    clean_films: DataFrame,
    rules: Rules = DEFAULT_RULES,
    rival_days: int = 14,
    peer_days: int = 182,
) -> DataFrame:
    """Compare films released in crowded and uncrowded periods, per budget tier.

    A film's rivals are the other clean films released within `rival_days` of it, and its peers
    those within `peer_days`. `is_crowded` is true if it has more rivals per day than peers per day.
    The windows run over daily release counts, which avoids a self-join of films.
    """
    dated_films = clean_films.withColumn(
        "day", unix_date(iso_day("release_date"))
    ).dropna(subset="day")

    def count_other_releases(days: int) -> Column:
        return F.sum("count").over(Window.orderBy("day").rangeBetween(-days, days)) - 1

    rival_count = count_other_releases(rival_days)
    peer_count = count_other_releases(peer_days)
    is_crowded = (2 * peer_days + 1) * rival_count > (2 * rival_days + 1) * peer_count
    daily_counts = dated_films.groupBy("day").count()
    daily_crowding = daily_counts.select(
        "day", rival_count.alias("rivals"), is_crowded.alias("is_crowded")
    )
    film_count, *roi_measures = roi_aggregates(rules)
    means = (avg(name).alias(f"avg_{name}") for name in ("rivals", "revenue"))
    enriched = skew_join(
        tmdb.select_financial_films(dated_films, rules),
        daily_crowding,
        ["day"],
        "inner",
    )
    return enriched.groupBy("budget_tier", "is_crowded").agg(
        film_count, *means, *roi_measures
    )
