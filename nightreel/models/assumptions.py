"""Test the study's seven core assumptions.

Each assumption makes claims of the form "this group's mean is higher than that of every comparison
group", or "is above zero". Each comparison is a one-sided Welch or one-sample t-test. An assumption
is confirmed only if all its comparisons are significant, so the weakest one determines the result
and no multiple-testing correction is needed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    element_at,
    explode_outer,
    expr,
    inline,
    lag,
    lit,
    nullif,
    struct,
    when,
)

from nightreel.functions.genres import GenreBook
from nightreel.functions.literals import create_literal_df
from nightreel.functions.statistics import (
    moments,
    one_sample_t,
    upper_tail_p_value,
    welch_t,
)
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import first_per_key
from nightreel.plans import reception, tmdb, trends
from nightreel.rules import Rules
from nightreel.study import Study

# Genre codes have no "elevated" or arthouse class, so these secondary genres are used as a proxy.
ELEVATED_GENRES = ["Drama", "Mystery"]

ASSUMPTIONS = {
    1: "Micro and low budgets return more than high budgets",
    2: "October releases earn the most, with a halo into November",
    3: "Critics favour elevated films, and films that critics favour earn less",
    4: "Top critics reward elevated films and penalise mainstream ones",
    5: "Independents return more, while major studios earn more",
    6: "The mix of subgenres shifts with cultural events",
    7: "Critics favour non-English films more than audiences do",
}


class Claim(NamedTuple):
    """Hypothesis that the `favoured` group's mean `measure` is highest (positive if `above_zero`)."""

    assumption_no: int
    claim: str
    measure: str
    favoured: str
    above_zero: bool = False


CLAIMS = (
    Claim(1, "cheap_films_return_more", "roi without extreme hits", "cheap"),
    Claim(2, "october_earns_most", "revenue", "Oct"),
    Claim(2, "november_halo", "revenue", "Nov"),
    Claim(3, "critics_favour_elevated", "critic minus audience score", "elevated"),
    Claim(3, "audience_favourites_earn_more", "revenue", "audience favourite"),
    Claim(4, "prestige_bias", "top minus other critics' score", "elevated"),
    Claim(
        4,
        "top_critics_reward_elevated",
        "top minus other critics' score",
        "elevated",
        True,
    ),
    Claim(
        4,
        "top_critics_penalise_mainstream",
        "other minus top critics' score",
        "mainstream",
        True,
    ),
    Claim(5, "independents_return_more", "roi without extreme hits", "independent"),
    Claim(5, "majors_earn_more", "revenue", "major"),
    Claim(6, "events_shift_genres", "yearly change of the genre mix", "event starts"),
    Claim(
        7, "critics_favour_non_english", "critic minus audience score", "non_english"
    ),
)


def evaluate_claims(study: Study) -> DataFrame:
    """Return one row per claim and comparison group, or one of null statistics if it has no data."""
    films = study.reception_films.withColumn(
        "is_elevated",
        arrays_overlap(study.genres.names("genre_ids"), lit(ELEVATED_GENRES)),
    )
    samples = union_all(
        [
            _build_finance_samples(study.distributed_films, study.rules),
            _build_reception_samples(films, study.rules),
            _build_top_critic_samples(films, study.joinable_reviews),
            _build_genre_shift_samples(
                study.films_with_rt, study.timeline, study.genres
            ),
        ]
    )
    group_stats = (
        samples.dropna()
        .groupBy("claim", "side")
        .agg(moments("value").alias("sample"))
        .groupBy("claim")
        .agg(expr("map_from_entries(collect_list((side, sample))) AS samples"))
    )
    claims = create_literal_df(
        study.spark,
        CLAIMS,
        assumption_no="int",
        claim="string",
        measure="string",
        favoured="string",
        above_zero="boolean",
    )
    favoured_stats = col("own")
    above_zero = col("above_zero")
    t_value, dof = welch_t(favoured_stats, col("other"))
    comparison_groups = (
        "IF(above_zero, array('zero'), array_remove(map_keys(samples), favoured))"
    )
    return (
        claims.join(group_stats, "claim", "left")
        .withColumn("rival", explode_outer(expr(comparison_groups)))
        .selectExpr("*", "samples[favoured] AS own", "samples[rival] AS other")
        .select(
            *claims.drop("above_zero").columns,
            "rival",
            expr("coalesce(own.n, 0) AS favoured_n"),
            expr("IF(above_zero, NULL, coalesce(other.n, 0)) AS rival_n"),
            expr("own.mean AS favoured_mean"),
            expr("IF(above_zero, 0, other.mean) AS rival_mean"),
            when(above_zero, one_sample_t(favoured_stats))
            .otherwise(t_value)
            .alias("t_value"),
            when(~above_zero, dof)
            .when(favoured_stats["n"] > 1, favoured_stats["n"] - 1)
            .alias("degrees"),
        )
        .withColumn("p_value", upper_tail_p_value(col("t_value"), col("degrees")))
    )


def verdicts(comparisons: DataFrame, significance: float = 0.05) -> DataFrame:
    """Mark each assumption `confirmed` or `rejected`, with the `reason` and weakest comparison.

    From weakest to strongest, a comparison is `contradicted` (significant in the opposite
    direction), has `no data` to test, is `not significant`, or is `significant`.
    """
    p_value = col("p_value")
    reason = (
        when(p_value > 1 - significance, "contradicted")
        .when(p_value >= significance, "not significant")
        .when(p_value < significance, "significant")
        .otherwise("no data")
    )
    filled_p_value = coalesce(p_value, lit(1 - significance))
    weakest = first_per_key(
        comparisons, ["assumption_no"], [-filled_p_value, "t_value", "claim", "rival"]
    )
    statement = element_at(lit(list(ASSUMPTIONS.values())), col("assumption_no"))
    return weakest.select(
        "assumption_no",
        statement.alias("assumption"),
        when(p_value < significance, "confirmed")
        .otherwise("rejected")
        .alias("verdict"),
        reason.alias("reason"),
        *weakest.columns[1:],
    )


def _build_claim_samples(df: DataFrame, **claims: tuple[Column, str]) -> DataFrame:
    """Unpivot to one row per claim and input row, given each claim's group and value expression."""
    structs = [
        struct(
            lit(claim).alias("claim"),
            group.alias("side"),
            expr(f"double({value}) AS value"),
        )
        for claim, (group, value) in claims.items()
    ]
    return df.select(inline(array(*structs)))


def _build_finance_samples(films: DataFrame, rules: Rules) -> DataFrame:
    budget_tier = col("budget_tier")
    budget_group = when(budget_tier.isin(rules.tier_names[:2]), "cheap").otherwise(
        budget_tier
    )
    month = expr("monthname(make_date(2000, release_month, 1))")
    november_group = when(month == "Nov", "Nov").when(month != "Oct", "rest")
    distributor = expr("IF(tier IN ('major', 'independent'), tier, NULL)")
    adjusted_roi = f"IF(roi <= {rules.unicorn_roi}, roi, NULL)"
    return _build_claim_samples(
        films,
        cheap_films_return_more=(budget_group, adjusted_roi),
        october_earns_most=(month, "revenue"),
        november_halo=(november_group, "revenue"),
        independents_return_more=(distributor, adjusted_roi),
        majors_earn_more=(distributor, "revenue"),
    )


def _style_label() -> Column:
    return expr("IF(is_elevated, 'elevated', 'mainstream')")


def _build_reception_samples(films: DataFrame, rules: Rules) -> DataFrame:
    delta = col(reception.DELTA)
    reception_group = when(delta < 0, "audience favourite").when(
        delta > 0, "critic favourite"
    )
    return _build_claim_samples(
        films,
        critics_favour_elevated=(_style_label(), reception.DELTA),
        audience_favourites_earn_more=(
            when(tmdb.has_finances(rules), reception_group),
            "revenue",
        ),
        critics_favour_non_english=(
            nullif(reception.language_group(), lit("unknown")),
            reception.DELTA,
        ),
    )


def _build_top_critic_samples(films: DataFrame, reviews: DataFrame) -> DataFrame:
    movies = films.groupBy("rt_id").agg(bool_or("is_elevated").alias("is_elevated"))
    gaps = reception.compute_top_critic_gaps(reviews).join(movies, "rt_id")
    return _build_claim_samples(
        gaps,
        prestige_bias=(_style_label(), "gap"),
        top_critics_reward_elevated=(_style_label(), "gap"),
        top_critics_penalise_mainstream=(_style_label(), "-gap"),
    )


def _build_genre_shift_samples(
    films: DataFrame, timeline: DataFrame, genres: GenreBook
) -> DataFrame:
    """Compute each year's mean squared z-score of the year-over-year changes in genre share.

    Sampling noise alone gives about 1, regardless of the number of films in a year.
    """
    previous_year = lag(struct("year", "films", "genre_films")).over(
        Window.partitionBy("genre_name").orderBy("year")
    )
    shifts = (
        trends.count_genres_by_year(films, genres)
        .withColumn("past", previous_year)
        .filter("past.year = year - 1")
        .selectExpr(
            "year",
            "genre_films / films - past.genre_films / past.films AS change",
            "(genre_films + past.genre_films) / (films + past.films) AS pooled",
            "1 / films + 1 / past.films AS scale",
        )
        .groupBy("year")
        .agg(
            expr(
                "avg(try_divide(change * change, pooled * (1 - pooled) * scale)) AS shift"
            )
        )
    )
    event_starts = trends.clean_events(timeline).selectExpr(
        "start_year AS year", "true AS starts"
    )
    years = shifts.join(event_starts.distinct(), "year", "left")
    year_group = expr("IF(starts, 'event starts', 'quiet')")
    return _build_claim_samples(years, events_shift_genres=(year_group, "shift"))
