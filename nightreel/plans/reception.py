"""Compare the scores of critics, top critics and audiences.

`films` is always `combined.reception_films`. A positive `critic_audience_delta` means that critics
rate the film higher. The two RT scores are calculated differently, so the delta indicates
direction, not magnitude.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    row_number,
    stack,
    when,
    year,
)

from nightreel.functions.finance import exclude_outliers
from nightreel.functions.genres import GenreBook
from nightreel.functions.statistics import (
    TOLERANCE,
    correlation_t,
    moments,
    one_sample_t,
    pearson,
    percentage,
    weighted_mean,
    welch_t,
)
from nightreel.operators import ranking
from nightreel.operators.joins import skew_join
from nightreel.plans import tmdb, trends
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.sources.workspace import materialize

DELTA = "critic_audience_delta"


def language_group() -> Column:
    """Classify the language as `english`, `non_english` or `unknown` (null or TMDB's `xx`)."""
    return F.expr(
        "CASE coalesce(original_language, 'xx')"
        " WHEN 'en' THEN 'english' WHEN 'xx' THEN 'unknown' ELSE 'non_english' END"
    )


def compute_genre_divergence(films: DataFrame, genres: GenreBook) -> DataFrame:
    """Aggregate scores per genre and rank by mean delta. The target genre's row is the total."""
    film_genres = (
        films.withColumn("tags", genres.names("genre_ids"))
        .select("*", posexplode("tags").alias("place", "genre_name"))
        .withColumn(
            "is_first_tag", F.expr("array_position(tags, genre_name) = place + 1")
        )
    )
    rank = row_number().over(Window.orderBy(desc("avg_delta"), "genre_name"))
    return (
        film_genres.groupBy("genre_name")
        .agg(*_score_aggregates(), count_if("is_first_tag").alias("distinct_films"))
        .withColumn("delta_rank", rank)
    )


def compare_divergence_and_finance(
    films: DataFrame, genres: GenreBook, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean delta, revenue and ROI per co-genre for films with valid financials."""
    financial_films = tmdb.select_financial_films(films, rules)
    adjusted_rows = coalesce(exclude_outliers("view_rows", rules), lit(0))
    return (
        tmdb.explode_genres(financial_films, genres, with_target=False, repeats=True)
        .groupBy("genre_name")
        .agg(
            F.sum("view_rows").alias("films"),
            weighted_mean(DELTA, "view_rows").alias("avg_delta"),
            weighted_mean("revenue", "view_rows").alias("avg_revenue"),
            weighted_mean("roi", "view_rows").alias("avg_roi"),
            F.sum(adjusted_rows).alias("adjusted_films"),
            weighted_mean(exclude_outliers("roi", rules), "view_rows").alias(
                "adjusted_avg_roi"
            ),
        )
    )


def compute_language_divergence(films: DataFrame) -> DataFrame:
    """Compute mean scores and delta per original language and for English vs. non-English."""
    breakdowns = stack(
        lit(2),
        lit("language"),
        coalesce("original_language", lit("unknown")),
        lit("english_split"),
        language_group(),
    )
    unpivoted = films.select("*", breakdowns.alias("breakdown", "origin"))
    return unpivoted.groupBy("breakdown", "origin").agg(*_score_aggregates())


def compute_country_divergence(films: DataFrame) -> DataFrame:
    """Compute mean scores and delta per country. Co-productions count in full for each country."""
    return trends.explode_countries(films).groupBy("country").agg(*_score_aggregates())


def find_most_divisive(films: DataFrame, genres: GenreBook, k: int = 5) -> DataFrame:
    """Return the top `k` critic-favoured and top `k` audience-favoured films per genre."""
    divisive_films = tmdb.explode_genres(
        films.filter(f"{DELTA} <> 0"), genres
    ).withColumn("favoured_by", F.expr(f"IF({DELTA} > 0, 'critics', 'audience')"))
    keys = ["genre_name", "favoured_by"]
    top_films = ranking.top_per_group(
        divisive_films, keys, [desc(F.abs(DELTA)), "id"], k
    )
    return top_films.select(
        *keys, "place", "id", "title", "tomatometer", "audience_score", DELTA
    )


def run_language_t_test(films: DataFrame) -> DataFrame:
    """Run Welch's t-test on the delta of non-English vs. English films."""
    group = language_group()
    sample_stats = films.agg(
        moments(when(group == "english", F.col(DELTA))).alias("english"),
        moments(when(group == "non_english", F.col(DELTA))).alias("other"),
    )
    t_value, degrees_of_freedom = welch_t(F.col("other"), F.col("english"))
    return sample_stats.select(
        F.expr("english.n AS english_films"),
        F.expr("other.n AS other_films"),
        F.expr("english.mean AS english_avg_delta"),
        F.expr("other.mean AS other_avg_delta"),
        t_value.alias("t_value"),
        degrees_of_freedom.alias("degrees"),
    )


def compute_finance_correlation(
    films: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Pearson and Spearman correlations of the delta with ROI and with revenue.

    Each is reported for `all` films with valid financials and for the `adjusted` population, which
    excludes high-ROI outliers.
    """
    variables = {"delta": DELTA, "roi": "roi", "revenue": "double(revenue)"}
    populations = when(F.col("roi") <= rules.unicorn_roi, lit(["all", "adjusted"]))
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in variables.items())
    unpivoted = materialize(
        tmdb.select_financial_films(films, rules)
        .withColumn("population", explode(populations.otherwise(lit(["all"]))))
        .selectExpr(
            "id",
            "population",
            f"stack({len(variables)}, {stack_args}) AS (variable, value)",
        )
    )
    partition_cols = ["population", "variable"]
    ranks = ranking.compute_mean_ranks(unpivoted, partition_cols, "value")
    ranked = skew_join(unpivoted, ranks, [*partition_cols, "value"], "inner")
    observations = (
        ranked.groupBy("population", "id")
        .pivot("variable", list(variables))
        .agg(F.max("value").alias("pearson"), F.max("rank").alias("spearman"))
    )

    pair_args = ", ".join(
        f"'{measure}', '{method}', delta_{method}, {measure}_{method}"
        for measure in ("roi", "revenue")
        for method in ("pearson", "spearman")
    )
    # Add a null placeholder row per population so that empty populations appear in the output.
    placeholders = films.sparkSession.sql(
        "VALUES ('all'), ('adjusted') AS blanks(population)"
    )
    return (
        observations.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr("population", f"stack(4, {pair_args}) AS (measure, method, x, y)")
        .groupBy("measure", "population", "method")
        .agg(count("x").alias("films"), pearson("x", "y").alias("r"))
        .withColumn("t_value", correlation_t(F.col("r"), F.col("films")))
    )


def aggregate_scores_by_critic_class(reviews: DataFrame) -> DataFrame:
    """Count and sum the scores per movie, separately for top critics and other critics."""
    agg_exprs = [
        f"{agg_func}(normalized_score) FILTER (WHERE {condition}) AS {prefix}_{name}"
        for prefix, condition in (
            ("top", "is_top_critic"),
            ("other", "NOT is_top_critic"),
        )
        for name, agg_func in (("reviews", "count"), ("points", "sum"))
    ]
    return reviews.groupBy("rt_id").agg(*map(F.expr, agg_exprs))


def compute_top_critic_effect(
    films: DataFrame, reviews: DataFrame, genres: GenreBook
) -> DataFrame:
    """Compute the mean scores of top critics and other critics per genre, and their difference."""
    movie_genres = (
        tmdb.explode_genres(films, genres)
        .groupBy("rt_id")
        .agg(collect_set("genre_name").alias("tags"))
    )
    return (
        aggregate_scores_by_critic_class(reviews)
        .filter("top_reviews + other_reviews > 0")
        .join(movie_genres, "rt_id")
        .withColumn("genre_name", explode("tags"))
        .groupBy("genre_name")
        .agg(
            F.sum("top_reviews").alias("top_reviews"),
            F.sum("other_reviews").alias("other_reviews"),
            F.expr("try_divide(sum(top_points), sum(top_reviews)) AS top_avg"),
            F.expr("try_divide(sum(other_points), sum(other_reviews)) AS other_avg"),
        )
        .withColumn("gap", F.expr("top_avg - other_avg"))
    )


def compute_top_critic_gaps(reviews: DataFrame) -> DataFrame:
    """Compute `gap`, the top-critic mean minus the other-critic mean, for movies scored by both."""
    paired = aggregate_scores_by_critic_class(reviews).filter(
        "top_reviews > 0 AND other_reviews > 0"
    )
    top_avg = F.expr("top_points / top_reviews")
    other_avg = F.expr("other_points / other_reviews")
    gap = when(
        F.abs(top_avg - other_avg) > TOLERANCE * F.abs(top_avg), top_avg - other_avg
    ).otherwise(0.0)
    return paired.select("rt_id", gap.alias("gap"))


def run_top_critic_paired_test(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """Run a paired t-test of top critics vs. other critics, pairing their mean scores by movie."""
    gaps = compute_top_critic_gaps(reviews).join(
        films.select("rt_id").distinct(), "rt_id"
    )
    return gaps.agg(moments("gap").alias("gaps")).select(
        F.expr("gaps.n AS movies"),
        F.expr("gaps.mean AS mean_gap"),
        F.expr("sqrt(gaps.variance) AS sd_gap"),
        one_sample_t(F.col("gaps")).alias("t_value"),
    )


def build_review_scorecard(rt_movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each movie's listed Tomatometer score with metrics recomputed from its reviews."""
    # Pre-aggregate by critic to reduce skew: a heavily reviewed movie is spread over many tasks.
    per_critic = reviews.groupBy("rt_id", "critic_name").agg(
        count("*").alias("reviews"),
        F.expr("count_if(review_state = 'fresh') AS fresh"),
        F.expr("count_if(review_state = 'rotten') AS rotten"),
        count("normalized_score").alias("scored"),
        F.sum("normalized_score").alias("points"),
    )
    per_movie = per_critic.groupBy("rt_id").agg(
        *(F.sum(name).alias(name) for name in ("reviews", "fresh", "rotten")),
        count("critic_name").alias("critics"),
        F.expr("try_divide(sum(points), sum(scored)) AS avg_score"),
    )
    movies = rt_movies.select("rt_id", "title", "release_date_year", "tomatometer")
    count_cols = ["reviews", "fresh", "rotten", "critics"]
    return (
        skew_join(movies, per_movie, ["rt_id"], "left")
        .fillna(0, count_cols)
        .withColumn("fresh_pct", percentage("fresh", F.expr("fresh + rotten")))
        .selectExpr(
            *movies.columns,
            *count_cols,
            "fresh_pct",
            "avg_score",
            "tomatometer - fresh_pct AS meter_gap",
        )
    )


def summarise_by_subgenre(
    subgenres: DataFrame,
    financial_films: DataFrame,
    films: DataFrame,
    reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute mean ROI, critic-audience delta and top-critic gap per subgenre, with sample sizes.

    `subgenres` maps each film `id` to a `subgenre`. Films without a subgenre form their own group.
    """
    adjusted_roi = financial_films.select(
        "id", exclude_outliers("roi", rules).alias("roi")
    )
    films_with_gaps = skew_join(
        films, compute_top_critic_gaps(reviews), ["rt_id"], "left"
    )
    return (
        subgenres.join(adjusted_roi, "id", "left")
        .join(films_with_gaps.select("id", DELTA, "gap"), "id", "left")
        .groupBy("subgenre")
        .agg(
            count("*").alias("films"),
            count("roi").alias("adjusted_films"),
            avg("roi").alias("adjusted_avg_roi"),
            count(DELTA).alias("reception_films"),
            avg(DELTA).alias("avg_delta"),
            count("gap").alias("paired_films"),
            avg("gap").alias("avg_top_critic_gap"),
        )
    )


def estimate_critic_reach(rt_reviews: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct critics, publications and movies per review year and for `all` years.

    The total merges the yearly HyperLogLog sketches. With 14 bits their standard error is 0.8%.
    """
    sketch_cols = {
        "critics": "critic_name",
        "publications": "publication_name",
        "movies": "rt_id",
    }
    sketches = rt_reviews.groupBy(year("creation_date").alias("year")).agg(
        count("*").alias("reviews"),
        *(
            hll_sketch_agg(col, precision_bits).alias(name)
            for name, col in sketch_cols.items()
        ),
    )
    periods = F.expr(
        "explode(array(coalesce(lpad(string(year), 4, '0'), 'unknown'), 'all'))"
    )
    return (
        sketches.withColumn("review_year", periods)
        .groupBy("review_year")
        .agg(
            F.sum("reviews").alias("reviews"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def _score_aggregates() -> list[Column]:
    return [
        F.sum("view_rows").alias("films"),
        weighted_mean("tomatometer", "view_rows").alias("avg_tomatometer"),
        weighted_mean("audience_score", "view_rows").alias("avg_audience"),
        weighted_mean(DELTA, "view_rows").alias("avg_delta"),
    ]
