"""Estimate whether low-budget films still have higher returns after controlling for genre."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    transform,
    when,
)

from nightreel.functions.genres import GenreBook
from nightreel.functions.literals import create_literal_df


def fit_tier_effects(
    financial: DataFrame, genres: GenreBook, penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of log(revenue / budget) on budget tier and co-occurring genres.

    Returns one row per `term`, with its count of `films` and its `multiplier` on revenue per
    dollar. The lowest budget tier is the baseline. The normal equations are aggregated in one pass,
    and their size depends on the number of tiers and genres, not on the number of films.
    """
    baseline = genres.rules.tier_names[0]
    genre_names = array_distinct(genres.names("genre_ids", with_target=False))
    tier_term = when(
        col("budget_tier") != baseline, concat(lit("tier:"), "budget_tier")
    )
    terms = concat(
        array_compact(array(lit("intercept"), tier_term)),
        transform(genre_names, lambda name: concat(lit("genre:"), name)),
    )
    pair_stats = (
        financial.groupBy("budget_tier", "genre_ids")
        .agg(count("*").alias("films"), expr("sum(ln(revenue / budget)) AS response"))
        .withColumn("terms", terms)
        .withColumn("term", explode("terms"))
        .withColumn("other", explode("terms"))
        .groupBy("term", "other")
        .agg(F.sum("films").alias("films"), F.sum("response").alias("response"))
        .collect()
    )

    term_index = {
        term: i for i, term in enumerate(sorted({row.term for row in pair_stats}))
    }
    gram = np.zeros((len(term_index), len(term_index)), np.int64)
    responses = np.zeros(len(term_index))
    for row in pair_stats:
        gram[term_index[row.term], term_index[row.other]] = row.films
        if row.term == row.other:
            responses[term_index[row.term]] = row.response
    ridge = np.diag([0 if term == "intercept" else penalty for term in term_index])
    multipliers = np.exp(np.linalg.solve(gram + ridge, responses))
    return create_literal_df(
        financial.sparkSession,
        zip(term_index, gram.diagonal().tolist(), multipliers.tolist()),
        term="string",
        films="bigint",
        multiplier="double",
    )
