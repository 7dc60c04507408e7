"""Evaluate fuzzy title matching, using exact id matches as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightreel.operators.conform import union_all
from nightreel.operators.fuzzy import best_match_join
from nightreel.plans.imdb import IdMatchResult
from nightreel.rules import DEFAULT_RULES, Rules

_METRIC_CONDITIONS = {
    "findable_titles": "is_findable",
    "right_matches": "is_accepted AND is_own",
    "wrong_matches": "is_accepted AND is_findable AND NOT is_own",
    "decoy_titles": "NOT is_findable",
    "decoy_matches": "is_accepted AND NOT is_findable",
}


def evaluate_thresholds(
    id_matches: IdMatchResult, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute match quality metrics for each `threshold` from the review queue's minimum to 100.

    Every title with an id match is fuzzy matched, ignoring its id, against all ratings that have
    a title. It is findable if its true rating is among those candidates. The others are decoys:
    negative examples that simulate unrated films, for which any match is a false positive.

    `recall` is the share of findable titles matched correctly, and `precision` is that share among
    findable titles with any match. `decoy_rate` is the false positive rate on decoys. One fuzzy
    join serves all thresholds. Null titles are excluded; if no titles remain, the result is empty.
    """
    query_titles = id_matches.exact.filter("title IS NOT NULL").selectExpr(
        "imdb_id", "title", "best_match IS NOT NULL AS is_findable"
    )
    candidates = union_all([id_matches.exact, id_matches.offers]).filter(
        "best_match IS NOT NULL"
    )
    candidates = candidates.select("rating_id", "best_match")
    min_score = rules.suggestion_score
    fuzzy_results = best_match_join(
        query_titles, candidates, "title", "best_match", min_score, ["rating_id"]
    )

    outcomes = fuzzy_results.selectExpr(
        "is_findable", "rating_id = imdb_id AS is_own", "floor(score) AS level"
    )
    counts = (
        expr(f"sum(IF({condition}, count, 0)) AS {name}")
        for name, condition in _METRIC_CONDITIONS.items()
    )
    return (
        outcomes.groupBy(outcomes.columns)
        .count()
        .selectExpr("*", f"explode(sequence({min_score:d}, 100)) AS threshold")
        .withColumn("is_accepted", expr("level >= threshold"))
        .groupBy("threshold")
        .agg(*counts)
        .selectExpr(
            "*",
            "try_divide(right_matches, right_matches + wrong_matches) AS precision",
            "try_divide(right_matches, findable_titles) AS recall",
            "try_divide(decoy_matches, decoy_titles) AS decoy_rate",
            f"threshold = {rules.match_score:d} AS is_in_use",
        )
    )
