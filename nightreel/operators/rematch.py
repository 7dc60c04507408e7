"""Incrementally update the result of a best-match join as both of its inputs change.

A stored match is still the best among the candidates that existed when it was found, so only three
kinds of pairs need to be searched:

- new queries, against all candidates;
- queries whose matched candidate was removed, against all candidates;
- all other queries, against only the new candidates, using the stored score as the threshold.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from nightreel.concurrency import run_concurrently
from nightreel.operators.changes import COUNT_DELTA, diff_rows
from nightreel.operators.conform import union_all
from nightreel.operators.fuzzy import best_match_join
from nightreel.operators.joins import semi_join, anti_join
from nightreel.sources.workspace import materialize, materialize_and_measure


class Offers(NamedTuple):
    """All `current` candidates, and the rows `added` and `withdrawn` since the last search.

    An updated candidate appears in both `added` and `withdrawn`.
    """

    current: DataFrame
    added: DataFrame
    withdrawn: DataFrame

    @classmethod
    def after(cls, unchanged: DataFrame, old: DataFrame, new: DataFrame) -> "Offers":
        """Return the candidates after replacing `old` with `new`. Identical rows are not changes."""
        changes = materialize(diff_rows(old, new))
        deltas = (
            changes.filter(f"{COUNT_DELTA} {op} 0").drop(COUNT_DELTA) for op in "><"
        )
        return cls(unchanged.unionByName(new), *deltas)


def find_changed_matches(
    previous_matches: DataFrame,
    new_queries: DataFrame,
    candidates: Offers,
    left_text: str,
    right_text: str,
    min_score: int,
    candidate_id: str,
) -> DataFrame:
    """Return the `best_match_join` result for new queries and for those whose match has changed.

    Args:
        previous_matches: the previous join result, limited to queries that still exist unchanged.
        new_queries: the new or updated queries.
        candidates: the current candidates and their changes since the previous search.
        left_text: the query column to compare.
        right_text: the candidate column to compare.
        min_score: the minimum match score, the same as in the previous search.
        candidate_id: the candidates' unique id column. Ties go to the smallest id.
    """

    def search(
        left: DataFrame, right: DataFrame, threshold_column: str | None = None
    ) -> DataFrame:
        text_columns = left_text, right_text
        return best_match_join(
            left, right, *text_columns, min_score, [candidate_id], bar=threshold_column
        )

    def search_all_candidates() -> DataFrame:
        orphaned = semi_join(
            previous_matches, candidates.withdrawn, candidate_id
        ).select(new_queries.columns)
        queries, metrics = materialize_and_measure(
            new_queries.union(orphaned), rows=count("*")
        )
        return (
            search(queries, candidates.current)
            if metrics["rows"]
            else previous_matches.limit(0)
        )

    def search_added_candidates() -> DataFrame:
        if candidates.added.isEmpty():
            return previous_matches.limit(0)
        existing_queries = anti_join(
            previous_matches, candidates.withdrawn, candidate_id
        ).selectExpr(
            *new_queries.columns, "score AS _held", f"{candidate_id} AS _partner"
        )
        is_better = (
            f"score > coalesce(_held, 0) OR score = _held AND {candidate_id} < _partner"
        )
        return search(
            existing_queries, candidates.added, threshold_column="_held"
        ).filter(is_better)

    changed = run_concurrently(
        previous_matches.sparkSession, [search_all_candidates, search_added_candidates]
    )
    return union_all(changed).select(previous_matches.columns)
