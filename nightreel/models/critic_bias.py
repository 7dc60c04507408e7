"""Separate critic bias from movie quality.

A score is modelled as the global mean plus a movie effect and a critic effect, fitted by ridge
regression. Given the critic effects, the movie effects have a closed form. Eliminating them leaves
a linear system in the critic effects, which is solved by preconditioned conjugate gradients in the
single-reduction form of Chronopoulos and Gear (1989). The vectors are DataFrames, and only three
aggregates are collected per iteration. The matrix is cached twice, partitioned by critic and by
movie, so an iteration shuffles only vectors.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from nightreel.operators.joins import skew_join
from nightreel.sources.workspace import discard, materialize, materialize_and_measure

log = logging.getLogger(__name__)

_CELLS_PER_SHARE = 100_000
_CELLS_PER_TASK = 1_000_000


def fit_critic_and_movie_effects(
    reviews: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 0.005,
    max_iterations: int = 500,
) -> DataFrame:
    """Return one row per critic and per movie, with its raw `avg_score` and its `adjusted_score`.

    Args:
        reviews: cleaned reviews. Rows without a critic or a score are ignored.
        penalty: L2 regularization strength, equivalent to this many reviews at the global mean.
        tolerance: maximum error of any adjusted score, in points.
        max_iterations: iteration limit. The job fails if the solver has not converged by then.
    """
    cells, metrics = materialize_and_measure(
        reviews.filter("critic_name IS NOT NULL")
        .groupBy(col("critic_name").alias("critic"), col("rt_id").alias("movie"))
        .agg(
            count("normalized_score").alias("n"),
            F.sum("normalized_score").alias("points"),
        )
        .filter("n > 0"),
        mean=expr("coalesce(sum(points) / sum(n), 0)"),
        cells=count("*"),
    )
    mean = lit(metrics["mean"])
    weight = col("n") + penalty
    deviation_sum = col("points") - col("n") * mean

    def sum_by(key: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.groupBy(key).agg(
            *(F.sum(c).alias(c) for c in ("n", "points", *extra_columns))
        )

    movies = sum_by("movie", cells).select(
        "movie", weight.alias("movie_weight"), deviation_sum.alias("movie_excess")
    )
    cells = materialize(
        skew_join(cells, movies, ["movie"], "inner").selectExpr(
            *cells.columns,
            "n / movie_weight AS share",
            "n / movie_weight * movie_excess AS explained",
        )
    )
    critics = sum_by("critic", cells, "explained").select(
        "critic",
        "n",
        "points",
        weight.alias("weight"),
        (deviation_sum - col("explained")).alias("residual"),
    )
    # The system is diagonally dominant by `penalty`, so the error is bounded by residual / penalty.
    with _cache_partitioned_matrix(cells, 1 + metrics["cells"] // _CELLS_PER_TASK) as (
        matrix,
        salt_counts,
    ):
        critics = _solve_critic_effects(
            matrix,
            critics.join(salt_counts, "critic"),
            tolerance * penalty,
            max_iterations,
        )

    cells_with_bias = skew_join(
        cells, critics.select("critic", "effect"), ["critic"], "inner"
    )
    movies = sum_by(
        "movie",
        cells_with_bias.withColumn("explained", expr("n * effect")),
        "explained",
    )
    movies = movies.withColumn("effect", (deviation_sum - col("explained")) / weight)

    def select_scores(entity_type: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(entity_type).alias("kind"),
            col(entity_type).alias("subject"),
            expr("n AS reviews"),
            expr("points / n AS avg_score"),
            (mean + col("effect")).alias("adjusted_score"),
        )

    return select_scores("critic", critics).unionByName(select_scores("movie", movies))


@contextmanager
def _cache_partitioned_matrix(
    cells: DataFrame, tasks: int
) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """Yield matrix copies partitioned by critic and by movie, and each critic's salt bucket count.

    The copies are only cached. If an executor is lost, its partitions are recomputed from the
    materialized cells.
    """
    salt_counts = {
        key: cells.groupBy(key).agg(
            ceil(count("*") / _CELLS_PER_SHARE).alias(f"{key}_shares")
        )
        for key in ("critic", "movie")
    }
    cells = cells.select("critic", "movie", "n", "share")
    for key, counts in salt_counts.items():
        cells = skew_join(cells, counts, [key], "inner")
    cells = materialize(cells)
    cached_by_key = {
        key: cells.withColumn("salt", expr(f"pmod(hash(critic, movie), {key}_shares)"))
        .repartition(tasks, key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
        for key in salt_counts
    }
    try:
        yield cached_by_key, salt_counts["critic"]
    finally:
        for df in cached_by_key.values():
            df.unpersist()
        discard(cells)


def _solve_critic_effects(
    matrix: dict[str, DataFrame],
    critics: DataFrame,
    max_residual: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each critic's `effect`, iterating from 0 until all residuals are within the bound."""
    static_columns = ["critic", "n", "points", "weight", "critic_shares"]
    critics = critics.selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS direction_image"
    )
    previous_norm = alpha = float("inf")
    previous_state = None
    for iteration in range(max_iterations):
        critics, metrics = materialize_and_measure(
            _with_matvec_product(
                matrix, critics.withColumn("probe", expr("residual / weight"))
            ),
            norm=expr("sum(residual * probe)"),
            curvature=expr("sum(image * probe)"),
            worst=expr("coalesce(max(abs(residual)), 0)"),
        )
        if previous_state is not None:
            discard(previous_state)
        previous_state = critics
        if metrics["worst"] <= max_residual:
            log.info("critic effects converged after %d iterations", iteration)
            return critics
        beta = metrics["norm"] / previous_norm
        previous_norm = metrics["norm"]
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        direction = f"(probe + {beta!r}D * direction)"
        direction_matvec = f"(image + {beta!r}D * direction_image)"
        critics = critics.selectExpr(
            *static_columns,
            f"residual - {alpha!r}D * {direction_matvec} AS residual",
            f"effect + {alpha!r}D * {direction} AS effect",
            f"{direction} AS direction",
            f"{direction_matvec} AS direction_image",
        )
    raise RuntimeError(
        f"critic effects did not converge in {max_iterations} iterations"
    )


def _with_matvec_product(matrix: dict[str, DataFrame], critics: DataFrame) -> DataFrame:
    """Add `image`, the system matrix times `probe`, by aggregating per movie and then per critic."""

    def join_vector(key: str, vector: DataFrame, value_col: str) -> DataFrame:
        salts = f"explode(sequence(0L, {key}_shares - 1)) AS salt"
        return matrix[key].join(vector.selectExpr(key, value_col, salts), [key, "salt"])

    per_movie = (
        join_vector("critic", critics, "probe")
        .groupBy("movie", "movie_shares")
        .agg(expr("sum(n * probe) AS pull"))
    )
    per_critic = (
        join_vector("movie", per_movie, "pull")
        .groupBy("critic")
        .agg(expr("sum(share * pull) AS echo"))
    )
    return critics.join(per_critic, "critic").withColumn(
        "image", expr("weight * probe - echo")
    )
