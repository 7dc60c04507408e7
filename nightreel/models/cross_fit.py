"""Cross-fitting: predict each row with a model that was not trained on it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from nightreel.concurrency import run_concurrently
from nightreel.operators.conform import union_all
from nightreel.sources.workspace import materialize, materialize_and_measure

Learner = Callable[[DataFrame, int, DataFrame], DataFrame]


def cross_fit(
    df: DataFrame, group_key: Column, fit_predict: Learner, folds: int, prior: float
) -> DataFrame:
    """Replace each row's `features` with an out-of-fold `prediction` of its `label`.

    Args:
        df: a DataFrame with `features` and a numeric `label`, which is null for unlabelled rows.
        group_key: rows with the same key are always assigned to the same fold.
        fit_predict: takes the training rows, their count and the held-out rows, and returns the
            held-out rows with a `prediction`.
        folds: number of folds, with one model per fold.
        prior: the fallback prediction for a fold with no training data.
    """
    aggregations = {
        f"{name}_{fold}": expr(f"{name}(IF(fold <> {fold}, label, NULL))")
        for fold in range(folds)
        for name in ("count", "min", "max")
    }
    with_folds, label_stats = materialize_and_measure(
        df.withColumn("fold", pmod(xxhash64(group_key), lit(folds))), **aggregations
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = with_folds.filter(f"fold = {fold}")
        train_count, min_label, max_label = (
            label_stats[f"{name}_{fold}"] for name in ("count", "min", "max")
        )
        if min_label == max_label:
            return held_out.withColumn(
                "prediction", lit(float(min_label if train_count else prior))
            )
        return fit_predict(
            with_folds.filter(f"fold <> {fold} AND label IS NOT NULL"),
            train_count,
            held_out,
        )

    fold_predictions = run_concurrently(
        df.sparkSession, (partial(predict_fold, fold) for fold in range(folds))
    )
    output_columns = [*df.drop("features").columns, "prediction"]
    return materialize(
        union_all([fold_df.select(output_columns) for fold_df in fold_predictions])
    )
