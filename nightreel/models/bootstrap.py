"""Scalable bootstrap confidence intervals for group means.

Rows are hashed into a fixed number of buckets per group, and the buckets are resampled (Chamandy
et al., 2012). In a small group nearly every row has its own bucket, which reduces to the ordinary
bootstrap. In a large group, resampling random buckets estimates the same variance as resampling rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from nightreel.functions.shipping import shipped
from nightreel.rules import DEFAULT_RULES, Rules
from nightreel.schemas import BIGINT, DOUBLE, record

NUM_BUCKETS = 8192
MIN_ROWS = 30


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    value_col: str,
    row_id: str,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's `n`, `mean` and interval `low` to `high` (null below `MIN_ROWS` rows)."""
    buckets = df.groupBy(
        group_col, pmod(xxhash64(row_id), lit(NUM_BUCKETS)).alias("bucket")
    ).agg(count(value_col).alias("n"), F.sum(value_col).alias("total"))
    schema = record(
        df.schema[group_col], n=BIGINT, mean=DOUBLE, low=DOUBLE, high=DOUBLE
    )
    groups = buckets.where("n > 0").groupBy(group_col)
    return groups.applyInPandas(
        lambda pdf: _compute_interval(pdf, confidence, resamples, seed), schema
    )


def bootstrap_roi_intervals(
    financials: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the 95% confidence interval of mean ROI per budget tier, excluding high outliers."""
    without_outliers = financials.where(col("roi") <= rules.unicorn_roi)
    intervals = bootstrap_mean_intervals(
        without_outliers, "budget_tier", "roi", row_id="id"
    )
    return intervals.toDF("budget_tier", "films", "avg_roi", "low_roi", "high_roi")


@shipped
def _compute_interval(
    buckets: pd.DataFrame, confidence: float, resamples: int, seed: int
) -> pd.DataFrame:
    buckets = buckets.sort_values("bucket")
    counts = buckets["n"].to_numpy()
    totals = buckets["total"].to_numpy()
    bounds = [None, None]
    if counts.sum() >= MIN_ROWS:
        rng = np.random.default_rng(seed)
        samples = (
            rng.integers(len(counts), size=len(counts)) for _ in range(resamples)
        )
        means = [totals[indices].sum() / counts[indices].sum() for indices in samples]
        bounds = np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])
    return pd.DataFrame(
        [[buckets.iloc[0, 0], counts.sum(), totals.sum() / counts.sum(), *bounds]]
    )
