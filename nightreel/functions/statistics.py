"""Column expressions for percentages, weighted means and test statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    covar_samp,
    exp,
    isnotnull,
    lit,
    log1p,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_multiply,
    var_samp,
    when,
)

from nightreel.functions.text import ColumnOrName

# Differences this small are treated as floating-point error rather than variation in the data.
TOLERANCE = 1e-12

# Constants for the polynomial approximation of the normal tail probability.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(try_multiply(part, lit(100.0)), total)


def weighted_mean(value: ColumnOrName, weight: str) -> Column:
    """Compute the mean of the non-null values, weighted by the `weight` column."""
    valid_weight = when(isnotnull(value), col(weight).cast("double"))
    return try_divide(F.sum(try_multiply(value, valid_weight)), F.sum(valid_weight))


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group's values differ by more than the relative floating-point tolerance.

    Variance is unreliable here because merging per-partition results introduces rounding error.
    """
    return F.max(value) - F.min(value) > TOLERANCE * F.max(F.abs(value))


def moments(value: ColumnOrName) -> Column:
    """Aggregate the non-null values to a struct of their count, mean and sample variance."""
    variance = var_samp(value) * has_variation(value).cast("int")
    return struct(
        count(value).alias("n"), avg(value).alias("mean"), variance.alias("variance")
    )


def one_sample_t(sample: Column) -> Column:
    """Compute Student's t against a mean of 0 from `moments`, or null if the variance is 0."""
    return try_divide(sample["mean"], sqrt(try_divide(sample["variance"], sample["n"])))


def welch_t(first: Column, second: Column) -> tuple[Column, Column]:
    """Compute Welch's t for `first` minus `second`, and its degrees of freedom, from `moments`.

    Both are null if either sample has fewer than two values or both samples have zero variance.
    """
    first_se_sq, second_se_sq = (
        try_divide(s["variance"], s["n"]) for s in (first, second)
    )
    diff_se_sq = first_se_sq + second_se_sq
    dof_denominator = try_divide(first_se_sq**2, first["n"] - 1) + try_divide(
        second_se_sq**2, second["n"] - 1
    )
    t_value = try_divide(first["mean"] - second["mean"], sqrt(diff_se_sq))
    return t_value, try_divide(diff_se_sq**2, dof_denominator)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute Pearson's r. Unlike `corr`, return null instead of failing on a constant column."""
    r = try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y))
    return when(
        has_variation(x) & has_variation(y),
        when(F.abs(r) > 1 - TOLERANCE, signum(r)).otherwise(r),
    )


def correlation_t(r: Column, n: Column) -> Column:
    """Compute the t statistic for a correlation of `n` pairs, or null for a perfect correlation."""
    return when(n > 2, r * sqrt(try_divide(n - 2, 1 - r * r)))


def upper_tail_p_value(t_value: Column, dof: Column) -> Column:
    """Approximate the one-sided p-value of a t statistic, to within about 0.002 for `dof` >= 5.

    Converts t to a z-score with Wallace's (1959) transformation, then computes the tail probability
    with formula 26.2.17 of Abramowitz and Stegun.
    """
    z = (8 * dof + 1) / (8 * dof + 3) * sqrt(dof * log1p(t_value**2 / dof))
    x = 1 / (1 + _TAIL_SCALE * z)
    polynomial = aggregate(
        lit(_TAIL_COEFFICIENTS[::-1]), lit(0.0), lambda acc, c: (acc + c) * x
    )
    tail_prob = exp(z**2 / -2) / math.sqrt(2 * math.pi) * polynomial
    return when(t_value >= 0, tail_prob).otherwise(1 - tail_prob)
