"""Return on investment (ROI), budget tiers and aggregates shared by all finance tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, try_divide, when

from nightreel.rules import DEFAULT_RULES, Rules


def roi(budget: Column, revenue: Column) -> Column:
    """Return profit as a percentage of budget, rounded to two decimals, or null if budget is 0."""
    profit = revenue.cast("double") - budget
    return F.round(try_divide(profit * 100, budget), 2)


def budget_tier(budget: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the name of the lowest tier whose upper bound exceeds the budget."""
    tier_cases = [
        when(budget < upper_bound, name) for name, upper_bound in rules.budget_tiers
    ]
    return coalesce(*tier_cases, when(isnotnull(budget), rules.top_tier))


def exclude_outliers(measure: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Null out the measure for high-ROI outliers so that aggregates skip them."""
    return when(col("roi") <= rules.unicorn_roi, col(measure))


def roi_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return film count and mean ROI aggregates, with and without high-ROI outliers."""
    adjusted_roi = exclude_outliers("roi", rules)
    return [
        count("*").alias("films"),
        avg("roi").alias("avg_roi"),
        count(adjusted_roi).alias("adjusted_films"),
        avg(adjusted_roi).alias("adjusted_avg_roi"),
    ]
