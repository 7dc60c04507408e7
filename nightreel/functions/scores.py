"""Parsing for critic scores given as letter grades, fractions or plain numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    contains,
    isnotnull,
    lit,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

from nightreel.functions.literals import typed_literal
from nightreel.functions.numbers import NUMBER, digits_as_number
from nightreel.functions.text import SPACE, ColumnOrName, matches, strip

# Letter grades mapped to the 0 to 100 scale.
GRADE_POINTS = {
    "A+": 100,
    "A": 95,
    "A-": 92,
    "B+": 88,
    "B": 85,
    "B-": 82,
    "C+": 78,
    "C": 75,
    "C-": 72,
    "D+": 68,
    "D": 65,
    "D-": 62,
    "F": 30,
}


def score_form(score: ColumnOrName) -> Column:
    """Classify the score's format as `grade`, `fraction` or `plain`."""
    return (
        when(contains(score, lit("/")), "fraction")
        .when(isnotnull(_parse_grade(score)), "grade")
        .when(isnotnull(score), "plain")
    )


def normalized_score(score: ColumnOrName) -> Column:
    """Convert the score to a nominal 0 to 100 scale, returning null if it cannot be parsed.

    Fractions are not clamped (`6/5` is 120) and plain numbers are not rescaled (`7.5` stays 7.5).
    """
    numeric_score = digits_as_number(score)
    return when(contains(score, lit("/")), _parse_fraction(score)).otherwise(
        coalesce(_parse_grade(score), when(numeric_score <= 100, numeric_score))
    )


def _parse_grade(score: ColumnOrName) -> Column:
    return try_element_at(
        typed_literal(GRADE_POINTS, "map<string,double>"), strip(score)
    )


def _parse_fraction(score: ColumnOrName) -> Column:
    numerator, denominator = (
        strip(substring_index(score, "/", side)).try_cast("double") for side in (1, -1)
    )
    # Cast to decimal to remove floating-point error, so that ties correctly round half to even.
    percentage = try_divide(numerator * 100, denominator).try_cast("decimal(38, 9)")
    is_fraction = matches(score, f"{NUMBER}{SPACE}*+/{SPACE}*+{NUMBER}")
    return when(is_fraction, bround(percentage, 1).cast("double"))
