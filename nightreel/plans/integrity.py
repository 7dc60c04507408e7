"""Data quality rules and schema validation for a stored warehouse.

Nulls violate only `Filled`. Rules that compare rows first reduce their column to the violating
values, so a wide table is shuffled only if much of it fails.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json

from nightreel.operators.dedup import distinct_keys
from nightreel.operators.joins import Allowlist, anti_join
from nightreel.schemas import OUTPUT_SCHEMAS

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on one column of an output table. Its `name` is the lowercased class name."""

    output: str
    column: str

    @property
    def name(self) -> str:
        """The rule name used in reports."""
        return type(self).__name__.lower()

    @property
    def reads(self) -> set[tuple[str, str]]:
        """The (output, column) pairs required to evaluate the rule."""
        return {(self.output, self.column)}

    @abstractmethod
    def failing(self, tables: Tables) -> DataFrame:
        """Return the output rows that violate the rule."""


class Unique(Rule):
    """Require the column's non-null values to be unique."""

    def failing(self, tables: Tables) -> DataFrame:
        counts = tables[self.output].groupBy(self.column).count()
        duplicate_keys = distinct_keys(counts.filter("count > 1"), self.column)
        return Allowlist.of(duplicate_keys).keep(tables[self.output])


@dataclass(frozen=True)
class Filled(Rule):
    """Require a non-null value, unless the optional source column `made_from` is also null."""

    made_from: str | None = None

    @property
    def reads(self) -> set[tuple[str, str]]:
        return {*super().reads, (self.output, self.made_from or self.column)}

    def failing(self, tables: Tables) -> DataFrame:
        null_rows = tables[self.output].filter(isnull(self.column))
        return (
            null_rows.filter(isnotnull(self.made_from)) if self.made_from else null_rows
        )


@dataclass(frozen=True)
class Range(Rule):
    """Require the value to be between `low` and `high`, inclusive."""

    low: float
    high: float

    def failing(self, tables: Tables) -> DataFrame:
        return tables[self.output].filter(
            ~col(self.column).between(self.low, self.high)
        )


@dataclass(frozen=True)
class Joinable(Rule):
    """Require referential integrity: the value must exist in a column of another output."""

    partner: str
    partner_column: str

    @property
    def reads(self) -> set[tuple[str, str]]:
        return {*super().reads, (self.partner, self.partner_column)}

    def failing(self, tables: Tables) -> DataFrame:
        foreign_keys = distinct_keys(tables[self.output], self.column)
        referenced_keys = tables[self.partner].select(
            col(self.partner_column).alias(self.column)
        )
        orphaned_keys = anti_join(foreign_keys, referenced_keys, self.column)
        return Allowlist.of(orphaned_keys).keep(tables[self.output])


WAREHOUSE_RULES = (
    Unique("films_clean", "id"),
    Unique("films_combined", "id"),
    Unique("imdb_ratings", "imdb_id"),
    Unique("rt_movies", "rt_id"),
    Unique("rt_reviews", "review_id"),
    Filled("imdb_ratings", "vote_average"),
    Filled("rt_movies", "rt_id"),
    Filled("rt_reviews", "is_top_critic"),
    Filled("rt_reviews", "normalized_score", made_from="original_score"),
    Range("films_clean", "vote_average", 0, 10),
    Range("imdb_ratings", "vote_average", 0, 10),
    Range("rt_movies", "tomatometer", 0, 100),
    Range("rt_movies", "audience_score", 0, 100),
    Range("rt_reviews", "normalized_score", 0, 100),
    Joinable("film_genres", "film_id", "films_clean", "id"),
    Joinable("films_financial", "id", "films_clean", "id"),
    Joinable("rt_reviews", "rt_id", "films_combined", "rt_id"),
)


class SchemaViolation(NamedTuple):
    """An output table or column that does not match the declared schema."""

    output_name: str
    column_name: str | None
    fault: str
    declared_type: str | None = None
    found_type: str | None = None


def find_schema_violations(tables: Tables) -> Iterator[SchemaViolation]:
    """Yield a violation for each missing output, missing column and type mismatch."""
    for output, schema in OUTPUT_SCHEMAS.items():
        if output not in tables:
            yield SchemaViolation(output, None, "missing_output")
            continue
        actual_types = dict(tables[output].dtypes)
        for field in schema:
            declared = field.dataType.simpleString()
            actual = actual_types.get(field.name)
            if actual != declared:
                kind = "wrong_type" if actual else "missing_column"
                yield SchemaViolation(output, field.name, kind, declared, actual)


def failures(rule: Rule, tables: Tables) -> DataFrame:
    """Return the rule's violations, with each full row serialised as JSON in `failing_row`."""
    row_json = to_json(
        struct(*tables[rule.output].columns), {"ignoreNullFields": "false"}
    )
    return rule.failing(tables).select(
        lit(rule.output).alias("output_name"),
        lit(rule.column).alias("column_name"),
        lit(rule.name).alias("rule"),
        row_json.alias("failing_row"),
    )
