"""Genre list parsing for pipe-delimited TMDB codes and comma-delimited IMDb and RT labels."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    split,
    transform,
    try_element_at,
)

from nightreel.functions.literals import typed_literal
from nightreel.functions.text import SPACE, ColumnOrName, strip
from nightreel.rules import DEFAULT_RULES, Rules

MAX_GENRES = 200


class Genre(NamedTuple):
    """A TMDB genre and its corresponding IMDb and RT label, if any."""

    code: str
    name: str
    label: str | None


# Default TMDB film genres, used when the input has no genre list.
TMDB_GENRES = (
    Genre("12", "Adventure", "Adventure"),
    Genre("14", "Fantasy", "Fantasy"),
    Genre("16", "Animation", "Animation"),
    Genre("18", "Drama", "Drama"),
    Genre("27", "Horror", "Horror"),
    Genre("28", "Action", "Action"),
    Genre("35", "Comedy", "Comedy"),
    Genre("36", "History", "History"),
    Genre("37", "Western", "Western"),
    Genre("53", "Thriller", "Thriller"),
    Genre("80", "Crime", "Crime"),
    Genre("99", "Documentary", "Documentary"),
    Genre("878", "Science Fiction", "Sci-Fi"),
    Genre("9648", "Mystery", "Mystery"),
    Genre("10402", "Music", "Music"),
    Genre("10749", "Romance", "Romance"),
    Genre("10751", "Family", "Family"),
    Genre("10752", "War", "War"),
    Genre("10770", "TV Movie", None),
)


def split_labels(labels: ColumnOrName) -> Column:
    """Split a comma-delimited list into trimmed, unquoted, lowercase labels."""
    entries = split(lower(coalesce(labels, lit(""))), ",")
    return transform(entries, lambda entry: strip(strip(entry), '"'))


def serialised_genres(genres: ColumnOrName) -> Column:
    """Serialise a genre array as `[{'id': 27, 'name': 'Horror'}, ...]` for the clean tables."""

    def format_genre(genre: Column) -> Column:
        code = genre["id"].cast("string")
        return concat(
            lit("{'id': "), code, lit(", 'name': '"), genre["name"], lit("'}")
        )

    return concat(lit("["), array_join(transform(genres, format_genre), ", "), lit("]"))


def join_genre_codes(codes: Column) -> Column:
    """Join an array of genre codes into the film collection's format, such as `27|53`."""
    return array_join(codes.cast("array<string>"), "|")


@dataclass(frozen=True)
class GenreBook:
    """A genre lookup embedded in the query plan as literals to avoid a join or shuffle."""

    genres: Sequence[Genre] = TMDB_GENRES
    rules: Rules = DEFAULT_RULES

    @classmethod
    def from_table(
        cls, genre_codes: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> "GenreBook":
        """Load the genre lookup from a table of at most `MAX_GENRES` rows."""
        rows = genre_codes.select("genre_code", "genre_name", "source_label").take(
            MAX_GENRES + 1
        )
        if len(rows) > MAX_GENRES:
            raise ValueError(f"the genre list has more than {MAX_GENRES} rows")
        return cls(tuple(sorted(Genre(*row) for row in rows)), rules)

    @property
    def target(self) -> Genre:
        """The genre under study."""
        for genre in self.genres:
            if genre.code == self.rules.target_genre:
                return genre
        raise ValueError(f"the genre list has no code {self.rules.target_genre}")

    @property
    def tags(self) -> list[Genre]:
        """The genres included in analyses."""
        return [
            genre for genre in self.genres if genre.code != self.rules.excluded_genre
        ]

    @property
    def co_genres(self) -> list[Genre]:
        """The included genres other than the target genre."""
        return [genre for genre in self.tags if genre.code != self.rules.target_genre]

    def lists_target(self, labels: ColumnOrName) -> Column:
        """Check whether an IMDb or RT list contains the target genre. Never returns null.

        This is consistent with `from_labels`, but much cheaper on the many non-matching rows.
        """
        if self.target.label is None:
            return lit(False)
        label = self.target.label.lower()
        lowercased = lower(labels)
        pattern = rf'(?:\A|,){SPACE}*+"*+{re.escape(label)}"*+{SPACE}*+(?:,|\z)'
        return coalesce(
            lowercased.contains(label) & lowercased.rlike(pattern), lit(False)
        )

    def from_labels(self, labels: ColumnOrName) -> Column:
        """Map known IMDb or RT labels to `(id, name)` structs, preserving duplicates."""
        by_label = {
            genre.label.lower(): _genre_to_dict(genre)
            for genre in self.genres
            if genre.label
        }
        lookup = typed_literal(by_label, "map<string,struct<id:int,name:string>>")
        mapped = transform(
            split_labels(labels), lambda token: try_element_at(lookup, token)
        )
        return array_compact(mapped)

    def from_codes(self, codes: ColumnOrName) -> Column:
        """Map TMDB codes of included genres to `(id, name)` structs, preserving duplicates."""
        by_code = {genre.code: _genre_to_dict(genre) for genre in self.tags}
        return _lookup_codes(
            codes, typed_literal(by_code, "map<string,struct<id:int,name:string>>")
        )

    def names(self, codes: ColumnOrName, *, with_target: bool = True) -> Column:
        """Map TMDB codes of included genres to their names, preserving duplicates."""
        by_code = {
            genre.code: genre.name
            for genre in (self.tags if with_target else self.co_genres)
        }
        return _lookup_codes(codes, typed_literal(by_code, "map<string,string>"))


def _genre_to_dict(genre: Genre) -> dict:
    return {"id": int(genre.code), "name": genre.name}


def _lookup_codes(codes: ColumnOrName, lookup: Column) -> Column:
    tokens = split(coalesce(codes, lit("")), r"\|")
    return array_compact(
        transform(tokens, lambda code: try_element_at(lookup, strip(code)))
    )
