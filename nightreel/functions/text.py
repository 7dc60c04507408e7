"""Text standardisation: whitespace, null tokens, delimited lists and title join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    split,
    transform,
    trim,
    when,
)

ColumnOrName = Column | str

# Every character with Unicode's White_Space property, and the same set as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Sentinel strings that represent null in each catalogue, matched against the entire value.
TMDB_NULL_TOKENS = ("",)
RT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
IMDB_NULL_TOKENS = (*RT_NULL_TOKENS, r"\N")


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Remove the characters from both ends. Plain `trim` would leave tabs and no-break spaces."""
    return btrim(text, lit(characters))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches the regex, ignoring surrounding whitespace."""
    return rlike(text, lit(rf"\A{SPACE}*+(?:{pattern}){SPACE}*+\z"))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def pipe_list(text: ColumnOrName) -> Column:
    """Split a pipe-delimited list into trimmed, non-empty entries. Null yields an empty array."""
    entries = split(coalesce(text, lit("")), r"\|")
    return array_remove(transform(entries, lambda entry: strip(entry)), "")


def flag(text: ColumnOrName) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean. Return null for anything else."""
    return when(matches(text, "(?i)false"), False).when(matches(text, "(?i)true"), True)


def title_key(title: ColumnOrName) -> Column:
    """Build a join key that ignores case, punctuation and a leading article.

    `The Thing!` becomes `thing`. Words retain only ASCII letters, digits and hyphens, so a null
    title or one in a non-Latin script yields an empty key.
    """
    cleaned = regexp_replace(lower(title), rf"[^a-z0-9\-{SPACE}]+", "")
    return coalesce(
        regexp_replace(normalise_whitespace(cleaned), "^(?:the|a) ", ""), lit("")
    )


def slug_key(slug: ColumnOrName) -> Column:
    """Convert a slug to a join key (`night_shift-2` to `night shift 2`). Null becomes empty."""
    spaced = replace(replace(slug, lit("-"), lit(" ")), lit("_"), lit(" "))
    return coalesce(strip(spaced), lit(""))


def sorted_words(text: ColumnOrName) -> Column:
    """Sort the words by code point so that comparisons ignore word order."""
    return array_join(sort_array(array_remove(split(text, f"{SPACE}+"), "")), " ")


def words(text: ColumnOrName) -> Column:
    """Lowercase the full text and split on non-letters. The first and last tokens may be empty."""
    return split(lower(coalesce(text, lit(""))), r"\P{L}+")
