"""Release and review date parsing. Each format is validated by regex before Spark parses it."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    rlike,
    substring,
    try_to_date,
    when,
    year,
)

from nightreel.functions.text import ColumnOrName, matches, strip

UNKNOWN_YEAR = 0

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP = _ISO_DATE + "(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"

# Non-ISO date formats used in the scraped data.
SOURCE_FORMATS = ("MMM d, yyyy", "MMMM d, yyyy", "M/d/yyyy")

# Less common formats in the scraped data, which a study can opt in to.
FALLBACK_FORMATS = (
    "d/M/yyyy",
    "yyyy/M/d",
    "d MMMM yyyy",
    "d MMM yyyy",
    "MMMM yyyy",
    "MMM yyyy",
    "yyyy",
)

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "yyyy": _YEAR,
}


def iso_day(text: ColumnOrName) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if it is malformed or invalid."""
    is_iso_format = rlike(text, lit(rf"\A{_ISO_DATE}\z"))
    return when(is_iso_format, try_to_date(text))


def source_timestamp(text: ColumnOrName, further_formats: Sequence[str] = ()) -> Column:
    """Parse a scraped date as `timestamp_ntz`, returning null if no format yields a valid date.

    Any `further_formats`, such as `d/M/yyyy`, are tried in order after the default formats. A
    missing day or month defaults to 1. Case and surrounding whitespace are ignored.
    """
    trimmed = strip(text)
    parsed_dates = [
        when(
            matches(text, _format_to_regex(date_format)),
            try_to_date(trimmed, date_format),
        )
        for date_format in (*SOURCE_FORMATS, *further_formats)
    ]
    iso_timestamp = when(
        matches(text, _ISO_TIMESTAMP), trimmed.try_cast("timestamp_ntz")
    )
    return coalesce(iso_timestamp, coalesce(*parsed_dates).cast("timestamp_ntz"))


def year_or_unknown(date_col: ColumnOrName) -> Column:
    """Return the year of a date or timestamp, or `UNKNOWN_YEAR` if it is null."""
    return coalesce(year(date_col), lit(UNKNOWN_YEAR))


def decade_label(release_date: ColumnOrName) -> Column:
    """Return the decade (`1990s` for `1999-07-14`). Uses a substring, so year-only values work."""
    return concat(substring(release_date, 1, 3), lit("0s"))


def _format_to_regex(date_format: str) -> str:
    def field_to_regex(field: re.Match) -> str:
        if field[0] not in _FIELD_PATTERNS:
            raise ValueError(
                f"date format {date_format!r} may use only {', '.join(_FIELD_PATTERNS)}"
            )
        return _FIELD_PATTERNS[field[0]]

    return re.sub(r"([A-Za-z])\1*", field_to_regex, re.escape(date_format))
