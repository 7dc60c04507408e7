"""Load the DuckDB statements that the tests compare the queries with.

A file may start with lines like `-- uses: a, b`, which name other files to put before it as common
table expressions. `$name` stands for one of the constants below.
"""

from pathlib import Path
from string import Template

from nightreel.schemas import FILM, TEXT

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PREFIX = "-- uses:"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_CONSTANTS = {
    "space": _WHITESPACE_PATTERN,
    "padding": f"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$",
    "number": rf"^{_WHITESPACE_PATTERN}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WHITESPACE_PATTERN}*$",
    "null_tokens": (
        "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',"
        " '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
    ),
    "date_formats": (
        "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S',"
        " '%b %d, %Y', '%B %d, %Y', '%m/%d/%Y']"
    ),
    "roi_measures": (
        "count(*) AS films, avg(roi) AS avg_roi, count(*) FILTER (roi <= 10000) AS adjusted_films,"
        " avg(roi) FILTER (roi <= 10000) AS adjusted_avg_roi"
    ),
    "score_measures": (
        "count(*) AS films, avg(tomatometer) AS avg_tomatometer,"
        " avg(audience_score) AS avg_audience, avg(critic_audience_delta) AS avg_delta"
    ),
    "blank_text_as_null": ", ".join(
        f"nullif({field.name}, '') AS {field.name}"
        for field in FILM
        if field.dataType == TEXT
    ),
    "scored_title_pairs": Template(
        _SQL_FILES["scored_title_pairs"].read_text("utf-8")
    ).substitute(space=_WHITESPACE_PATTERN),
}


def has_statement(name: str) -> bool:
    """Whether SQL can state the query's result. It cannot for estimates and trained models."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """One self-contained statement over views that are named like the input tables."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        if part in parts:
            return
        text = _SQL_FILES[part].read_text(encoding="utf-8")
        while text.startswith(_USES_PREFIX):
            header, text = text.split("\n", 1)
            for used in header.removeprefix(_USES_PREFIX).split(","):
                add(used.strip())
        parts[part] = Template(text).safe_substitute(_CONSTANTS)

    add(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
