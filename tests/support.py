"""Helpers for building small inputs and comparing results."""

import csv
import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nightreel import schemas
from nightreel.functions.genres import TMDB_GENRES
from nightreel.queries import duckdb_sql
from nightreel.sources.warehouse import Warehouse

SOURCES = {
    source.name: source
    for source in vars(schemas).values()
    if isinstance(source, schemas.Source)
}

# Make Spark plan a few thousand rows as if they were a table too large to broadcast.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the result's columns and rows match those of the named DuckDB query."""
    with duckdb.connect() as connection:
        for table in SOURCES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        cursor = connection.execute(duckdb_sql.statement(query_name))
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_rows(result_df), cursor.fetchall())


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write an input table as one Parquet file. `line_no` defaults to the 1-based row number."""
    numbered_rows = [
        {schemas.LINE_NO: line_no, **row} for line_no, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            numbered_rows, to_arrow_schema(SOURCES[table_name].schema)
        ),
        path,
    )


def write_inputs(data_dir: Path, parts: int = 1, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are empty, except the genre lookup.

    If `parts` > 1, each table is a directory of that many files, with rows distributed round-robin.
    """
    genres = [
        dict(zip(schemas.GENRE_CODES.schema.names, genre)) for genre in TMDB_GENRES
    ]
    for name in SOURCES:
        input_rows, path = (
            tables.get(name, genres * (name == "genre_codes")),
            data_dir / f"{name}.parquet",
        )
        rows = [
            {schemas.LINE_NO: line_no, **row}
            for line_no, row in enumerate(input_rows, 1)
        ]
        for part in range(parts):
            write_table(
                path / f"{part}.parquet" if parts > 1 else path, name, rows[part::parts]
            )
    return str(data_dir)


def make_film(film_id: int, **fields: object) -> dict:
    """Build a film collection row whose defaults pass every filter; `fields` overrides them."""
    return {
        "id": film_id,
        "title": f"Film {film_id}",
        "release_date": "2001-10-12",
        "vote_count": 50,
        "original_language": "en",
        "genre_ids": "27|53",
        "budget": 500_000,
        "revenue": 1_000_000,
        "status": "Released",
        **fields,
    }


def make_imdb_title(tconst: str, title: str | None, **fields: object) -> dict:
    """Build a raw IMDb title row for a 2001 horror film."""
    return {
        "tconst": tconst,
        "primary_title": title,
        "start_year": "2001",
        "genres": "Horror",
        **fields,
    }


def imdb_rating(tconst: str, title: str | None = None, **fields: object) -> dict:
    """Build a raw IMDb rating row with enough votes for the reception analyses."""
    return {
        "tconst": tconst,
        "title": title,
        "average_rating": "6.5",
        "num_votes": "100",
        **fields,
    }


def make_listing(slug: str | None, title: str | None, **fields: object) -> dict:
    """Build a raw RT listing row for a 2001 horror film with critic and audience scores."""
    return {
        "id": slug,
        "title": title,
        "release_date_theaters": "Oct 12, 2001",
        "genre": "Horror",
        "tomato_meter": "70",
        "audience_score": "60",
        **fields,
    }


def make_review(slug: str | None, review_id: str | None, **fields: object) -> dict:
    """Build a raw review row with a score and the "fresh" review state."""
    return {
        "id": slug,
        "review_id": review_id,
        "creation_date": "2001-10-20",
        "critic_name": "First Critic",
        "is_top_critic": "False",
        "original_score": "4/5",
        "review_state": "fresh",
        **fields,
    }


def page(
    fetch_no: int, sweep: str, results: list[dict], year: int = 2020, total: int = 0
) -> dict:
    """Build a discovery page row. `fetched_at` decreases per fetch and must not affect results."""
    return {
        "fetch_no": fetch_no,
        "sweep": sweep,
        "sweep_year": year if sweep == "year" else None,
        "page_no": 1,
        "fetched_at": datetime(2026, 3, 1) - timedelta(minutes=fetch_no),
        "body": json.dumps({"total_results": total, "results": results}),
    }


def evaluate_column_function(
    spark: SparkSession, function: Callable[[str], Column], texts: Iterable
) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(function("text")).collect()]


def read_csv_export(warehouse: Warehouse, name: str) -> list[dict]:
    """Read a CSV export with `csv.DictReader`. Every part file must have a header."""
    part_files = sorted(Path(warehouse.csv_path(name)).glob("*.csv"))
    assert part_files
    records = []
    for path in part_files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames
            records += reader
    return records


def list_data_files(data_dir: str) -> set[Path]:
    """List Parquet and CSV part files recursively. Each write generates new file names."""
    return set(Path(data_dir).rglob("part-*"))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
