"""Tests for the integrity check against a deliberately corrupted warehouse."""

import json

from nightreel.jobs import refresh
from nightreel.queries.audits import warehouse_integrity_check
from nightreel.schemas import OUTPUT_SCHEMAS
from nightreel.sources.warehouse import Warehouse
from tests.support import read_csv_export, collect_rows


def test_every_refresh_output_has_declared_schema():
    assert sorted(OUTPUT_SCHEMAS) == sorted(refresh.OUTPUTS)


def test_reports_violations_without_blocking_other_rules(spark, warehouse):
    def make_df(table_name, *rows):
        return spark.createDataFrame(list(rows), OUTPUT_SCHEMAS[table_name])

    votes = [(1, 10.0), (1, 10.5), (2, None), (None, -1.0), (None, 0.0)]
    films = (
        {"id": film_id, "vote_average": vote_average} for film_id, vote_average in votes
    )
    warehouse.save("films_clean", make_df("films_clean", *films))
    warehouse.save(
        "film_genres",
        make_df("film_genres", *({"film_id": n} for n in (1, 3, 3, None))),
    )
    movies_df = make_df("rt_movies", {"rt_id": None}).drop("tomatometer")
    warehouse.save(
        "rt_movies", movies_df.withColumn("audience_score", movies_df["title"])
    )
    Warehouse(spark, warehouse.root).save("integrity_failures", spark.range(3))

    counts_by_rule = {
        row[:3]: row[3:]
        for row in collect_rows(warehouse_integrity_check(spark, warehouse.root))
    }
    assert len(counts_by_rule) == 17 and counts_by_rule[
        "rt_movies", "tomatometer", "range"
    ] == (1, None)
    assert {
        rule: counts for rule, counts in counts_by_rule.items() if counts[1] is not None
    } == {
        ("films_clean", "id", "unique"): (5, 2),
        ("films_clean", "vote_average", "range"): (5, 2),
        ("film_genres", "film_id", "joinable"): (4, 2),
        ("rt_movies", "rt_id", "unique"): (1, 0),
        ("rt_movies", "rt_id", "filled"): (1, 1),
    }
    failures = warehouse.table("integrity_failures").collect()
    out_of_range_rows = [
        json.loads(row.failing_row) for row in failures if row.rule == "range"
    ]
    assert (
        len(failures),
        sorted(row["vote_average"] for row in out_of_range_rows),
    ) == (7, [-1.0, 10.5])

    schema_errors = [
        tuple(row.values()) for row in read_csv_export(warehouse, "integrity_faults")
    ]
    assert sorted(error for error in schema_errors if error[2] != "missing_output") == [
        ("rt_movies", "audience_score", "wrong_type", "double", "string"),
        ("rt_movies", "tomatometer", "missing_column", "double", ""),
    ]
    assert len(schema_errors) == 2 + 11 and warehouse.table("films_clean").count() == 5


def test_empty_warehouse_reports_null_counts_for_every_rule(spark, warehouse):
    results = collect_rows(warehouse_integrity_check(spark, warehouse.root))
    assert [row[3:] for row in results] == [(None, None)] * 17
