"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from nightreel import Study
from nightreel.queries.index import QUERIES
from tests.support import (
    get_executed_plan,
    make_film,
    imdb_rating,
    make_imdb_title,
    write_inputs,
)


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.001")


@pytest.mark.parametrize(
    "table",
    ["films_financial", "discovered_films", "imdb_titles", "rt_movies", "rt_reviews"],
)
def test_standardisation_uses_no_python_udfs(spark, sample, table):
    plan = get_executed_plan(getattr(Study(spark, sample), table))
    assert not re.search("EvalPython|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("roi_by_budget_tier", "overview"),
        ("co_genre_share", "budget"),
        ("film_review_scorecard", "review_text"),
        ("approx_critic_reach", "original_score"),
    ],
)
def test_unused_columns_are_pruned(spark, sample, name, unneeded):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(QUERIES[name](spark, sample))
    )
    assert scans
    assert not any(unneeded in columns for columns in scans)


@pytest.mark.parametrize("table", ["discovered_films", "film_details"])
def test_json_body_is_parsed_once(spark, sample, table):
    assert (
        get_executed_plan(getattr(Study(spark, sample), table)).count("from_json(") == 1
    )


def test_combined_view_distributes_skewed_title_across_partitions(spark, tmp_path):
    same_title_ids = range(8000)
    input_dir = write_inputs(
        tmp_path,
        tmdb_films=[
            make_film(-1),
            *(make_film(film_id, title="Dracula") for film_id in same_title_ids),
        ],
        imdb_title_basics=[
            make_imdb_title(f"tt{film_id}", "Dracula") for film_id in same_title_ids
        ],
        imdb_title_ratings=[
            imdb_rating(f"tt{film_id}", num_votes=str(film_id))
            for film_id in same_title_ids
        ],
    )
    view_df = QUERIES["films_combined_view"](spark, input_dir)
    partition_stats_df = view_df.groupBy(spark_partition_id()).agg(
        count("*"), expr("sum(id * imdb_vote_count)")
    )
    _, row_counts, checksums = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(filter(None, checksums))) == (
        8000**2 + 1,
        sum(same_title_ids) ** 2,
    )
    assert len(row_counts) > 10 and max(row_counts) < sum(row_counts) / 5
