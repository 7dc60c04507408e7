"""Test the generic operators against Python references and on skewed data."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr

from nightreel.operators import ranking
from nightreel.operators.components import connected_components
from nightreel.operators.conform import (
    MissingColumnsError,
    conform_to_schema,
    replace_null_tokens,
    require_columns,
    union_all,
)
from nightreel.operators.dedup import first_per_key
from nightreel.operators.joins import Allowlist, skew_join, semi_join, anti_join
from nightreel.schemas import BIGINT, DOUBLE, TEXT, record
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    count_shuffled_rows,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_conform_adds_reorders_drops_and_casts_columns(spark):
    df = spark.sql(
        "VALUES (' 7 ', 'x', 'extra'), ('', NULL, 'extra') AS t(n, name, other)"
    )
    conformed_df = conform_to_schema(df, record(name=TEXT, n=BIGINT, absent=DOUBLE))
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("n", "bigint"),
        ("absent", "double"),
    ]
    assert collect_rows(conformed_df) == [("x", 7, None), (None, None, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_fails_on_malformed_number(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="malformed number in column n: 7.5"):
        conform_to_schema(spark.sql("SELECT '7.5' AS n"), record(n=BIGINT)).collect()


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="films lacks required columns: a, b"):
        require_columns(spark.range(1), ["b", "id", "a"], "films")


def test_replace_null_tokens_requires_exact_match(spark):
    df = spark.createDataFrame(
        [(r"\N", 1), ("it's", 2), (r"\N ", 3), ("N", 4)], ["text", "n"]
    )
    assert collect_rows(replace_null_tokens(df, [r"\N", "it's"])) == [
        (None, 1),
        (None, 2),
        (r"\N ", 3),
        ("N", 4),
    ]


def test_union_matches_columns_by_name(spark):
    queries = ["SELECT 1 AS a, 2 AS b", "SELECT 3 AS b, 4 AS a", "SELECT 5 AS c"]
    union_df = union_all([spark.sql(query) for query in queries])
    assert collect_rows(union_df) == [(1, 2, None), (4, 3, None), (None, None, 5)]


def test_first_per_key_treats_null_keys_as_equal(spark):
    df = spark.sql("VALUES (NULL, 2), (NULL, 1), ('a', 4), ('a', 3) AS t(key, line)")
    assert_same_rows(
        collect_rows(first_per_key(df, ["key"], ["line"])), [(None, 1), ("a", 3)]
    )


def test_first_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]


def test_semi_and_anti_joins_ignore_duplicates_and_never_match_null_keys(spark):
    left_df = spark.sql("VALUES (1, 'a'), (2, 'b'), (3, NULL) AS t(n, key)")
    right_df = spark.sql("VALUES ('a'), ('a'), (NULL) AS t(key)")
    assert collect_rows(semi_join(left_df, right_df, "key")) == [(1, "a")]
    assert_same_rows(
        collect_rows(anti_join(left_df, right_df, "key")), [(2, "b"), (3, None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_unlike_plain_join(skewed, configure, how):
    configure(LARGE_TABLE_CONFIG)
    facts_df = skewed.withColumn("payload", expr("md5(string(id))"))
    counts_df = skewed.where("key < 20000").groupBy("key").count()
    plain_join_df = facts_df.join(counts_df, "key", how)
    skew_join_df = skew_join(facts_df, counts_df, ["key"], how)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert sorted(collect_rows(skew_join_df)) == sorted(collect_rows(plain_join_df))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1000, False)])
def test_allowlist_is_broadcast_only_within_size_limit(
    spark, configure, limit, is_broadcast
):
    configure(LARGE_TABLE_CONFIG)
    df = spark.range(300).selectExpr("string(id % 150) AS key")
    filtered_df = Allowlist.of(
        spark.range(100).selectExpr("string(id) AS key"), limit
    ).keep(df)
    assert (
        "BroadcastHashJoin" in get_executed_plan(filtered_df),
        filtered_df.count(),
    ) == (is_broadcast, 200)


def test_large_allowlist_shuffles_few_unmatched_rows(spark, configure):
    configure(LARGE_TABLE_CONFIG)
    allowlist = Allowlist.of(
        spark.range(1000).selectExpr("string(id) AS key"), broadcast_bytes=0
    )
    df = spark.range(100_000).selectExpr("string(id div 2) AS key")
    for filtered_df, expected_count in (allowlist.keep(df), 2000), (
        allowlist.drop(df),
        98_000,
    ):
        assert filtered_df.count() == expected_count
        assert 3000 <= count_shuffled_rows(filtered_df) < 4500


@pytest.mark.parametrize("filter_bytes", [0, 128, 1 << 20])
def test_bloom_filter_size_does_not_affect_join_results(spark, filter_bytes):
    keys_df = spark.range(-600, 600, 3).selectExpr("nullif(id, 0) AS key")
    df = spark.range(-900, 900).selectExpr(
        "int(nullif(id % 800, 1)) AS key", "id AS payload"
    )
    broadcast_allowlist = Allowlist.of(keys_df)
    shuffle_allowlist = Allowlist.of(keys_df, 0, filter_bytes)
    assert (shuffle_allowlist.bloom is not None) == (filter_bytes > 0)
    for how in "left_semi", "left_anti", "left":
        assert_same_rows(
            collect_rows(shuffle_allowlist.join(df, how)),
            collect_rows(broadcast_allowlist.join(df, how)),
        )


def test_with_row_number_preserves_global_order_with_hot_key(skewed, configure):
    configure(NO_COALESCE_CONFIG)
    expected = sorted(collect_rows(skewed), key=lambda row: (-row[1], row[0]))
    actual = sorted(collect_rows(ranking.with_row_number(skewed, [desc("key"), "id"])))
    assert actual == [(row_number, *row) for row_number, row in enumerate(expected, 1)]


def test_percentiles_and_ranks_are_exact(spark, configure):
    configure(NO_COALESCE_CONFIG)
    rng = random.Random(1)
    rows = [
        ("big", float(rng.choice([5, rng.randrange(-50, 300)]))) for _ in range(2000)
    ]
    pdf = pd.DataFrame(
        [*rows, ("one", 7.0), ("two", 1.0), ("two", 2.0)], columns=["g", "v"]
    )
    df = spark.createDataFrame(pdf)

    quantiles = {"least": 0.0, "tenth": 0.1, "median": 0.5, "high": 0.937, "most": 1.0}
    positions_df = ranking.compute_value_positions(df, ["g"], "v")
    assert_same_rows(
        collect_rows(
            positions_df.groupBy("g").agg(*ranking.exact_percentiles("v", quantiles))
        ),
        [
            (group, *np.quantile(values, list(quantiles.values())).tolist())
            for group, values in pdf.groupby("g")["v"]
        ],
    )
    expected_ranks = pdf.assign(rank=pdf.groupby("g")["v"].rank()).drop_duplicates()
    assert_same_rows(
        collect_rows(ranking.compute_mean_ranks(df, ["g"], "v")),
        expected_ranks.values.tolist(),
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-5, -5)], ["a", "b"]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    expected = [[-2, -1], list(range(301)), list(range(1000, 1400))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
