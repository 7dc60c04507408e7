"""Tests that only changed partitions are rewritten and that bucketed tables avoid a shuffle."""

import csv
import re
import shutil
from pathlib import Path

from nightreel.operators.joins import Allowlist
from nightreel.sources.layouts import TARGET_PARTITION_BYTES, Layout
from nightreel.sources.warehouse import Warehouse
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    collect_rows,
)


def test_warehouse_keeps_initial_layout(spark, warehouse):
    warehouse.lay_out(Layout.for_size(3 * TARGET_PARTITION_BYTES))
    warehouse.lay_out(Layout(9))
    warehouse.save("films_raw", spark.range(100))
    assert len(list_data_files(warehouse.path("films_raw"))) == 4


def test_replace_rewrites_only_affected_partitions_including_emptied_ones(
    spark, warehouse
):
    def make_films_df(*rows):
        return spark.createDataFrame(rows, "id long, release_year int, title string")

    warehouse.lay_out(Layout(2))
    old_rows = (1, 1990, "a"), (2, 1991, "b"), (3, 1991, "c"), (4, 0, "d")
    warehouse.save("films_combined", make_films_df(*old_rows))
    files_before = list_data_files(warehouse.root)

    new_rows = (2, 1991, "B"), (5, 2020, "e")
    affected_df = make_films_df(*new_rows, old_rows[3])
    warehouse.replace(
        "films_combined",
        Allowlist.of(affected_df.select("id")),
        make_films_df(*new_rows),
        affected_df,
    )
    reloaded_df = Warehouse(spark, warehouse.root).table("films_combined")
    assert_same_rows(collect_rows(reloaded_df), [old_rows[0], old_rows[2], *new_rows])
    assert {
        file.parent.name for file in files_before & list_data_files(warehouse.root)
    } == {"part=1990"}

    files_before = list_data_files(warehouse.root)
    warehouse.replace(
        "films_combined",
        Allowlist.of(make_films_df().select("id")),
        make_films_df(),
        make_films_df(),
    )
    assert list_data_files(warehouse.root) == files_before


def test_append_to_unpartitioned_view_preserves_existing_rows(spark, warehouse):
    films_df = spark.range(4).selectExpr("id", "1999 AS release_year")
    films_df.limit(2).write.parquet(warehouse.path("films_combined"))
    warehouse.append_new("films_combined", films_df, "id")
    assert_same_rows(
        collect_rows(warehouse.table("films_combined")), collect_rows(films_df)
    )


def test_sharded_report_and_csv_export_stay_in_sync(spark, warehouse):
    def make_titles_df(*range_args, note):
        return spark.range(*range_args).selectExpr(
            "concat('tt', id) AS imdb_id", f"'{note}' AS note"
        )

    warehouse.lay_out(Layout(8))
    warehouse.report("imdb_rejects", make_titles_df(0, note="none"))
    assert Warehouse(spark, warehouse.root).table("imdb_rejects").columns == [
        "imdb_id",
        "note",
    ]
    warehouse.report("imdb_rejects", make_titles_df(200, note="old"))
    files_before = list_data_files(warehouse.root)

    changed_df = make_titles_df(1, note="new")
    warehouse.replace(
        "imdb_rejects", Allowlist.of(changed_df.select("imdb_id")), changed_df
    )
    expected = collect_rows(changed_df.union(make_titles_df(1, 200, note="old")))
    assert_same_rows(collect_rows(warehouse.table("imdb_rejects")), expected)
    exports = (
        file.read_text().splitlines() for file in list_data_files(warehouse.path("csv"))
    )
    assert_same_rows(
        [tuple(row) for lines in exports for row in csv.reader(lines[1:])], expected
    )
    assert (len(files_before), len(files_before - list_data_files(warehouse.root))) == (
        16,
        2,
    )


def test_large_append_does_not_shuffle_stored_table(spark, configure, warehouse):
    configure(LARGE_TABLE_CONFIG)
    warehouse.lay_out(Layout(5))
    warehouse.save("films_raw", spark.range(3000))
    warehouse.append_new("films_raw", spark.range(2000, 4000), "id")
    for table in spark.catalog.listTables(pattern="nightreel_*"):
        spark.sql(f"DROP TABLE {table.name}")

    new_df = Warehouse(spark, warehouse.root).unseen(
        "films_raw", spark.range(1000, 6000), "id"
    )
    plan_lines = get_executed_plan(new_df).splitlines()
    (scan_index,) = (
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    )
    assert "Bucketed: true" in plan_lines[scan_index]
    min_indent = len(plan_lines[scan_index])
    for line in reversed(plan_lines[: scan_index + 1]):
        if (indent := re.search(r"[*\w=]", line).start()) < min_indent:
            min_indent = indent
            assert "Exchange" not in line
    assert sorted(collect_rows(new_df)) == [(film_id,) for film_id in range(4000, 6000)]


def test_bucketed_append_ignores_files_staged_by_killed_job(spark, warehouse):
    warehouse.lay_out(Layout(2))
    warehouse.save("films_raw", spark.range(50))
    warehouse.save("films_raw", spark.range(10))
    data_file = min(list_data_files(warehouse.root))
    staging_dir = Path(
        warehouse.path("films_raw", "_temporary/0/task_202601010000_0001_m_000001")
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(data_file, staging_dir / f"staged-{data_file.name}")
    warehouse.append("films_raw", spark.range(10, 12))
    assert warehouse.table("films_raw").count() == 12
