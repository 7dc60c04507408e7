"""Test delimited file readers, CSV round trips, keyed tables and the shared scratch directory."""

import csv
import gzip
import io
import itertools
import json
import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightreel import schemas
from nightreel.concurrency import run_concurrently
from nightreel.operators.conform import MissingColumnsError
from nightreel.operators.joins import Allowlist
from nightreel.plans import rt
from nightreel.sources import workspace
from nightreel.sources.inputs import InputCatalog
from nightreel.sources.keyed_table import KeyedTable
from nightreel.sources.landed import UnpackedFiles
from nightreel.sources.split_records import OverlongRecordError, read_numbered_records
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    collect_rows,
)

LISTING_HEADER = "id,title,releaseDateTheaters,genre"


def read_csv_rows(export_dir: str) -> list[list[str]]:
    """Read all exported rows, including headers, with Python's csv module."""
    rows = []
    for part_path in sorted(Path(export_dir).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as file:
            rows += csv.reader(file)
    return rows


def test_export_preserves_special_characters(spark, warehouse):
    rng = random.Random(3)
    special_tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        "\x85",
        "\0",
        "NA",
    ]
    texts = [
        "".join(rng.choices(special_tokens, k=rng.randint(1, 5))) for _ in range(5000)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["first", "n", "last"])
    ).coalesce(1)

    assert_same_rows(collect_rows(warehouse.export("texts", df)), rows)
    header, *records = read_csv_rows(warehouse.csv_path("texts"))
    assert header == ["first", "n", "last"]
    assert records == [[first, str(index), last] for first, index, last in rows]


def test_empty_export_overwrites_previous_export_and_writes_header(spark, warehouse):
    warehouse.export("numbers", spark.range(50))
    assert (
        collect_rows(warehouse.export("numbers", spark.range(50).where("id < 0"))) == []
    )
    assert read_csv_rows(warehouse.csv_path("numbers")) == [["id"]]


def test_reads_directory_with_mixed_delimiters_encodings_and_column_orders(
    spark, tmp_path
):
    table_dir = tmp_path / "imdb_title_basics.csv"
    table_dir.mkdir()
    header = "tconst,primaryTitle,startYear,genres"
    (table_dir / "a b.csv").write_bytes(
        f'{header}\r\ntt1,"Café\r\n""2""",2001,"A,B"\r\n\r\n'.encode()
    )
    (table_dir / "b.csv").write_bytes(
        f"{header}\ntt2,Café,2002,C\n".encode() + b"tt3,\xe9,2003\n"
    )
    (table_dir / "c.tsv.gz").write_bytes(
        gzip.compress(
            b'genres\tx\tstartYear\tprimaryTitle\ttconst\n\\N\t0\t2004\t 5" a,b\ttt4\n'
        )
    )
    (table_dir / "d.csv").write_bytes(
        f"{header}\ntt5,Marked,2005,D\n".encode("utf-8-sig")
    )
    (table_dir / "empty.csv").write_bytes(b"")

    df = InputCatalog(spark, str(tmp_path)).table(schemas.IMDB_TITLE_BASICS)
    assert_same_rows(
        collect_rows(
            df.select(
                "tconst", "primary_title", "start_year", "genres", "runtime_minutes"
            )
        ),
        [
            ("tt1", 'Café\r\n"2"', "2001", "A,B", None),
            ("tt2", "CafÃ©", "2002", "C", None),
            ("tt3", "é", "2003", None, None),
            ("tt4", ' 5" a,b', "2004", r"\N", None),
            ("tt5", "Marked", "2005", "D", None),
        ],
    )


def test_large_file_is_split_and_numbered_in_file_order(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    table_dir = tmp_path / "rt_movie_listings.csv"
    table_dir.mkdir()
    for file_name, movie_ids in (("1.csv", range(1, 51)), ("2.csv", range(51, 2001))):
        lines = [
            LISTING_HEADER,
            *(f'{movie_id},"A, B",2001-01-01,Horror' for movie_id in movie_ids),
        ]
        (table_dir / file_name).write_text("\n".join(lines))

    df = InputCatalog(spark, str(tmp_path)).table(schemas.RT_MOVIE_LISTINGS)
    assert df.rdd.getNumPartitions() > 2
    assert sorted(collect_rows(df.select("line_no", "id"))) == [
        (n, str(n)) for n in range(1, 2001)
    ]


@pytest.mark.parametrize(
    ("encoding", "line_end", "stray_quotes"),
    [("utf-8", "\r\n", 0), ("latin-1", "\n", 0), ("utf-8", "\n", 2)],
)
def test_reads_multiline_records_across_split_boundaries(
    spark, configure, tmp_path, encoding, line_end, stray_quotes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(7)
    tokens = ['"', ",", "\n", "\r\n", "\n\n", " ", "\\", "é", "word"]
    titles = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(1500)]
    titles[700] = "a line\n" * 2000
    with (tmp_path / "rt_movie_listings.csv").open(
        "w", encoding=encoding, newline=""
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [LISTING_HEADER.split(","), [], *([1, title, 2, title] for title in titles)]
        )
        file.write(f'1,5",2,5{line_end}' * stray_quotes)

    df = InputCatalog(spark, str(tmp_path)).table(schemas.RT_MOVIE_LISTINGS)
    expected = [*((title, title) for title in titles), *[('5"', "5")] * stray_quotes]
    actual = sorted(collect_rows(df.select("line_no", "title", "genre")))
    assert actual == [(line_no, *fields) for line_no, fields in enumerate(expected, 1)]


@pytest.mark.parametrize("split_size", ["1k", "128m"])
def test_line_ending_handling_matches_python_csv_for_any_split_size(
    spark, configure, tmp_path, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    rng, table_dir, expected = random.Random(11), tmp_path / "rt_movie_listings.csv", []
    table_dir.mkdir()
    line_end_combinations = itertools.product(
        ["\n", "\r\n"], [["\n"], ["\r\n"], ["\n", "\r\n", "\r"]]
    )
    texts = [
        LISTING_HEADER
        + header_end
        + "".join(
            f'{n},"a\r\n\nb ""{n}""",x,Horror{rng.choice(record_ends)}'
            for n in range(700)
        )
        for header_end, record_ends in line_end_combinations
    ]
    # This file is deliberately malformed, with stray quotes throughout.
    random_tokens = rng.choices(
        ['"', '""', ",", "\n", "\r\n", "\r", "é", " ", "word" * 9], k=9000
    )
    texts.insert(3, f'\n{LISTING_HEADER}\n{"".join(random_tokens)}x"\n')
    for file_index, text in enumerate(texts):
        (table_dir / f"{file_index}.csv").write_bytes(text.encode())
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            [field or None for field in [*record, "", "", ""][:4]] for record in records
        ]

    df = InputCatalog(spark, str(tmp_path)).table(schemas.RT_MOVIE_LISTINGS)
    actual = collect_rows(
        df.select("line_no", "id", "title", "release_date_theaters", "genre")
    )
    assert sorted(actual) == [
        (line_no, *fields) for line_no, fields in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_landed_file_parsing_matches_python_csv_for_any_block_size(spark, block_bytes):
    # The text is deliberately malformed.
    random_tokens = random.Random(5).choices(
        ['"', '""', "\t", "\n", "\r\n", "\r", "é", "word"], k=5000
    )
    text = "\n" * 70 + "tconst\taverageRating\tnumVotes\n" + "".join(random_tokens)
    row = "a.tsv.gz", "imdb_ratings", None, gzip.compress(text.encode())
    files = UnpackedFiles(
        spark.createDataFrame([row], schemas.LANDED_FILES.schema), block_bytes
    )
    _, *records = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter="\t")
    )
    actual_df = files.records("imdb_ratings").select(
        "record_no", "tconst", "average_rating"
    )
    assert sorted(collect_rows(actual_df)) == [
        (record_no, *(field or None for field in [*record, ""][:2]))
        for record_no, record in enumerate(records, 1)
    ]
    assert files.checks().first().records == len(records)


def test_reviews_are_materialized_once_and_filtered_before_parsing(spark, tmp_path):
    rng = random.Random(2)
    path = tmp_path / "rt_critic_reviews.csv"
    lines = (
        f'True,"m{n % 50}",,B,"{rng.randbytes(500).hex()},"\n' for n in range(2000)
    )
    path.write_text(
        "isTopCritic,id,creationDate,originalScore,reviewText\n" + "".join(lines)
    )
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    existing_files = list_data_files(checkpoint_dir)

    reviews_df = InputCatalog(spark, str(tmp_path)).table(schemas.RT_CRITIC_REVIEWS)
    cleaned_df = rt.clean_reviews(
        reviews_df, Allowlist.of(spark.sql("SELECT 'm7' AS rt_id"))
    )
    plan = get_executed_plan(cleaned_df)
    assert plan.index("Generate explode") < plan.index("LeftSemi")
    assert (
        cleaned_df.where("rt_id = 'm7' AND length(review_text) = 1001").count()
        == cleaned_df.count()
        == 40
    )
    stored_bytes = sum(
        file.stat().st_size for file in list_data_files(checkpoint_dir) - existing_files
    )
    assert stored_bytes < 1.2 * path.stat().st_size


def test_unpacked_files_do_not_recompute_splits_or_metadata(spark):
    row = "a.tsv", "imdb_ratings", None, b"tconst\taverageRating\tnumVotes\ntt1\t5\t7\n"
    files = UnpackedFiles(spark.createDataFrame([row], schemas.LANDED_FILES.schema))
    for df in files.records("imdb_ratings"), files.verdicts():
        assert not re.search("Exchange|MapInArrow|decode", get_executed_plan(df))


def test_errors_report_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "imdb_title_ratings.tsv").write_text("tconst\tvotes\ntt1\t5\n")
    catalog = InputCatalog(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="averageRating, numVotes"):
        catalog.table(schemas.IMDB_TITLE_RATINGS)
    with pytest.raises(FileNotFoundError, match="tmdb_films"):
        catalog.table(schemas.TMDB_FILMS)


def test_reads_api_responses_from_json_lines(spark, tmp_path):
    response = {
        "fetch_no": 1,
        "film_id": 7,
        "http_status": 200,
        "body": '{"budget": 5}',
    }
    (tmp_path / "tmdb_details.jsonl").write_text(json.dumps(response))
    df = InputCatalog(spark, str(tmp_path)).table(schemas.TMDB_DETAILS)
    assert collect_rows(df) == [(1, 7, None, 200, '{"budget": 5}')]


@pytest.mark.parametrize(("megabytes_per_core", "is_shuffled"), [(1, True), (5, False)])
def test_repartitions_only_tables_with_few_splits(
    spark, tmp_path, megabytes_per_core, is_shuffled
):
    rng = random.Random(9)
    num_rows = megabytes_per_core * spark.sparkContext.defaultParallelism
    rows = [
        {"file_name": "f", "feed": "x", "file_bytes": rng.randbytes(1 << 20)}
        for _ in range(num_rows)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "landed_files.parquet")
    file_names_df = (
        InputCatalog(spark, str(tmp_path))
        .spread_table(schemas.LANDED_FILES)
        .select("file_name")
    )
    assert (
        "RoundRobin" in get_executed_plan(file_names_df),
        file_names_df.count(),
    ) == (is_shuffled, num_rows)


def test_keyed_table_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    schema = schemas.record(key=schemas.TEXT, value=schemas.INT)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    expected = {}
    for revision, keys in enumerate([["a", None], ["b"], ["b", None], ["c"], ["a"]]):
        updates_df = spark.createDataFrame([(key, revision) for key in keys], schema)
        for _ in range(2):
            table.upsert(updates_df.coalesce(1), revision)
        expected |= dict.fromkeys(keys, revision)
        assert_same_rows(collect_rows(table.read()), expected.items())
    assert len(table.read().inputFiles()) <= 5
    assert dict(collect_rows(table.read(before=2))) == {"a": 0, None: 0, "b": 1}
    with pytest.raises(ValueError, match="past revision 0"):
        table.upsert(updates_df, 0)


def test_keyed_table_ignores_uncommitted_revision(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    table.upsert(spark.range(2), 0)
    spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "0000000001-changes"))
    assert (table.read().count(), table.next_revision()) == (2, 1)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    assert df.count() == 3
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir)
        for file in df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_expires_only_revisions_written_by_same_instance(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), schemas.record(id=schemas.BIGINT), ["id"]
        )

    open_table().replace(spark.range(1), 0)
    table = open_table()
    for revision in range(1, 5):
        table.replace(spark.range(revision), revision)
    assert sorted(
        int(revision_dir.name[:10]) for revision_dir in tmp_path.iterdir()
    ) == [0, 3, 4]
    assert (table.read(before=4).count(), table.read().count()) == (3, 4)


def test_only_scratch_tables_can_be_discarded(spark, warehouse):
    scratch_df = workspace.materialize(spark.range(3))
    scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    workspace.discard(scratch_df)
    assert not scratch_dir.exists()
    with pytest.raises(KeyError):
        workspace.discard(warehouse.save("kept", spark.range(3)))


def folder_of(table) -> Path:
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_nested_tidy_steps_retain_only_inputs_and_final_result(spark):
    input_df = workspace.materialize(spark.range(3))
    scratch_dirs = []

    def double_ids(df):
        materialized_df = workspace.materialize(df.selectExpr("2 * id AS id"))
        scratch_dirs.append(folder_of(materialized_df))
        return materialized_df

    @workspace.tidy
    def run_inner_step(df):
        workspace.discard(double_ids(df))
        return double_ids(double_ids(df))

    @workspace.tidy
    def run_outer_step(df):
        intermediate_df = run_inner_step(df)
        return double_ids(intermediate_df), [path.exists() for path in scratch_dirs]

    result_df, existed_during_step = run_outer_step(input_df)
    assert existed_during_step == [False, False, True, True]
    assert [path.exists() for path in scratch_dirs] == [False, False, False, True]
    assert sorted(collect_rows(result_df)) == [(0,), (8,), (16,)]
    assert folder_of(input_df).exists()


def test_tidy_cleans_up_concurrently_materialized_tables(spark):
    @workspace.tidy
    def run_step():
        dfs = run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3))] * 2
        )
        return dfs[0], list(map(folder_of, dfs))

    result_df, scratch_dirs = run_step()
    assert [path.exists() for path in scratch_dirs] == [True, False]
    assert result_df.count() == 3


def test_tidy_rejects_lazy_result_that_reads_its_scratch_tables(spark):
    scratch_dirs = []

    @workspace.tidy
    def build_lazy_result():
        materialized_df = workspace.materialize(spark.range(3))
        scratch_dirs.append(folder_of(materialized_df))
        return materialized_df.where("id > 0")

    with pytest.raises(ValueError, match="must materialize"):
        build_lazy_result()
    assert not scratch_dirs[0].exists()


def test_unclosed_quote_fails_fast_when_record_exceeds_size_limit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # The third record deliberately has an unclosed quote. Without the size limit, a single task
    # would collect the rest of the file.
    unclosed_record = '3,"Open\n' + "4,Plain title\n" * 1500
    (path := tmp_path / "a b.csv").write_text(
        f'id,title\n1,"Two\nlines"\n2,Fine\n{unclosed_record}'
    )

    with pytest.raises(
        OverlongRecordError,
        match=f"record 3 of .*a b.csv has {len(unclosed_record):,} bytes",
    ):
        read_numbered_records(
            spark, str(path), max_record_bytes=len(unclosed_record) - 1
        )
    records_df = read_numbered_records(
        spark, str(path), max_record_bytes=len(unclosed_record)
    )
    assert max(collect_rows(records_df.select("record_no", "record"))) == (
        3,
        unclosed_record,
    )
