"""An overlong record rejects only its own file. Test files are synthetic; some are corrupted."""

import codecs
import gzip
import random
import re
from datetime import datetime

import pytest

from nightreel import schemas
from nightreel.functions.records import record_pattern
from nightreel.plans import deliveries
from nightreel.sources.landed import UnpackedFiles, validate_files
from tests.support import assert_same_rows, collect_rows

HEADER = b"tconst,averageRating,numVotes\n"


def make_landed_files_df(spark, contents_by_name):
    base_row = {"feed": "imdb_ratings", "landed_at": datetime(2026, 1, 1)}
    rows = [
        base_row | {"file_name": name, "file_bytes": content}
        for name, content in contents_by_name.items()
    ]
    return spark.createDataFrame(rows, schemas.LANDED_FILES.schema)


def test_unclosed_quote_rejects_only_affected_file(spark):
    valid_lines = b"tt1,7.5,10\n" * 500
    malformed_tsv = (HEADER + valid_lines + b'tt2,"7.5,10\n' + valid_lines).replace(
        b",", b"\t"
    )
    files_df = make_landed_files_df(
        spark,
        {"long.csv": HEADER + valid_lines, "open.tsv.gz": gzip.compress(malformed_tsv)},
    )

    checks_df = validate_files(files_df, max_record_bytes=1000).select(
        "file_name", "status", "records"
    )
    assert sorted(collect_rows(checks_df)) == [
        ("long.csv", "ok", 500),
        ("open.tsv.gz", "unreadable", None),
    ]
    unpacked = UnpackedFiles(files_df, max_record_bytes=1000)
    assert collect_rows(deliveries.find_rejected_files(unpacked)) == [
        ("open.tsv.gz", "unreadable", "has a record of over 1,000 bytes")
    ]
    assert (
        collect_rows(deliveries.imdb_ratings(unpacked))
        == [("long.csv", "tt1", 7.5, 10)] * 500
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_record_size_limit_is_exact_for_any_block_size(spark, block_bytes):
    rng = random.Random(block_bytes)
    max_record_bytes = 12
    contents_by_name = {}
    expected = []
    for file_index in range(400):
        text = "x" + "".join(rng.choices('aaa,,"\r\n', k=rng.randrange(60)))
        contents_by_name[f"{file_index}.csv"] = (
            codecs.BOM_UTF8 * (file_index % 2) + text.encode()
        )
        if max(map(len, re.findall(record_pattern(","), text))) > max_record_bytes:
            expected.append((f"{file_index}.csv",))

    statuses_df = UnpackedFiles(
        make_landed_files_df(spark, contents_by_name), block_bytes, max_record_bytes
    ).verdicts()
    assert 100 < len(expected) < 300
    assert_same_rows(
        collect_rows(statuses_df.filter("status = 'unreadable'").select("file_name")),
        expected,
    )
