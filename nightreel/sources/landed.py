"""Parse and validate landed files that are stored as binary, one file per row.

Spark has no function to decompress a column value, so Python streams each file and splits it into
blocks of complete records. Each block carries its file's header and encoding, so Spark can parse
records and fields, and validate the file, without regrouping the file's blocks.

A block cannot be smaller than a record, and an unclosed quote turns the rest of a file into one
record. A file with a record too large for a row is therefore rejected before that record is fully
buffered.
"""

import codecs
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type

from nightreel.functions import records
from nightreel.functions.literals import typed_literal
from nightreel.functions.records import TAB_SUFFIXES
from nightreel.functions.shipping import shipped
from nightreel.schemas import BINARY, BOOLEAN, FEEDS, INT, TEXT, record
from nightreel.sources.split_records import MAX_RECORD_BYTES
from nightreel.sources.workspace import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    materialize_and_measure,
)

BLOCK_BYTES = 1 << 20

_FILE_COLUMNS = ["file_no", "file_name", "feed", "landed_at"]
_VALIDATION_COLUMNS = ["file_name", "feed", "status", "encoding", "missing_columns"]
_BLOCK_FIELDS = {
    "block_no": INT,
    "block": BINARY,
    "header": BINARY,
    "is_utf8": BOOLEAN,
    "flaw": TEXT,
}

# Regexes that match a single record and any number of complete records, respectively.
_RecordPatterns = tuple[re.Pattern, re.Pattern]


def validate_files(
    files_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per file with its `status`: `ok`, `missing_columns` or `unreadable`.

    A file is unreadable if its gzip data is corrupt, it has no header, or one of its records
    exceeds `max_record_bytes`. An invalid file never fails the job.
    """
    return _with_record_counts(_blocks(files_df, BLOCK_BYTES, max_record_bytes))


class UnpackedFiles:
    """Materialized file blocks, each with its records (split once) and its file's status."""

    def __init__(
        self,
        files_df: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self._blocks, metrics = materialize_and_measure(
            _blocks(files_df, block_bytes, max_record_bytes),
            LARGE_ROW_WRITE_OPTIONS,
            last_block=F.max("block_no"),
        )
        self._starts = (
            materialize(_compute_block_offsets(self._blocks))
            if metrics["last_block"]
            else None
        )

    def checks(self) -> DataFrame:
        """Return the same per-file validation results as `validate_files`."""
        return _with_record_counts(self._blocks)

    def verdicts(self) -> DataFrame:
        """Return per-file validation results without record counts, which avoids a shuffle.

        The `flaw` column gives the reason a file is unreadable.
        """
        return self._blocks.where("block_no = 0").select(*_VALIDATION_COLUMNS, "flaw")

    def records(self, feed: str, *, only_complete: bool = True) -> DataFrame:
        """Return the records of the feed's readable files as string columns mapped by header name.

        Each row has its file's `file_name`, `landed_at` and `encoding`, and its `record_no` within
        that file. Empty or missing fields are null. `only_complete` skips files that lack a
        required column.
        """
        feed_spec = FEEDS[feed]
        headers = feed_spec.file_headers
        columns = {
            name: headers[name] for name in headers if name not in feed_spec.optional
        }
        blocks_df = self._blocks.where(col("feed") == feed).where(
            "status = 'ok'" if only_complete else "status <> 'unreadable'"
        )
        if self._starts is None:
            blocks_df = blocks_df.withColumn("earlier", lit(0))
        else:
            blocks_df = blocks_df.join(self._starts, ["file_no", "block_no"], "left")
        records_df = (
            blocks_df.selectExpr("*", "posexplode(found) AS (place, record)")
            .withColumn("record_no", expr("coalesce(earlier, 0L) + place"))
            .where("record_no > 0")
        )
        metadata_columns = "file_name", "landed_at", "encoding", "record_no"
        is_tsv = records.is_tab_separated("file_name")
        return records.extract_fields_by_header(
            records_df, col("record"), is_tsv, columns, *metadata_columns
        )


def _blocks(files_df: DataFrame, block_bytes: int, max_record_bytes: int) -> DataFrame:
    """Split each file into one or more blocks with their records (`found`) and the file's status."""
    numbered_df = files_df.withColumn("file_no", monotonically_increasing_id())
    pattern_builders = records.record_pattern, records.whole_records_pattern
    grammars = {
        sep: tuple(re.compile(build(sep).encode()) for build in pattern_builders)
        for sep in ",\t"
    }
    schema = record(*numbered_df.select(_FILE_COLUMNS).schema, **_BLOCK_FIELDS)
    is_tsv = records.is_tab_separated("file_name")
    is_utf8 = col("is_utf8")
    required_by_feed = {
        feed: feed_spec.required_headers for feed, feed_spec in FEEDS.items()
    }
    required_headers = coalesce(
        typed_literal(required_by_feed, "map<string, array<string>>")[col("feed")],
        array(),
    )
    parsed_columns = {
        "found": records.split_records(records.decode_bytes("block", is_utf8), is_tsv),
        "headers": records.split_fields(
            records.decode_bytes("header", is_utf8), is_tsv
        ),
    }
    return (
        numbered_df.select(*_FILE_COLUMNS, "file_bytes")
        .mapInArrow(
            partial(_unpack_files, grammars, block_bytes, max_record_bytes), schema
        )
        .withColumns(parsed_columns)
        .withColumn(
            "missing_columns",
            array_join(array_except(required_headers, "headers"), ","),
        )
        .selectExpr(
            "* EXCEPT (block, header, is_utf8)",
            "array_size(found) AS records",
            "CASE WHEN header IS NULL THEN 'unreadable' WHEN missing_columns = '' THEN 'ok'"
            " ELSE 'missing_columns' END AS status",
            "IF(header IS NULL, NULL, IF(is_utf8, 'utf-8', 'latin-1')) AS encoding",
        )
    )


def _with_record_counts(blocks_df: DataFrame) -> DataFrame:
    counts_df = blocks_df.groupBy("file_no", *_VALIDATION_COLUMNS).agg(
        expr("sum(records) - 1 AS records")
    )
    return counts_df.select(
        *_VALIDATION_COLUMNS[:-1], "records", _VALIDATION_COLUMNS[-1]
    )


def _compute_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Count the preceding records (`earlier`), header included, for each block after the first."""
    running_total = F.sum("records").over(
        Window.partitionBy("file_no").orderBy("block_no")
    )
    offset = (running_total - col("records")).alias("earlier")
    return blocks_df.select("file_no", "block_no", offset).where("block_no > 0")


@shipped
def _unpack_files(
    grammars: dict[str, _RecordPatterns],
    block_bytes: int,
    max_record_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(
        file_batch: pa.RecordBatch, blocks: list[tuple]
    ) -> pa.RecordBatch:
        file_indices, *columns = zip(*blocks)
        output_batch = file_batch.drop_columns("file_bytes").take(list(file_indices))
        for (name, data_type), values in zip(_BLOCK_FIELDS.items(), columns):
            output_batch = output_batch.append_column(
                name, pa.array(values, to_arrow_type(data_type))
            )
        return output_batch

    for file_batch in batches:
        buffer, buffered_bytes = [], 0
        for file_index, name in enumerate(
            file_batch["file_name"].fill_null("").to_pylist()
        ):
            open_stream = partial(
                _opened,
                file_batch["file_bytes"][file_index].as_py(),
                name.endswith(".gz"),
            )
            grammar = grammars["\t" if name.endswith(TAB_SUFFIXES) else ","]
            blocks = _described(open_stream, grammar, block_bytes, max_record_bytes)
            for block_no, (block, *metadata) in enumerate(blocks):
                buffer.append((file_index, block_no, block, *metadata))
                buffered_bytes += len(block or b"")
                if buffered_bytes >= block_bytes:
                    yield build_output_batch(file_batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield build_output_batch(file_batch, buffer)


def _opened(content: bytes | None, is_zipped: bool) -> io.IOBase:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(content)) if is_zipped else io.BytesIO(content)
    )


def _described(
    open_stream: Callable[[], io.IOBase],
    grammar: _RecordPatterns,
    block_bytes: int,
    max_record_bytes: int,
) -> Iterator[tuple]:
    """Yield `(block, header, is_utf8, flaw)` per block, or only the flaw for an unreadable file."""
    single_record_re, whole_records_re = grammar
    header, is_utf8 = None, _is_utf8(stream := open_stream(), block_bytes)
    if is_utf8 is not None:
        if stream.tell() > max_record_bytes and _has_overlong_record(
            open_stream(), whole_records_re, block_bytes, max_record_bytes
        ):
            yield None, None, None, f"has a record of over {max_record_bytes:,} bytes"
            return
        for block in _split_into_blocks(open_stream(), whole_records_re, block_bytes):
            if header := header or single_record_re.search(block):
                yield block, header[0], is_utf8, None
    if not header:
        yield None, None, None, "empty or broken"


def _is_utf8(stream: io.IOBase, chunk_bytes: int) -> bool | None:
    """Return whether the entire stream is valid UTF-8, or None if it is a corrupt archive."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8 = True
    chunk = True
    while chunk:
        try:
            chunk = stream.read(chunk_bytes)
            decoder.decode(chunk, final=not chunk)
        except UnicodeDecodeError:
            is_utf8 = False
        except (OSError, EOFError, zlib.error):
            return None
    return is_utf8


def _has_overlong_record(
    stream: io.IOBase,
    whole_records_re: re.Pattern,
    chunk_bytes: int,
    max_record_bytes: int,
) -> bool:
    """Return whether any record exceeds `max_record_bytes`, excluding its line terminator.

    Reading stops one byte past the limit.
    """
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while (
        len(buffer := buffer[whole_records_re.match(buffer).end() :])
        <= max_record_bytes
    ):
        if not (
            chunk := stream.read(
                min(max(chunk_bytes, len(buffer)), max_record_bytes + 1 - len(buffer))
            )
        ):
            return False
        buffer += chunk
    return True


def _split_into_blocks(
    stream: io.IOBase, whole_records_re: re.Pattern, block_bytes: int
) -> Iterator[bytes]:
    """Yield blocks that start on a record boundary."""
    buffer = stream.read(max(block_bytes, len(codecs.BOM_UTF8))).removeprefix(
        codecs.BOM_UTF8
    )
    while chunk := stream.read(max(block_bytes, len(buffer) // 2)):
        end = whole_records_re.match(buffer).end()
        yield buffer[:end]
        buffer = buffer[end:] + chunk
    yield buffer
