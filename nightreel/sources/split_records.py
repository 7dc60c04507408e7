"""Split delimited files into records in one parallel pass, even with multiline quoted fields.

A task cannot know whether its input split starts inside a quoted field, so it tracks both quote
states. One summary row per split then resolves the actual state. Only the records at the start of a
split, up to where the two states converge, may remain fragmented and need a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count_if,
    expr,
    is_valid_utf8,
    last,
    lit,
    max_by,
    when,
    zeroifnull,
)

from nightreel.functions.records import (
    LATIN_1,
    decode_bytes,
    ends_inside_quotes,
    is_tab_separated,
)
from nightreel.functions.shipping import shipped
from nightreel.sources.workspace import materialize, materialize_and_measure

MAX_RECORD_BYTES = 256 << 20

# For one assumed initial state: whether a fragment starts and ends inside quotes, and the number of
# records started so far in its split.
_QUOTE_STATE_SCHEMA = (
    "struct<starts_inside: boolean, ends_inside: boolean, records: long>"
)
_FRAGMENT_SCHEMA = f"file string, split long, content binary, if_outside {_QUOTE_STATE_SCHEMA}, if_inside {_QUOTE_STATE_SCHEMA}"


class OverlongRecordError(ValueError):
    """A record is too large for one row, e.g. when an unclosed quote consumes the rest of a file."""


def read_numbered_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read each `record` as text, with its `file` and `record_no` in that file (0 for the header).

    `line_no` numbers the data records from 1 across all files, ordered by file name. A file
    containing any invalid UTF-8 is decoded entirely as Latin-1.

    Fragment sizes are checked before a record is reassembled. A total above `max_record_bytes`
    raises `OverlongRecordError`, which reports where the record starts.
    """
    fragments_df, metrics = materialize_and_measure(
        _read_lines(spark, path)
        .mapInArrow(_merge_continuation_lines, _FRAGMENT_SCHEMA)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS place",
            "octet_length(content) AS bytes",
        )
        .withColumn("is_valid", is_valid_utf8(col("content").cast("string"))),
        bytes=zeroifnull(F.sum("bytes")),
    )
    resolved_df = (
        fragments_df.join(
            materialize(_resolve_split_offsets(fragments_df)), ["file", "split"]
        )
        .selectExpr("*", "IF(is_inside, if_inside, if_outside) AS own")
        .selectExpr(
            "*",
            "in_file + own.records - 1 AS record_no",
            "earlier + record_no AS line_no",
        )
    )
    keys = ["file", "record_no", "line_no", "is_utf8"]
    is_partial = expr("own.starts_inside OR own.ends_inside")
    if metrics["bytes"] > max_record_bytes:
        _validate_record_sizes(resolved_df.filter(is_partial), max_record_bytes)
    fragments_sql = (
        "sort_array(collect_list(struct(split, place, string(content) AS text))).text"
    )
    reassembled_df = (
        resolved_df.filter(is_partial)
        .groupBy(keys)
        .agg(expr(f"binary(concat_ws('', {fragments_sql}))"))
    )
    complete_df = resolved_df.filter(
        ~is_partial & expr(r"btrim(string(content), '\r\n') <> ''")
    )
    records_df = complete_df.select(*keys, "content").union(
        materialize(reassembled_df.toDF(*keys, "content"))
    )
    return records_df.select(
        *keys[:-1], decode_bytes("content", col("is_utf8")).alias("record")
    )


def _validate_record_sizes(fragments_df: DataFrame, max_record_bytes: int) -> None:
    sizes_df = fragments_df.groupBy("file", "record_no").agg(
        F.sum("bytes").alias("bytes")
    )
    if (
        overlong := sizes_df.filter(col("bytes") > max_record_bytes)
        .orderBy("file", "record_no")
        .first()
    ):
        raise OverlongRecordError(
            f"record {overlong.record_no} of {unquote(overlong.file)} has {overlong.bytes:,} bytes;"
            " it probably opens a quote that is not closed"
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators and their final quote state for both initial states."""
    terminated_sql = r"binary(concat(value, '\n'))"
    split_on_cr_sql = rf"split(decode({terminated_sql}, '{LATIN_1}'), '(?<=\r)(?!\n)')"
    lines_sql = rf"""explode(IF(
        contains(trim(TRAILING '\r' FROM value), '\r'),
        transform({split_on_cr_sql}, line -> encode(line, '{LATIN_1}')),
        array({terminated_sql})
    )) AS content"""
    line = col("content").cast("string")
    is_tsv = is_tab_separated("file")
    stays_open = ~line.contains('"') | ends_inside_quotes(
        concat(lit('"'), line), is_tsv
    )
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            lines_sql,
        )
        .withColumns(
            {"opens": ends_inside_quotes(line, is_tsv), "stays_open": stays_open}
        )
        .withColumn("is_blank", line.startswith("\n") | line.startswith("\r"))
    )


@shipped
def _merge_continuation_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive lines that belong to the same record under both initial quote states."""
    current_split = None
    for lines in (
        batch_slice for batch in batches for batch_slice in _slice_batch_by_split(batch)
    ):
        if (split := (lines["file"][0], lines["split"][0])) != current_split:
            current_split = split
            carried_states = [(False, 0), (True, 0)]
        opens, stays_open, is_blank = map(np.array, lines.columns[3:])
        # Each line preserves the quote state, toggles it, or resets it regardless of its prior value.
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        states = []
        for was_inside, record_count in carried_states:
            ends_inside = (
                np.where(
                    last_reset < 0, was_inside, (opens ^ toggle_parity)[last_reset]
                )
                ^ toggle_parity
            )
            starts_inside = np.append(was_inside, ends_inside[:-1])
            states.append(
                (
                    starts_inside,
                    ends_inside,
                    record_count + np.cumsum(~starts_inside & ~is_blank),
                )
            )
        carried_states = [
            (ends_inside[-1], record_count[-1])
            for _, ends_inside, record_count in states
        ]

        bounds = np.flatnonzero(np.r_[True, ~(states[0][0] & states[1][0])[1:], True])
        first_indices = bounds[:-1]
        last_indices = bounds[1:] - 1
        content = pa.ListArray.from_arrays(bounds.astype(np.int32), lines["content"])
        fragments = lines.select(["file", "split"]).take(first_indices)
        fragments = fragments.append_column("content", pc.binary_join(content, b""))
        for name, (starts_inside, ends_inside, record_count) in zip(
            ["if_outside", "if_inside"], states
        ):
            fields = (
                starts_inside[first_indices],
                ends_inside[last_indices],
                record_count[last_indices],
            )
            state_array = pa.StructArray.from_arrays(
                fields, ["starts_inside", "ends_inside", "records"]
            )
            fragments = fragments.append_column(name, state_array)
        yield fragments


def _slice_batch_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ends = (
        pc.run_end_encode(batch[name]).run_ends.to_pylist()
        for name in ("file", "split")
    )
    return (batch[start:end] for start, end in pairwise(sorted({0}.union(*run_ends))))


def _resolve_split_offsets(fragments_df: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state, in-file record offset and prior files' row count."""
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = count_if(
        expr("if_outside.ends_inside AND NOT if_inside.ends_inside")
    )
    is_reset = expr("if_outside.ends_inside = if_inside.ends_inside")
    reset_state = when(
        is_reset,
        expr("int(if_outside.ends_inside)") + toggle_count.over(running_window),
    )
    quote_state = zeroifnull(
        last("fixed", ignorenulls=True).over(preceding_window)
    ) + toggle_count.over(preceding_window)
    row_count = F.sum(expr("records - int(in_file = 0 AND records > 0)"))
    return (
        fragments_df.groupBy("file", "split")
        .agg(
            *(
                max_by(column, "place").alias(column)
                for column in ("if_outside", "if_inside")
            ),
            bool_and("is_valid").alias("is_valid"),
        )
        .withColumns(
            {"fixed": reset_state, "is_utf8": bool_and("is_valid").over(file_window)}
        )
        .withColumn("is_inside", quote_state % 2 == 1)
        .withColumn(
            "records", expr("IF(is_inside, if_inside.records, if_outside.records)")
        )
        .withColumn("in_file", zeroifnull(F.sum("records").over(preceding_window)))
        .withColumn(
            "earlier",
            row_count.over(Window.orderBy("file")) - row_count.over(file_window),
        )
        .select("file", "split", "is_utf8", "is_inside", "in_file", "earlier")
    )
