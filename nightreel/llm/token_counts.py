"""Count tokens per section, field or span, tokenizing each full document once.

Tokenizing spans separately would change the tokens at their boundaries. Instead, the character
ranges of a document's tokens are interval-joined with its spans in the task that tokenizes it, so
there is no shuffle. A token that crosses a boundary is allocated by one of the `ALLOCATION_RULES`:

- `first`, `middle`, `last`: entirely to the span containing that character of the token. With two
  middle characters the later one is used, which keeps a word's leading space with the word.
- `proportional`: to each span by the fraction of the token's characters that it contains.

Under every rule, the counts of spans that partition a text sum to its `doc_tokens`. Each function
returns one row per span: `doc_id`, `section` (0-based), `start` and `end` (0-based code points, end
exclusive), `n_tokens`, `crossing_tokens` (tokens crossing a span boundary) and `doc_tokens`. Null
text is treated as empty, and null ids and duplicate rows pass through unchanged.
Text is never truncated, other columns are ignored, and empty input produces empty output.
"""

import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit, struct

from nightreel.llm import tasks
from nightreel.llm.kernels.arrays import lengths_to_offsets, segment_ids
from nightreel.llm.kernels.chunk_memo import EncodedBatch
from nightreel.llm.kernels.library_encoders import span_encoder

ALLOCATION_RULES = ("first", "middle", "last", "proportional")
SENTENCE_END = r"[.!?]\s+|\n\s*"
PARAGRAPH_END = r"\n\s*"

_BATCH_BYTES = 2 << 20

SpanArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_by_section(
    docs: DataFrame,
    tokenizer_file: str,
    end_pattern: str = SENTENCE_END,
    rule: str = "middle",
) -> DataFrame:
    """Count tokens per section, splitting after each `end_pattern`. Empty text has one section."""
    find_matches = re.compile(end_pattern).finditer

    def get_section_spans(batch: pa.RecordBatch) -> SpanArrays:
        starts, ends, counts = [], [], []
        for text in batch["text"].to_pylist():
            splits = [
                pos
                for pos in map(re.Match.end, find_matches(text))
                if 0 < pos < len(text)
            ]
            starts += [0, *splits]
            ends += [*splits, len(text)]
            counts.append(len(splits) + 1)
        return np.array(starts), np.array(ends), lengths_to_offsets(counts)

    return _count_tokens(
        tasks.select_texts(docs), tokenizer_file, get_section_spans, rule
    )


def count_by_span(
    docs: DataFrame, tokenizer_file: str, spans: Column, rule: str = "middle"
) -> DataFrame:
    """Count tokens per span in an array of (start, end) structs, which may overlap or leave gaps.

    Spans are clipped to the text. A null bound is treated as 0, and a reversed span is empty. A
    document without spans produces no rows.
    """

    def flatten_spans(batch: pa.RecordBatch) -> SpanArrays:
        starts, ends = (
            arr.fill_null(0).to_numpy() for arr in batch["spans"].flatten().flatten()
        )
        return (
            starts,
            ends,
            lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy()),
        )

    spans_col = spans.cast("array<struct<start: long, end: long>>").alias("spans")
    return _count_tokens(
        tasks.select_texts(docs, spans_col), tokenizer_file, flatten_spans, rule
    )


def count_by_field(
    records: DataFrame,
    tokenizer_file: str,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate `fields` in order and count tokens per field, adding a `field` name column.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    parts = [concat(tasks.sanitise_text(name), lit(separator)) for name in fields[:-1]]
    parts.append(tasks.sanitise_text(fields[-1]))
    spans, start = [], lit(0)
    for part in parts:
        spans.append(
            struct(start.alias("start"), (start := start + F.length(part)).alias("end"))
        )
    docs = records.select(
        "doc_id", concat(*parts).alias("text"), array(*spans).alias("spans")
    )
    counts = count_by_span(docs, tokenizer_file, col("spans"), rule)
    return counts.withColumn("field", get(lit(list(fields)), "section"))


def _count_tokens(
    texts: DataFrame,
    tokenizer_file: str,
    get_spans: Callable[[pa.RecordBatch], SpanArrays],
    rule: str,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = tasks.WorkerLocal(texts.sparkSession, span_encoder, tokenizer_json)

    def count_batch(batch: pa.RecordBatch) -> tasks.Columns:
        encoded = encoder.get().encode(batch["text"])
        starts, ends, span_offsets = get_spans(batch)
        doc_idx = segment_ids(span_offsets)
        text_lengths = pc.utf8_length(batch["text"]).to_numpy()
        starts = starts.clip(0, text_lengths[doc_idx])
        ends = ends.clip(starts, text_lengths[doc_idx])
        doc_starts = lengths_to_offsets(text_lengths)[doc_idx]
        counts, crossing = _interval_join(
            *_get_token_spans(encoded), doc_starts + starts, doc_starts + ends, rule
        )
        section = np.arange(len(doc_idx)) - span_offsets[doc_idx]
        totals = np.diff(encoded.offsets)
        return (
            batch["doc_id"].take(doc_idx),
            section,
            starts,
            ends,
            counts,
            crossing,
            totals[doc_idx],
        )

    count_type = "double" if rule == "proportional" else "long"
    schema = (
        f"doc_id long, section int, start long, end long, n_tokens {count_type},"
        " crossing_tokens long, doc_tokens long"
    )
    return tasks.map_texts(texts, count_batch, schema, _BATCH_BYTES)


def _get_token_spans(encoded: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's non-empty code point range in the batch's concatenated text."""
    chunk_offsets = lengths_to_offsets(pc.utf8_length(encoded.chunks).to_numpy())
    chunk_starts = np.repeat(chunk_offsets[:-1], np.diff(encoded.chunk_offsets))
    ends = np.maximum(encoded.values[:, 1], 1)
    return (
        chunk_starts + np.minimum(encoded.values[:, 0], ends - 1),
        chunk_starts + ends,
    )


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count allocated and boundary-crossing tokens per span. Tokens must be in ascending order."""
    if not len(token_starts):
        return np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)

    def count_tokens_before(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_complete = token_ends.searchsorted(bounds, "right")
        idx = np.minimum(num_complete, len(token_ends) - 1)
        offset = bounds - token_starts[idx]
        length = token_ends[idx] - token_starts[idx]
        is_crossing = (offset > 0) & (offset < length)
        weights = {
            "first": 1,
            "middle": offset > length // 2,
            "last": 0,
            "proportional": offset / length,
        }
        return num_complete + is_crossing * weights[rule], np.where(
            is_crossing, idx, -1
        )

    (before_start, start_token), (before_end, end_token) = count_tokens_before(
        starts
    ), count_tokens_before(ends)
    crossing = (start_token >= 0).astype(np.int64) + (
        (end_token >= 0) & (end_token != start_token)
    )
    return before_end - before_start, crossing * (ends > starts)
