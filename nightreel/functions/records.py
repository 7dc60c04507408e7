"""Shared parser for all delimited text, following the grammar of Python's `csv` module.

A field that starts with a quote extends to the next quote that is not escaped by doubling, and its
contents are preserved verbatim. Any other quote is a literal character. Outside quotes, LF, CRLF
and CR all terminate a record, and empty lines are skipped.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    decode,
    endswith,
    explode_outer,
    expr,
    format_string,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from nightreel.functions.literals import sql_string
from nightreel.functions.text import ColumnOrName, strip

TAB_SUFFIXES = (".tsv", ".tsv.gz")

# Latin-1 maps each byte to one character, so it also lets a regex scan bytes of unknown encoding.
LATIN_1 = "ISO-8859-1"

_QUOTED_TEXT = '(?:[^"]++|"")*+'


def is_tab_separated(file_name: ColumnOrName) -> Column:
    """Check whether the file name has a plain or gzipped TSV extension."""
    is_tsv, is_gzipped_tsv = (
        endswith(file_name, lit(suffix)) for suffix in TAB_SUFFIXES
    )
    return is_tsv | is_gzipped_tsv


def record_pattern(separator: str) -> str:
    """Build a regex for one record without its line terminator. The last quote may be unclosed."""
    return rf"(?=[^\r\n]){_field_pattern(separator)}(?:{separator}{_field_pattern(separator)})*+"


def whole_records_pattern(separator: str) -> str:
    """Build a regex for zero or more records, each with closed quotes and a line terminator."""
    field = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{separator}\r\n]*+'
    return rf"(?:{field}(?:{separator}{field})*+[\r\n])*+"


def ends_inside_quotes(text: Column, is_tsv: Column) -> Column:
    """Check whether lines starting at a record boundary end inside a quoted field."""
    is_complete = _by_separator(
        is_tsv, lambda sep: text.rlike(rf"\A{whole_records_pattern(sep)}\z")
    )
    return text.contains('"') & ~is_complete


def split_records(text: Column, is_tsv: Column) -> Column:
    """Split text into records. The text must start at a record boundary."""
    return _by_separator(
        is_tsv,
        lambda separator: regexp_extract_all(text, lit(record_pattern(separator)), 0),
    )


def split_fields(record: Column, is_tsv: Column) -> Column:
    """Split a record into fields and unquote them."""
    return transform(_split_raw_fields(record, is_tsv), _unquote_if_quoted)


def decode_bytes(content: ColumnOrName, is_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if `is_utf8` is true, otherwise as Latin-1."""
    return when(is_utf8, decode(content, "UTF-8")).otherwise(decode(content, LATIN_1))


def extract_fields_by_header(
    records: DataFrame,
    record: Column,
    is_tsv: Column,
    columns: Mapping[str, str],
    *keep_cols: str,
) -> DataFrame:
    """Select `keep_cols` and extract one field per name-to-header entry in `columns`.

    Fields are located using the row's `headers`. Those that are empty, or missing from the record
    or its file, are null.

    Supports predicate pushdown and column pruning. The first entry, the table's id, is extracted
    separately, so a filter or semi join on it runs before the record is split. Only the fields
    selected downstream are unquoted.
    """
    (key, key_header), *non_key_cols = columns.items()
    key_value = _unquote(
        _by_separator(
            is_tsv, partial(_extract_field, record, _header_index_sql(key_header))
        )
    )
    # A generator is evaluated only once, regardless of how many filters are pushed down to it.
    keyed_df = records.withColumn("key", explode_outer(array(key_value)))
    fields = _split_raw_fields(record, is_tsv)
    split_df = keyed_df.withColumn("fields", explode_outer(array(fields)))
    unquoted = {
        name: _unquote_if_quoted(expr(f"get(fields, {_header_index_sql(header)})"))
        for name, header in non_key_cols
    }
    values = (nullif(text, lit("")).alias(name) for name, text in unquoted.items())
    return split_df.select(
        *keep_cols, expr("IF(key = '', NULL, key)").alias(key), *values
    )


def _header_index_sql(header: str) -> str:
    return f"int(array_position(headers, {sql_string(header)}) - 1)"


def _extract_field(record: Column, place: str, separator: str) -> Column:
    field = _field_pattern(separator)
    pattern = format_string(rf"\A(?:{field}{separator}){{%d}}({field})", expr(place))
    return when(expr(f"{place} >= 0"), call_function("regexp_extract", record, pattern))


def _split_raw_fields(record: Column, is_tsv: Column) -> Column:
    def split_quoted(separator: str) -> Column:
        pattern = lit(f"{separator}({_field_pattern(separator)})")
        return regexp_extract_all(concat(lit(separator), record), pattern)

    plain_fields = _by_separator(
        is_tsv, lambda separator: split(strip(record, "\r\n"), separator)
    )
    return when(record.contains('"'), _by_separator(is_tsv, split_quoted)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    """Unquote a field. The regex matches the opening quote, then resumes after each doubled one."""
    return regexp_replace(
        field, r'(?s)\G(?:\A"|(?!\A))([^"]*+)(?:"(")|"?(.*))', "$1$2$3"
    )


def _unquote_if_quoted(field: Column) -> Column:
    return when(field.startswith('"'), _unquote(field)).otherwise(field)


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"?)?+[^{separator}\r\n]*+'


def _by_separator(is_tsv: Column, build_expr: Callable[[str], Column]) -> Column:
    return when(is_tsv, build_expr("\t")).otherwise(build_expr(","))
