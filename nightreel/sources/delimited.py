"""Read CSV and TSV files in mixed dialects and write exports that round-trip losslessly."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    concat,
    lit,
    when,
)
from pyspark.sql.types import StructType

from nightreel.functions.literals import typed_literal
from nightreel.functions.records import (
    extract_fields_by_header,
    is_tab_separated,
    split_fields,
)
from nightreel.operators.conform import MissingColumnsError
from nightreel.operators.joins import skew_join
from nightreel.schemas import LINE_NO, Source
from nightreel.sources.split_records import read_numbered_records
from nightreel.sources.workspace import materialize_and_measure

# Escape quotes by doubling them inside quoted fields. Preserve backslashes and whitespace.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(table: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that adds a header to each part file, even for an empty table."""
    return table.write.format("csv").options(
        **_DIALECT, header=True, lineSep="\n", emptyValue=""
    )


def write_csv(
    table: DataFrame, path: str, mode: str = "overwrite", **options: object
) -> None:
    """Write the table to `path` using `csv_writer`."""
    csv_writer(table).options(**options).save(path, mode=mode)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`. Empty strings are read as null."""
    reader = spark.read.options(**_DIALECT)
    return reader.csv(
        path, schema, header=True, lineSep="\n", multiLine=True, mode="FAILFAST"
    )


class DelimitedFiles:
    """Reader for a delimited file or folder that uses the same parsing rules at any file size.

    Files may differ in delimiter, compression, line endings, column order and encoding. Raises
    `MissingColumnsError` if any file is missing a `required` header.
    """

    def __init__(self, spark: SparkSession, path: str, required: Sequence[str] = ()):
        self._records = read_numbered_records(spark, path)
        headers = split_fields(col("record"), is_tab_separated("file"))
        required_headers = typed_literal(list(required), "array<string>")
        missing_headers = array_join(array_except(required_headers, "headers"), ", ")
        error_message = concat(
            "file", lit(" lacks required columns: "), missing_headers
        )
        self._files, metrics = materialize_and_measure(
            self._records.filter("record_no = 0").select(
                "file", headers.alias("headers")
            ),
            first=F.min("file"),
            complaint=F.min(when(missing_headers != "", error_message)),
        )
        if metrics["complaint"]:
            raise MissingColumnsError(unquote(metrics["complaint"]))
        self._first_file = metrics["first"]

    @property
    def is_empty(self) -> bool:
        """True if no file contains a header row."""
        return self._first_file is None

    def headers(self) -> list[str]:
        """Return the headers of the first file."""
        return self._files.filter(col("file") == self._first_file).first()["headers"]

    def table(self, columns: Mapping[str, str], *, numbered: bool = False) -> DataFrame:
        """Extract string columns using a name-to-header mapping, plus `line_no` if `numbered`."""
        records = skew_join(
            self._records.filter("record_no > 0"), self._files, ["file"], "inner"
        )
        passthrough_cols = [LINE_NO] if numbered else []
        return extract_fields_by_header(
            records, col("record"), is_tab_separated("file"), columns, *passthrough_cols
        )

    def has_header(self, header: str) -> bool:
        """Return whether any file contains the given header."""
        return not self._files.filter(array_contains("headers", header)).isEmpty()


def read_delimited_source(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a delimited source's columns as strings.

    Raw records are materialized once and parsed lazily. Each query splits only the rows that pass
    its ID filter and unquotes only the columns it selects.
    """
    reader = DelimitedFiles(spark, path, source.required_headers)
    if reader.is_empty:
        raise MissingColumnsError(f"{path} has no header")
    columns = {
        name: header
        for name, header in source.file_headers.items()
        if name not in source.optional or reader.has_header(header)
    }
    return reader.table(columns, numbered=LINE_NO in source.schema.names)
