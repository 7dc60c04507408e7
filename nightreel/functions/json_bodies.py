"""JSON parsing for saved HTTP response bodies, which may be truncated or not JSON at all."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from nightreel.functions.text import ColumnOrName
from nightreel.schemas import BOOLEAN, TEXT, record

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "troubled",
}


def complete_object(body: ColumnOrName, schema: StructType) -> Column:
    """The body as a struct if it is exactly one complete JSON object, else null.

    `from_json` alone is too forgiving in two ways. It ignores what follows the first value, so the
    body is parsed inside an envelope whose end must be reached. And it reads on after an error, so
    a troubled body is checked again: a field of the wrong type is just null, but bad syntax is not.
    """
    envelope = from_json(
        concat(lit('{"values":['), body, lit('],"closed":true}')),
        record(values=ArrayType(schema), closed=BOOLEAN, troubled=TEXT),
        _OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["values"]
        corrupt_record = parsed["troubled"]
        is_valid_json = isnull(corrupt_record) | isnotnull(
            try_parse_json(corrupt_record)
        )
        return when(
            parsed["closed"] & (size(values) == 1) & is_valid_json, get(values, 0)
        )

    # Bind the envelope to a lambda argument so it is parsed once rather than on every reference.
    return get(transform(array(envelope), unwrap_envelope), 0)
