"""Conform a DataFrame to a schema by validating, adding, reordering and casting columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from nightreel.functions.literals import sql_string
from nightreel.functions.numbers import parse_number


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing from `df`."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to the declared types.

    Missing columns are filled with null. Strings are parsed for numeric fields, and the job fails
    if a value is malformed, or is empty in a non-nullable field.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        source_type = source_types.get(field.name)
        if source_type == field.dataType:
            return field.name
        if isinstance(source_type, StringType) and isinstance(
            field.dataType, NumericType
        ):
            return _parse_number_strict(field).alias(field.name)
        value = lit(None) if source_type is None else col(field.name)
        return value.cast(field.dataType).alias(field.name)

    return df.select([conform_column(field) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that Spark knows is empty at planning time."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def replace_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace string column values that exactly match one of `tokens` with null."""
    tokens_sql = ", ".join(map(sql_string, tokens))

    def build_expr(field: StructField) -> str:
        name = f"`{field.name}`"
        is_string = isinstance(field.dataType, StringType)
        return (
            f"IF({name} IN ({tokens_sql}), NULL, {name}) AS {name}"
            if is_string
            else name
        )

    return df.selectExpr(*map(build_expr, df.schema))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def _parse_number_strict(field: StructField) -> Column:
    text = coalesce(field.name, lit(""))
    error_message = concat(lit(f"malformed number in column {field.name}: "), text)
    value = coalesce(parse_number(text, field.dataType), raise_error(error_message))
    return when(text != "", value) if field.nullable else value
