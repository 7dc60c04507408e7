"""Run integrity checks on a warehouse before analysis. The checked tables are never modified."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from nightreel.concurrency import run_concurrently
from nightreel.functions.literals import create_literal_df
from nightreel.operators.conform import create_empty_df, union_all
from nightreel.plans.integrity import (
    WAREHOUSE_RULES,
    SchemaViolation,
    Rule,
    failures,
    find_schema_violations,
)
from nightreel.schemas import BIGINT, OUTPUT_SCHEMAS, TEXT, record, build_string_schema
from nightreel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RULE_COLUMNS = ["output_name", "column_name", "rule"]


def check_warehouse(
    warehouse: Warehouse, rules: Sequence[Rule] = WAREHOUSE_RULES
) -> DataFrame:
    """Return one row per rule, with its output table's `row_count` and number of `failed_rows`.

    The `integrity_faults` report lists missing tables, missing columns and type mismatches. Rules
    that depend on any of these are skipped and have null `failed_rows`. The `integrity_failures`
    table holds every failing row. Both are overwritten on each run.
    """
    spark = warehouse.spark
    table_names = list(filter(warehouse.has, OUTPUT_SCHEMAS))
    dfs = run_concurrently(
        spark, (partial(warehouse.table, name) for name in table_names)
    )
    tables = dict(zip(table_names, dfs))
    violations = list(find_schema_violations(tables))
    for violation in violations:
        log.warning("%s", violation)
    invalid_columns = {
        (violation.output_name, violation.column_name) for violation in violations
    }

    def can_check(rule: Rule) -> bool:
        return invalid_columns.isdisjoint(rule.reads) and all(
            name in tables for name, _ in rule.reads
        )

    violations_df = create_literal_df(
        spark, violations, **dict.fromkeys(SchemaViolation._fields, "string")
    )
    checks = (partial(failures, rule, tables) for rule in filter(can_check, rules))
    write_report = partial(warehouse.report, "integrity_faults", violations_df)
    _, *results = run_concurrently(spark, [write_report, *checks])
    empty_df = create_empty_df(
        spark, build_string_schema(*_RULE_COLUMNS, "failing_row")
    )
    failure_counts = (
        warehouse.save("integrity_failures", union_all([empty_df, *results]))
        .groupBy(_RULE_COLUMNS)
        .count()
    )

    rule_rows = [
        (rule.output, rule.column, rule.name, can_check(rule)) for rule in rules
    ]
    empty_counts = create_empty_df(spark, record(output_name=TEXT, row_count=BIGINT))
    return (
        create_literal_df(
            spark,
            rule_rows,
            **dict.fromkeys(_RULE_COLUMNS, "string"),
            is_checked="boolean"
        )
        .join(
            warehouse.row_counts(table_names) if table_names else empty_counts,
            "output_name",
            "left",
        )
        .join(failure_counts, _RULE_COLUMNS, "left")
        .withColumn("failed_rows", when(col("is_checked"), zeroifnull("count")))
        .select(*_RULE_COLUMNS, "row_count", "failed_rows")
    )
