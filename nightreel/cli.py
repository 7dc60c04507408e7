"""Command-line interface to list and run queries, convert dumps, or run SQL on a warehouse."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightreel.jobs.deliveries import convert_dump_files
from nightreel.jobs.refresh import OUTPUTS
from nightreel.operators.conform import MissingColumnsError
from nightreel.queries.index import AREAS, QUERIES
from nightreel.rules import DEFAULT_RULES
from nightreel.session import build_session
from nightreel.sources.split_records import OverlongRecordError
from nightreel.sources.warehouse import Warehouse
from nightreel.study import UnfitWarehouseError

_INPUT_ERRORS = (
    FileNotFoundError,
    MissingColumnsError,
    OverlongRecordError,
    UnfitWarehouseError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "run" and options.save_result and not options.output:
        parser.error("--save-result needs --output")
    if options.command == "list":
        print(_format_listing())
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nightreel").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        options.answer(spark, options).show(options.show, truncate=60)
    except _INPUT_ERRORS as error:
        print(f"nightreel: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.query]
    kwargs = {
        "output": options.output,
        "rules": dataclasses.replace(DEFAULT_RULES, **dict(options.rule)),
    }
    params = inspect.signature(query).parameters
    result = query(
        spark, options.input, **{key: kwargs[key] for key in kwargs if key in params}
    )
    if options.save_result:
        return Warehouse(spark, options.output).save(f"results/{options.query}", result)
    return result


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    for name in filter(warehouse.has, OUTPUTS):
        warehouse.table(name).createOrReplaceTempView(name)
    return spark.sql(options.statement)


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return convert_dump_files(
        options.basics, options.ratings, Warehouse(spark, options.output)
    )


def _format_listing() -> str:
    lines = []
    for area in AREAS:
        lines.append(area.__doc__.splitlines()[0])
        lines += [
            f"  {name:32}{query.__doc__}"
            for name, query in QUERIES.items()
            if query.__module__ == area.__name__
        ]
    return "\n".join(lines)


def _rule(assignment: str) -> tuple[str, object]:
    """Parse a `name=value` rule override. Values for non-string rules are parsed as JSON."""
    name, _, raw_value = assignment.partition("=")
    defaults = dataclasses.asdict(DEFAULT_RULES)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"choose a rule from {', '.join(defaults)}")
    value = raw_value if isinstance(defaults[name], str) else json.loads(raw_value)
    if isinstance(value, list):
        value = tuple(
            tuple(entry) if isinstance(entry, list) else entry for entry in value
        )
    if type(value) is not type(defaults[name]):
        raise argparse.ArgumentTypeError(
            f"{name} takes a value like {json.dumps(defaults[name])}"
        )
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightreel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every query")

    run = commands.add_parser("run", help="run a job or an analysis")
    run.set_defaults(answer=_run)
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from `nightreel list`"
    )
    run.add_argument(
        "input", help="the folder of raw tables, or the root of a refreshed warehouse"
    )
    run.add_argument(
        "--output", help="the root under which tables and reports are stored"
    )
    run.add_argument(
        "--save-result",
        action="store_true",
        help="also store the result in OUTPUT/results/<query>",
    )
    run.add_argument(
        "--rule",
        type=_rule,
        action="append",
        default=[],
        help="change a rule, as in min_votes=25",
    )

    sql = commands.add_parser(
        "sql", help="run Spark SQL on the tables of a refreshed warehouse"
    )
    sql.set_defaults(answer=_sql)
    sql.add_argument("warehouse", help="the root of the warehouse")
    sql.add_argument(
        "statement", help="a query such as 'SELECT count(*) FROM films_combined'"
    )

    convert = commands.add_parser("convert", help="rewrite IMDb's two TSV dumps as CSV")
    convert.set_defaults(answer=_convert)
    convert.add_argument(
        "basics", help="the dump of titles, as a file or a folder of files"
    )
    convert.add_argument("ratings", help="the dump of ratings")
    convert.add_argument("output", help="the root under which the CSV files are stored")

    for command in (run, sql, convert):
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    return parser
