"""The command line: list and run queries, SQL and streaming jobs, and maintain tables."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from marketlens.jobs.adhoc import StatementError, run_sql
from marketlens.jobs.extracts import load_extract
from marketlens.queries import QUERIES
from marketlens.session import build_session
from marketlens.sources.database import Database
from marketlens.sources.metastore import Metastore
from marketlens.sources.schema import LISTINGS, TABLES, USERS
from marketlens.sources.store import TableStore, WriteConflictError
from marketlens.sources.tables import (
    MissingColumnError,
    ColumnMappedSource,
    Source,
    read_table,
)
from marketlens.streaming.clickstream import ClickstreamIngestJob
from marketlens.streaming.duplicate_gate import DuplicateDetectionJob
from marketlens.streaming.funnel import OnboardingFunnelJob
from marketlens.streaming.matching import BookingDealMatchJob
from marketlens.streaming.revenue import DailyRevenueJob

# Maps each streaming job name to its class and the static tables it needs besides its streams.
_STREAMING_JOBS = {
    job_class.name: (job_class, static_tables)
    for job_class, static_tables in (
        (ClickstreamIngestJob, ()),
        (OnboardingFunnelJob, (USERS,)),
        (DuplicateDetectionJob, (LISTINGS,)),
        (BookingDealMatchJob, ()),
        (DailyRevenueJob, ()),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (MissingColumnError, StatementError, WriteConflictError) as error:
        sys.exit(str(error))


def _build_parser() -> argparse.ArgumentParser:
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--input",
        help="a folder of <table>.parquet, a store, a JDBC URL or metastore:<database>",
    )
    inputs.add_argument(
        "--jdbc-properties", type=Path, help="a file of name=value lines"
    )
    inputs.add_argument(
        "--rename",
        type=_parse_option,
        action="append",
        default=[],
        metavar="TABLE.COLUMN=NAME",
        help="the declared name of an input column, such as clickstream_events.timestamp=event_ts",
    )

    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="show all queries and jobs").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser(
        "run", parents=[inputs], help="run a query or a batch job"
    )
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=40, help="how many rows to show")
    run.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="order the rows by these columns"
    )
    run.add_argument(
        "--descending", action="store_true", help="put the greatest values first"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as store=/data/warehouse",
    )
    run.set_defaults(command=_run_query)

    sql = commands.add_parser(
        "sql", parents=[inputs], help="run SQL over the input's tables"
    )
    script = sql.add_mutually_exclusive_group(required=True)
    script.add_argument("text", nargs="?", help="statements separated by semicolons")
    script.add_argument("--file", type=Path, help="a file of such statements")
    sql.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    sql.add_argument("--show", type=int, default=40, help="how many rows to show")
    sql.set_defaults(command=_run_sql_script)

    load = commands.add_parser(
        "load", parents=[inputs], help="append a table to a store as it is"
    )
    load.add_argument("table", choices=TABLES, metavar="TABLE")
    load.add_argument("--store", required=True)
    load.add_argument(
        "--batch", help="a name for this extract, so that it is never loaded twice"
    )
    load.set_defaults(command=_load_table)

    stream = commands.add_parser("stream", parents=[inputs], help="run a streaming job")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("--inbox", required=True, help="files land in <inbox>/<table>/")
    stream.add_argument(
        "--store", required=True, help="holds the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.set_defaults(command=_run_stream)

    bucket = commands.add_parser(
        "bucket", parents=[inputs], help="make bucketed metastore tables"
    )
    bucket.add_argument("database")
    bucket.add_argument("--buckets", type=int, required=True)
    bucket.set_defaults(command=_bucket_tables)

    compact = commands.add_parser(
        "compact", help="merge a stored table and list what can expire"
    )
    compact.add_argument("store")
    compact.add_argument("table")
    compact.set_defaults(command=_compact_table)
    return parser


def _parse_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value.strip()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        options = ", ".join(_get_query_parameters(name))
        print(f"{name}({options})\n    {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    parameters = _get_query_parameters(arguments.query)
    options = {}
    for name, text in arguments.set:
        if name not in parameters:
            sys.exit(
                f"{arguments.query} has no parameter {name}; it has {list(parameters)}"
            )
        options[name] = _parse_parameter_value(text, parameters[name])
    if "properties" in parameters:
        options.setdefault("properties", _read_jdbc_properties(arguments))

    spark = build_session(arguments.query)
    result = QUERIES[arguments.query](
        spark, _resolve_source(spark, arguments), **options
    )
    # A sorted preview is a cheap top-N query; the full output is only sorted on request.
    if arguments.sort or not arguments.output:
        result = result.sort(
            arguments.sort or result.columns, ascending=not arguments.descending
        )
    if arguments.output:
        result.write.save(arguments.output, arguments.format, header=True)
    else:
        result.show(arguments.show, truncate=60)


def _run_sql_script(arguments: argparse.Namespace) -> None:
    spark = build_session("sql")
    sql = (
        arguments.file.read_text(encoding="utf-8-sig")
        if arguments.file
        else arguments.text
    )
    result = run_sql(spark, _resolve_source(spark, arguments), sql, arguments.output)
    if not arguments.output:
        result.show(arguments.show, truncate=60)


def _load_table(arguments: argparse.Namespace) -> None:
    spark = build_session("load")
    store = TableStore(spark, arguments.store)
    load_extract(
        _resolve_source(spark, arguments),
        TABLES[arguments.table],
        store,
        batch=arguments.batch,
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.job)
    job_class, static_tables = _STREAMING_JOBS[arguments.job]
    static_dfs = (
        read_table(spark, _resolve_source(spark, arguments), table)
        for table in static_tables
    )
    job = job_class(TableStore(spark, arguments.store), *static_dfs)
    if arguments.every:
        job.start(arguments.inbox, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(arguments.inbox)


def _bucket_tables(arguments: argparse.Namespace) -> None:
    spark = build_session("bucket")
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        sys.exit(
            "the tables would be forgotten on exit: set spark.sql.catalogImplementation=hive"
        )
    Metastore(spark, arguments.database).load(
        _resolve_source(spark, arguments), arguments.buckets
    )


def _compact_table(arguments: argparse.Namespace) -> None:
    store = TableStore(build_session("compact"), arguments.store)
    store.compact(arguments.table)
    print(*store.unused_folders(arguments.table), sep="\n")


def _get_query_parameters(query_name: str) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(QUERIES[query_name]).parameters.items())[2:])


def _parse_parameter_value(text: str, parameter: inspect.Parameter) -> object:
    if parameter.annotation in (str, str | None):
        return text
    if isinstance(parameter.default, tuple):
        return tuple(text.split(","))
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        sys.exit(
            f"{parameter.name} takes a value like {parameter.default!r}, not {text}"
        )


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    column_mappings: dict[str, dict[str, str]] = {}
    for column, target_name in arguments.rename:
        table, _, source_name = column.partition(".")
        if table not in TABLES or not source_name:
            sys.exit(
                f"--rename takes TABLE.COLUMN=NAME with a known table, not {column}"
            )
        column_mappings.setdefault(table, {})[source_name] = target_name
    source = _resolve_input(spark, arguments)
    return (
        ColumnMappedSource(spark, source, column_mappings)
        if column_mappings
        else source
    )


def _resolve_input(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    if not arguments.input:
        sys.exit("--input is needed")
    if arguments.input.startswith("jdbc:"):
        return Database(spark, arguments.input, _read_jdbc_properties(arguments))
    if arguments.input.startswith("metastore:"):
        return Metastore(spark, arguments.input.removeprefix("metastore:"))
    store = TableStore(spark, arguments.input)
    return store if store.names() else arguments.input


def _read_jdbc_properties(arguments: argparse.Namespace) -> dict[str, str]:
    """Read JDBC connection properties from a file to keep passwords out of the process list."""
    lines = (
        arguments.jdbc_properties.read_text().splitlines()
        if arguments.jdbc_properties
        else []
    )
    return dict(
        _parse_option(line)
        for line in lines
        if line.strip() and not line.startswith("#")
    )
