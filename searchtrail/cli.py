"""Run a job on a folder of logs, or a named query on a folder of tables."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from searchtrail.functions.card_target import DEFAULT_TARGET, CardTarget
from searchtrail.jobs import analysis, archiving, compaction, loads
from searchtrail.jobs.daily_table import DailyOpensTable
from searchtrail.jobs.incremental import SessionStore
from searchtrail.operators.reports import daily_opens
from searchtrail.plans.catalog import QUERIES
from searchtrail.session import start_session
from searchtrail.sources.logs import DEFAULT_FORMAT, LogFormat, read_session_logs
from searchtrail.storage.outputs import REPORT_FORMATS, write_table
from searchtrail.storage.versioned import ChangeId

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(start_session(arguments.master), arguments)


def _run_analyze(spark: SparkSession, arguments: Arguments) -> None:
    """Write the error, session, card and daily reports, and print the first rows of each."""
    target = CardTarget(
        arguments.field or DEFAULT_TARGET.fields,
        dict(arguments.spelling or DEFAULT_TARGET.spellings),
    )
    reports = analysis.analyze_logs(
        spark,
        arguments.logs,
        arguments.output,
        log_format=_log_format(arguments),
        target=target,
        file_format=arguments.format,
    )
    sorted_reports = reports._replace(daily_opens=reports.daily_opens.orderBy("row_no"))
    for name, report in sorted_reports._asdict().items():
        print(f"{arguments.output}/{name}")
        report.show(truncate=False)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the six flat event tables."""
    tables = loads.load_event_tables(_read_sessions(spark, arguments), arguments.output)
    write_table(loads.load_manifest(tables), arguments.output, "manifest")


def _run_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Write the logs as archive tables for use with the `query` command."""
    archiving.archive_logs(_read_sessions(spark, arguments), arguments.output)


def _run_nest(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the nested sessions table."""
    loads.load_nested_sessions(_read_sessions(spark, arguments), arguments.output)


def _run_load_new(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load new files into the nested sessions table."""
    store = SessionStore(spark, arguments.output)
    count = store.load_folder(arguments.logs, dt.date.today(), _log_format(arguments))
    print(f"{count} new files")


def _run_merge(spark: SparkSession, arguments: Arguments) -> None:
    """Idempotently merge a log delivery into the daily opens table."""
    counts = daily_opens(_read_sessions(spark, arguments))
    DailyOpensTable(spark, arguments.output).add(counts, ChangeId(arguments.delivery))


def _run_quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the quarantine table of lines with parse errors."""
    loads.quarantine_bad_lines(_read_sessions(spark, arguments), arguments.output)


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the logs into a few UTF-8 files per day."""
    days = compaction.compact_logs(
        _read_sessions(spark, arguments), arguments.output, arguments.marker
    )
    days.orderBy("session_date").show()


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a folder of tables."""
    query = QUERIES[arguments.name]
    if arguments.output and "output" in inspect.signature(query).parameters:
        query = partial(query, output=f"{arguments.output}/{arguments.name}_products")
    result = query(spark, arguments.tables)
    if arguments.output:
        result = write_table(result, arguments.output, arguments.name)
    result.show(truncate=60)


def _read_sessions(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_session_logs(spark, arguments.logs, _log_format(arguments))


def _log_format(arguments: Arguments) -> LogFormat:
    return LogFormat(
        arguments.marker,
        arguments.encoding,
        arguments.skip_bom,
        arguments.ids_from_path,
    )


def _parse_named_spelling(text: str) -> tuple[str, str]:
    name, separator, spelling = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=TEXT, got {text!r}")
    return name, spelling


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchtrail", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_log_command(
        name: str, handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("logs", help="folder or glob of log files")
        subparser.add_argument("output", help="folder to write into")
        subparser.add_argument("--encoding", default=DEFAULT_FORMAT.encoding)
        subparser.add_argument(
            "--marker", default=DEFAULT_FORMAT.marker, help="begins a session"
        )
        subparser.add_argument(
            "--skip-bom", action="store_true", help="ignore byte order marks"
        )
        subparser.add_argument(
            "--ids-from-path",
            action="store_true",
            help="tell files apart by path, not by name",
        )
        return subparser

    analyze = add_log_command("analyze", _run_analyze)
    analyze.add_argument("--format", choices=REPORT_FORMATS, default="csv")
    analyze.add_argument(
        "--field", action="append", help="card field to search; repeatable"
    )
    analyze.add_argument(
        "--spelling",
        action="append",
        type=_parse_named_spelling,
        metavar="NAME=TEXT",
        help="text to look for in those fields; repeatable",
    )
    add_log_command("load", _load)
    add_log_command("archive", _run_archive)
    add_log_command("nest", _run_nest)
    add_log_command("load-new", _run_load_new)
    add_log_command("merge", _run_merge).add_argument(
        "delivery", help="a name unique to this delivery"
    )
    add_log_command("quarantine", _run_quarantine)
    add_log_command("compact", _run_compact)

    query = add_command("query", _run_query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("tables", help="folder of input tables")
    query.add_argument(
        "--output", help="folder for the result and any models or tables it stores"
    )
    return parser
