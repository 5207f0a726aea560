"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ringbook.errors import RingbookError
from ringbook.jobs import (
    admissions,
    callbacks,
    erasure,
    maintenance,
    replay,
    runs,
    sync,
)
from ringbook.plans.catalog import get_named_queries
from ringbook.session import build_session
from ringbook.sources import recordings
from ringbook.sources.database import Database
from ringbook.sources.inputs import InputTables
from ringbook.sources.sql import get_table_readers, run_statement
from ringbook.sources.store import LEDGER_TABLE, Store
from ringbook.sources.table import Table
from ringbook.streaming import ingest, ledger, monitors

STREAMING_JOBS = {
    job.name: job
    for job in (
        ledger.CallbackStream,
        ledger.AckStream,
        ledger.ChangeStream,
        ingest.RequestIngest,
        monitors.TrafficCountMonitor,
        monitors.UnansweredRateMonitor,
        monitors.UnfinishedCallMonitor,
        monitors.CallerBurstMonitor,
        monitors.PhoneStateMonitor,
    )
}

CHANGE_OPERATIONS = {
    "append": maintenance.append_rows,
    "insert-missing": maintenance.insert_missing,
    "update": maintenance.update_rows,
    "delete": maintenance.delete_rows,
}

type Option = tuple[str, dict]
type Action = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Action, tuple[Option, ...]]] = {}


def _option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


_DATA_OPTION = _option("--data", "folder of input tables", required=True)
_STORE_OPTION = _option(
    "--store", "folder in which the jobs keep their tables", required=True
)
_DATE_OPTION = _option(
    "--date", "the run date, as YYYY-MM-DD", required=True, type=date.fromisoformat
)
_DATES_OPTION = _option(
    "--date", "one or more dates", required=True, type=date.fromisoformat, nargs="+"
)
_DATE_FILTER_OPTION = _option(
    "--date", "only these dates", type=date.fromisoformat, nargs="+"
)
_ORIGIN_OPTION = _option("--origin", "the number that calls come from", required=True)
_OUT_OPTION = _option(
    "--out", "new folder for the result as Parquet; without it the first rows are shown"
)
_DATABASE_OPTIONS = (
    _option("--url", "JDBC address of the case database", required=True),
    _option("--schema", "database schema that holds the tables"),
    _option(
        "--properties",
        "JSON file of JDBC properties, such as user and password",
        type=Path,
    ),
    _option(
        "--alias",
        "the database's own name for a table",
        nargs=2,
        metavar=("TABLE", "NAME"),
        action="append",
    ),
    _option(
        "--connections",
        "connections to open at once",
        type=int,
        default=Database.connections,
    ),
)


def _register_command(name: str, *options: Option) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        _COMMANDS[name] = action, options
        return action

    return register


@_register_command("load", _DATA_OPTION, _STORE_OPTION)
def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Validate the calls input table and load it as the store's ledger."""
    maintenance.load_ledger(
        Store(spark, args.store), InputTables(spark, args.data).as_stored("calls")
    )


@_register_command(
    "morning",
    _DATA_OPTION,
    _STORE_OPTION,
    _DATE_OPTION,
    _ORIGIN_OPTION,
    _option(
        "--strict",
        "stop on an incomplete row instead of quarantining it",
        action="store_true",
    ),
)
def _cmd_morning(spark: SparkSession, args: Namespace) -> None:
    """Plan, log and dispatch a day's calls, and record the provider's response."""
    store = Store(spark, args.store)
    inputs = InputTables(spark, args.data)
    print(
        runs.run_morning(
            store, inputs, inputs["responses"], args.date, args.origin, args.strict
        )
    )


@_register_command(
    "afternoon", _DATA_OPTION, _STORE_OPTION, _DATES_OPTION, _ORIGIN_OPTION
)
def _cmd_afternoon(spark: SparkSession, args: Namespace) -> None:
    """Retry the calls that did not complete, and record the provider's response."""
    responses = InputTables(spark, args.data)["responses"]
    print(
        runs.run_afternoon(Store(spark, args.store), responses, args.date, args.origin)
    )


@_register_command(
    "requests",
    _DATA_OPTION,
    _STORE_OPTION,
    _option("--audio-url", "address of the recordings", required=True),
)
def _cmd_requests(spark: SparkSession, args: Namespace) -> None:
    """Route the call events in the raw web log and write them to the ledger."""
    store = Store(spark, args.store)
    inputs = InputTables(spark, args.data)
    callbacks.handle_requests(
        store, inputs["requests"], inputs["audio_files"], args.audio_url
    )


@_register_command(
    "stream",
    _option("name", "the stream job", choices=STREAMING_JOBS),
    _STORE_OPTION,
    _option("--inbox", "folder in which Parquet files arrive", required=True),
    _option(
        "--interval", "keep running, with a batch every so often, such as '5 minutes'"
    ),
    _option("--files-per-batch", "the most files to take in one batch", type=int),
    _option("--recordings", "folder of recordings, for the stream callbacks"),
    _option("--audio-url", "address of the recordings, for the stream callbacks"),
)
def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files in an inbox directory, resuming from the last checkpoint."""
    job_cls, job_args = STREAMING_JOBS[args.name], ()
    if job_cls is ledger.CallbackStream:
        if not (args.recordings and args.audio_url):
            raise RingbookError(
                "the stream callbacks needs --recordings and --audio-url"
            )
        job_args = recordings.list_files(spark, args.recordings), args.audio_url
    job_cls(Store(spark, args.store), *job_args).watch(
        args.inbox, args.files_per_batch, args.interval
    )


@_register_command(
    "replay",
    _DATA_OPTION,
    _STORE_OPTION,
    _DATE_OPTION,
    _ORIGIN_OPTION,
    _option(
        "--attempt",
        "under one name, a stopped replay starts again and a finished one does not",
        default="first",
    ),
)
def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one day of the ledger from the case tables and the logs."""
    store = Store(spark, args.store)
    inputs = InputTables(spark, args.data)
    replay.replay_day(store, inputs, args.date, args.origin, args.attempt)


@_register_command(
    "catch-up",
    _DATA_OPTION,
    _STORE_OPTION,
    _option(
        "--attempt",
        "under one name, a stopped job starts again and a finished one does not",
        required=True,
    ),
)
def _cmd_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Apply all logged responses and events to a partially updated ledger."""
    store = Store(spark, args.store)
    inputs = InputTables(spark, args.data)
    store.attempt(
        f"catch_up_{args.attempt}",
        store.ledger.read(),
        lambda calls: replay.catch_up(store, calls, inputs),
    )


@_register_command("merge", _DATA_OPTION, _STORE_OPTION)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed (inserts, updates and deletes) into the ledger."""
    maintenance.merge_changes(
        Store(spark, args.store), InputTables(spark, args.data)["ledger_changes"]
    )


@_register_command(
    "change",
    _option("how", "the kind of change; all go by uuid", choices=CHANGE_OPERATIONS),
    _option("table", "a table of the store, such as ledger"),
    _STORE_OPTION,
    _option(
        "--rows",
        "Parquet file or folder of the rows to add, the values to set or the uuids",
        required=True,
    ),
    _OUT_OPTION,
)
def _cmd_change(spark: SparkSession, args: Namespace) -> None:
    """Append, insert, update or delete rows in any stored table, and report the result."""
    report = CHANGE_OPERATIONS[args.how](
        Store(spark, args.store), spark.read.parquet(args.rows), args.table
    )
    if isinstance(report, DataFrame):
        _write_or_show(report, args)
    else:
        print(report)


@_register_command(
    "compact",
    _option("table", "a table of the store"),
    _STORE_OPTION,
    _DATE_FILTER_OPTION,
)
def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's pending amendments and compact it into fewer files."""
    store = Store(spark, args.store)
    maintenance.compact(
        store.ledger if args.table == LEDGER_TABLE else store.stored(args.table),
        args.date,
    )


@_register_command("erase", _DATA_OPTION, _STORE_OPTION, _OUT_OPTION)
def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the case table, ledger and logs with non-consenting carers' phone numbers removed."""
    _write_or_show(
        erasure.erase_withdrawn_patients(
            Store(spark, args.store), InputTables(spark, args.data)
        ),
        args,
    )


@_register_command(
    "drop-column",
    _option("table", "a table of the store"),
    _option("column", "the column"),
    _STORE_OPTION,
)
def _cmd_drop_column(spark: SparkSession, args: Namespace) -> None:
    """Drop a column, if it exists, by rewriting the table."""
    maintenance.drop_column(Store(spark, args.store).stored(args.table), args.column)


@_register_command(
    "recover",
    _option("table", "a table of the store, such as ledger or quarantine/plan"),
    _STORE_OPTION,
)
def _cmd_recover(spark: SparkSession, args: Namespace) -> None:
    """Complete a write that was interrupted during commit. The table must not be in use by any job."""
    Table(spark, Store(spark, args.store).path(*args.table.split("/"))).recover()


@_register_command(
    "forms",
    _option("table", "name of the typed table"),
    _DATA_OPTION,
    _STORE_OPTION,
    _option(
        "--key", "the table's key", choices=admissions.CONSTRAINTS_BY_KEY, default="pid"
    ),
    _OUT_OPTION,
)
def _cmd_forms(spark: SparkSession, args: Namespace) -> None:
    """Build a typed table of admission forms from the data dictionary, and output its column profile."""
    store = Store(spark, args.store)
    inputs = InputTables(spark, args.data)
    forms = inputs["enrollments"]
    _write_or_show(
        admissions.build_table(
            store, args.table, inputs["data_dictionary"], forms, args.key
        ),
        args,
    )


@_register_command(
    "recordings", _option("folder", "folder of recordings"), _STORE_OPTION, _OUT_OPTION
)
def _cmd_recordings(spark: SparkSession, args: Namespace) -> None:
    """Scan the recordings directory into the store's catalogue."""
    _write_or_show(
        recordings.store_catalogue(Store(spark, args.store), args.folder), args
    )


@_register_command("pull", _STORE_OPTION, _DATE_FILTER_OPTION, *_DATABASE_OPTIONS)
def _cmd_pull(spark: SparkSession, args: Namespace) -> None:
    """Copy the case tables and the ledger from the database into the store."""
    sync.pull(
        Store(spark, args.store), _create_database_client(spark, args), dates=args.date
    )


@_register_command("push", _STORE_OPTION, *_DATABASE_OPTIONS)
def _cmd_push(spark: SparkSession, args: Namespace) -> None:
    """Write ledger values changed since the last sync back to the database."""
    sync.push(Store(spark, args.store), _create_database_client(spark, args))


@_register_command(
    "query",
    _option(
        "name",
        "a named query; the command list shows them",
        choices=get_named_queries(),
        metavar="NAME",
    ),
    _DATA_OPTION,
    _option(
        "--date", "the run date, for the queries that have one", type=date.fromisoformat
    ),
    _OUT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query. Input tables are never modified."""
    query = get_named_queries()[args.name]
    if args.date and "run_date" not in inspect.signature(query).parameters:
        raise RingbookError(f"{args.name} takes no date")
    _write_or_show(
        query(spark, args.data, **({"run_date": args.date} if args.date else {})), args
    )


@_register_command(
    "sql",
    _option("--data", "folder of input tables"),
    _option("--store", "folder in which the jobs keep their tables"),
    _option("--file", "file with the statement; it wins over --text", type=Path),
    _option("--text", "the statement"),
    _option(
        "--set",
        "a value for a :NAME marker",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
    ),
    _OUT_OPTION,
)
def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the input tables and the current state of the store's tables."""
    readers = get_table_readers(
        args.data and InputTables(spark, args.data),
        args.store and Store(spark, args.store),
    )
    _write_or_show(
        run_statement(spark, readers, args.file, args.text, dict(args.set or ())), args
    )


def _create_database_client(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(
        spark,
        args.url,
        args.schema,
        properties,
        args.connections,
        dict(args.alias or ()),
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out, mode="errorifexists")
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ringbook", description="Plan, record and analyse reminder calls."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    subparsers.add_parser("list", help="Show the named queries and what each is for.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, or 1 if the job raised a ``RingbookError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringbook").setLevel(logging.INFO)
    action, _ = _COMMANDS[args.command]
    try:
        action(
            SparkSession.getActiveSession()
            or build_session(f"ringbook {args.command}"),
            args,
        )
    except RingbookError as error:
        print(f"ringbook {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
