"""Command-line interface with one subcommand per job, so that any scheduler can run them."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from punctual.audits.gold import reconcile
from punctual.catalog import QUERIES, Query
from punctual.operators.quality import QualityError
from punctual.plans import (
    bronze,
    corrections,
    demo,
    export,
    gold,
    publish,
    runs,
    silver,
)
from punctual.plans.double_loads import deduplicate_loads
from punctual.plans.logs import repair_logs
from punctual.plans.migration import import_warehouse
from punctual.plans.reload import reload_modified_files
from punctual.schemas import SchemaError
from punctual.session import build_session
from punctual.sources.database import Database
from punctual.sources.live import (
    LANDING_SETTING,
    get_landing_folder,
    run_sql,
    get_topic,
)
from punctual.sources.warehouse import FLIGHTS, Warehouse
from punctual.streaming import monitors
from punctual.streaming.consumer import warehouse_consumer
from punctual.streaming.watcher import POLL_INTERVAL, LandingWatcher

# Data errors, reported with a message instead of a stack trace.
_PIPELINE_ERRORS = (
    QualityError,
    SchemaError,
    bronze.MissingTarget,
    silver.FilesRefused,
)

_MONITORS = {
    "traffic": monitors.HourlyTraffic,
    "bursts": monitors.ResendBursts,
    "overdue": monitors.OverdueLoads,
}


class _UsageError(Exception):
    """Raised when an argument is found to be invalid after parsing."""


def _now() -> datetime:
    return datetime.now(UTC)


def _options(args: Namespace) -> runs.RunOptions:
    return runs.RunOptions(args.gold_mode, args.strict, args.max_files)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Process new files through bronze, silver and gold, then validate the gold tables."""
    runs.run(
        warehouse, get_landing_folder(warehouse), _now(), _options(args), args.target
    )


def _bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load new files into bronze."""
    runs.run_bronze(warehouse, get_landing_folder(warehouse), _now(), args.target)


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """Clean pending files and load them into silver."""
    runs.run_silver(warehouse, _now(), _options(args))


def _gold(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh and validate the gold tables."""
    runs.run_gold(warehouse, _now(), _options(args))


def _rebuild(warehouse: Warehouse, _args: Namespace) -> None:
    """Fully rebuild the gold tables from silver."""
    gold.rebuild(warehouse, _now())
    gold.check_keys(warehouse)


def _verify(warehouse: Warehouse, _args: Namespace) -> None:
    """Fail unless the gold tables pass their key checks and match a rebuild from silver."""
    gold.check_keys(warehouse)
    differences = reconcile(warehouse).groupBy("table_name", "status").count().collect()
    if differences:
        errors = [
            f"{count} {status} keys in {table}" for table, status, count in differences
        ]
        raise QualityError("; ".join(sorted(errors)))


def _demo(warehouse: Warehouse, _args: Namespace) -> None:
    """Run silver and gold on 500 rows of one pending file, isolated from the production tables."""
    demo.run_demo(warehouse, _now()).show()


def _reload(warehouse: Warehouse, _args: Namespace) -> None:
    """Reload files that were modified after ingestion."""
    reload_modified_files(warehouse, get_landing_folder(warehouse), _now())


def _corrections(warehouse: Warehouse, _args: Namespace) -> None:
    """Upsert new silver rows into the table holding the latest report per flight."""
    corrections.upsert_new_reports(warehouse)


def _repair_logs(warehouse: Warehouse, _args: Namespace) -> None:
    """Backfill missing log entries that can be inferred from a downstream layer."""
    repair_logs(warehouse, _now()).filter("added").show(truncate=False)


def _repair_loads(warehouse: Warehouse, _args: Namespace) -> None:
    """Deduplicate file loads, keeping the latest load of each file, and correct gold."""
    deduplicate_loads(warehouse, _now())


def _publish(warehouse: Warehouse, _args: Namespace) -> None:
    """Validate the carrier table and publish it as the data product."""
    publish.publish_product(warehouse)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the gold tables to the database in spark.punctual.jdbc.url."""
    database = Database.of_session(warehouse.spark)
    if args.changed_keys:
        export.refresh_exported(database, warehouse.silver.read(FLIGHTS), _now())
    else:
        export.export_gold(warehouse, database)


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Take over bronze and silver from the database in spark.punctual.jdbc.url."""
    import_warehouse(warehouse, Database.of_session(warehouse.spark), _now())
    _rebuild(warehouse, args)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Publish an event for each new CSV file in the landing zone."""
    watcher = LandingWatcher(
        warehouse.folder / "watcher", get_topic(warehouse), args.skip_existing
    )
    watcher.poll(
        get_landing_folder(warehouse), None if args.once else args.every
    ).awaitTermination()


def _consume(warehouse: Warehouse, args: Namespace) -> None:
    """Consume file events and run the pipeline for the referenced files."""
    options = runs.RunOptions(runs.GoldMode.FILE_LOG, args.strict)
    consumer = warehouse_consumer(warehouse, get_landing_folder(warehouse), options)
    messages = get_topic(warehouse).messages()
    consumer.start(messages, None if args.once else args.every).awaitTermination()


def _monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Process the topic backlog and report hourly traffic, resend bursts or overdue loads."""
    monitor = _MONITORS[args.finding](warehouse.folder / "monitors" / args.finding)
    stream = get_topic(warehouse).messages()
    if isinstance(monitor, monitors.OverdueLoads):
        stream = monitors.union_requests_and_loads(
            stream, warehouse.bronze.log_stream()
        )
    monitor.start(stream).awaitTermination()
    _write_or_show(monitor.report(), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    _write_or_show(run_sql(warehouse, args.statement), args)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, an audit or a model. ROOT may be a snapshot, and must be one for a replay."""
    query = QUERIES[args.name]
    parameters = _parse_parameters(query, args.parameters)
    _write_or_show(query(warehouse.spark, args.root, **parameters), args)


_OPTIONS = {
    "--landing": {"help": "folder of the CSV deliveries (default: ROOT/landing)"},
    "--target": {"help": "load only this file, given by name or by full path"},
    "--strict": {
        "action": "store_true",
        "help": "refuse whole files instead of single rows",
    },
    "--max-files": {
        "type": int,
        "help": "cap the files that silver and per-file gold take",
    },
    "--gold-mode": {"type": runs.GoldMode, "choices": list(runs.GoldMode)},
    "--changed-keys": {
        "action": "store_true",
        "help": "replace only the keys with new rows",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a setting",
    },
    "--skip-existing": {
        "action": "store_true",
        "help": "don't announce the first listing",
    },
    "--every": {"default": POLL_INTERVAL, "help": "time between micro-batches"},
    "--once": {"action": "store_true", "help": "work through what is there and end"},
    "--output": {"help": "write all rows to this new Parquet folder"},
    "--rows": {"type": int, "default": 20, "help": "rows to print without --output"},
    "finding": {"choices": list(_MONITORS)},
    "statement": {"metavar": "SQL"},
    "name": {
        "metavar": "NAME",
        "choices": list(QUERIES),
        "help": "see the command 'list'",
    },
    "parameters": {"metavar": "KEY=VALUE", "nargs": "*", "help": "such as year=2018"},
}

_COMMANDS = {
    "run": (_run, "--landing", "--target", "--strict", "--max-files", "--gold-mode"),
    "bronze": (_bronze, "--landing", "--target"),
    "silver": (_silver, "--strict", "--max-files"),
    "gold": (_gold, "--gold-mode", "--max-files"),
    "rebuild": (_rebuild,),
    "verify": (_verify,),
    "demo": (_demo,),
    "reload": (_reload, "--landing"),
    "corrections": (_corrections,),
    "repair-logs": (_repair_logs,),
    "repair-loads": (_repair_loads,),
    "publish": (_publish,),
    "export": (_export, "--changed-keys"),
    "import": (_import,),
    "watch": (_watch, "--landing", "--skip-existing", "--every", "--once"),
    "consume": (_consume, "--landing", "--strict", "--every", "--once"),
    "monitor": (_monitor, "finding", "--output", "--rows"),
    "sql": (_sql, "statement", "--landing", "--output", "--rows"),
    "query": (_query, "name", "parameters", "--landing", "--output", "--rows"),
}
# Other commands require an existing warehouse, so a mistyped ROOT isn't a silent no-op.
_ANY_FOLDER_COMMANDS = (_run, _bronze, _import, _watch, _consume, _query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "punctual", description="Run the flight warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, landing=None, **vars(runs.RunOptions()))
        subparser.add_argument("root", metavar="ROOT", help="the warehouse's folder")
        for option in [*options, "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="Name the queries and what they are for.")
    return parser


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_parameters(query: Query, pairs: Sequence[str]) -> dict[str, object]:
    """Parse KEY=VALUE pairs according to the query's type annotations."""
    annotations = inspect.get_annotations(query)
    parsers = {int: int, datetime | None: _instant}
    parameters = {}
    for pair in pairs:
        key, _, raw_value = pair.partition("=")
        try:
            parameters[key] = parsers[annotations[key]](raw_value)
        except (KeyError, ValueError):
            raise _UsageError(f"{query.__name__} doesn't take {pair}") from None
    return parameters


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a failed data check and 2 for a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("punctual").setLevel(logging.INFO)
    settings = dict(pair.partition("=")[::2] for pair in args.conf)
    if args.landing:
        settings[LANDING_SETTING] = args.landing
    warehouse = Warehouse(build_session(settings=settings), args.root)
    if args.action not in _ANY_FOLDER_COMMANDS and not warehouse.exists():
        parser.error(f"there is no warehouse at {args.root}")
    try:
        args.action(warehouse, args)
    except _UsageError as error:
        parser.error(str(error))
    except _PIPELINE_ERRORS as error:
        print(f"punctual {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0
