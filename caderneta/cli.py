"""Command-line interface: one subcommand per job, plus ``query`` to run any individual query."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from caderneta.models.books import Books
from caderneta.plans import build, daily, load, notify
from caderneta.plans.report import ReportOptions, publish_report
from caderneta.report.hints import write_hints
from caderneta.session import create_session
from caderneta.sources.exports import read_exports
from caderneta.sources.settings import read_settings, read_settings_file
from caderneta.sources.tables import TAB_COLUMNS
from caderneta.sources.warehouse import Warehouse

_QUERY_PACKAGES = (
    "ingest",
    "models",
    "report",
    "analytics",
    "learning",
    "streaming",
    "plans",
)

_OPTIONS = {
    "warehouse": {"help": "folder of the published tables"},
    "database": {"help": "catalog database that gets a view of each published table"},
    "csv": {"help": f"folder with the CSV subfolders {', '.join(TAB_COLUMNS)}"},
    "data": {"help": "folder with the input tables as <table>.parquet"},
    "date": {
        "type": date.fromisoformat,
        "help": "report date, or a learned model's cutoff (default: today)",
    },
    "models": {
        "nargs": "+",
        "choices": list(build.MODELS),
        "default": list(build.MODELS),
        "metavar": "MODEL",
    },
    "settings": {
        "help": "the business's JSON settings file; with it the report is also rendered as an e-mail"
    },
    "interval": {
        "help": "keep a stream running and look for new files this often, such as '1 minute'"
    },
    "output": {
        "help": "new folder to write the result to as Parquet, instead of showing its first rows"
    },
}


def query_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name. Each takes a Spark session and a data directory."""
    modules = [
        import_module(f"caderneta.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Replace one business's raw tables from folders of CSV files."""
    load.load_csv_folders(warehouse, _csv_folders(arguments))
    return load.summarize_loaded_columns(warehouse)


def _load_sheets(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Load the latest sheet exports of all businesses."""
    load.load_sheets(warehouse, read_exports(warehouse.spark, arguments.data))
    return load.summarize_loaded_sheets(warehouse)


def _build(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Publish all staging models and marts, or the named ones, from the loaded raw tables."""
    build.build(Books(warehouse.read), warehouse, arguments.date, arguments.models)
    return build.summarize_models(warehouse, arguments.models)


def _report(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Write the day's report from the published models and log it."""
    return publish_report(warehouse, _report_options(warehouse.spark, arguments))


def _daily(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Load, build and report for one business."""
    daily.run_daily(
        warehouse, _csv_folders(arguments), _report_options(warehouse.spark, arguments)
    )
    return daily.summarize_run(warehouse)


def _daily_all(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Load, build and report for all businesses."""
    settings = read_settings(warehouse.spark, arguments.data)
    options = ReportOptions(arguments.date, datetime.now(), write_hints, settings)
    daily.run_all_businesses(
        warehouse, read_exports(warehouse.spark, arguments.data), options
    )
    return daily.summarize_businesses(warehouse, settings)


def _notify(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Queue the stored alerts as chat texts, named by --data for many businesses or by --settings for one."""
    if arguments.data:
        return notify.queue_alerts(
            warehouse, read_settings(warehouse.spark, arguments.data)
        )
    if arguments.settings:
        return notify.queue_alerts(
            warehouse, read_settings_file(warehouse.spark, arguments.settings)
        )
    raise SystemExit("notify needs --data or --settings")


def _query(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    """Run one query, analysis, learned model or stream."""
    function = query_functions()[arguments.name]
    available_kwargs = {
        "report_date": arguments.date,
        "cutoff": arguments.date,
        "warehouse_dir": warehouse.root,
        "interval": arguments.interval,
    }
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(function).parameters
    }
    return function(warehouse.spark, arguments.data, **kwargs)


def _csv_folders(arguments: Namespace) -> dict[str, str]:
    return {tab: f"{arguments.csv}/{tab}" for tab in TAB_COLUMNS}


def _report_options(spark: SparkSession, arguments: Namespace) -> ReportOptions:
    settings = (
        read_settings_file(spark, arguments.settings) if arguments.settings else None
    )
    return ReportOptions(arguments.date, datetime.now(), write_hints, settings)


# Subcommand name -> (handler, required options, optional options).
_COMMANDS = {
    "load": (_load, ("warehouse", "csv"), ("database",)),
    "load-sheets": (_load_sheets, ("warehouse", "data"), ("database",)),
    "build": (_build, ("warehouse",), ("date", "models", "database")),
    "report": (_report, ("warehouse",), ("date", "settings", "database")),
    "daily": (_daily, ("warehouse", "csv"), ("date", "settings", "database")),
    "daily-all": (_daily_all, ("warehouse", "data"), ("date", "database")),
    "notify": (_notify, ("warehouse",), ("data", "settings", "database")),
    "query": (_query, ("data",), ("date", "warehouse", "interval")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="caderneta", description="Customer and sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if handler is _query:
            subparser.add_argument(
                "name",
                choices=sorted(query_functions()),
                metavar="NAME",
                help="%(choices)s",
            )
        for option in (*required, *optional, "output"):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        subparser.set_defaults(run=handler, date=date.today(), database=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and show its result or write it as Parquet."""
    arguments = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        spark or create_session(), arguments.warehouse, arguments.database
    )
    result = arguments.run(warehouse, arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60, vertical=len(result.columns) > 12)
