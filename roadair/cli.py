"""Command-line interface. Options can be set in a TOML file; command-line flags take precedence."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadair.functions.indices import AqiBand
from roadair.models import features, linear
from roadair.monitoring import log
from roadair.operators.cleansing import CleaningRules
from roadair.operators.requests import GRID_STEPS
from roadair.plans import (
    analysis,
    archive,
    incremental,
    land,
    rebuild,
    refresh,
    training,
)
from roadair.queries.index import all_queries
from roadair.schemas import TRAFFIC_SCENARIO
from roadair.session import build_session, create_small_dataframe
from roadair.sources import catalog, filesystem, store
from roadair.sources.inputs import read_input, stream_input
from roadair.sources.landing import LandingZone, LandingLayout
from roadair.streaming.monitors import MONITORS, AqiScoring
from roadair.streaming.tables import maintain_warehouse


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "inputs": {"help": "folder of the input tables"},
    "landing": {"help": "landing folder"},
    "archive": {"help": "Parquet table of older landed files"},
    "earlier": {"help": "an older archive to take over"},
    "silver": {"help": "folder of the silver tables"},
    "gold": {"help": "folder of the gold table"},
    "model": {"help": "folder of the saved model"},
    "output": {"help": "folder under which results are written as Parquet"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "database": {"default": catalog.DATABASE, "help": "catalog database"},
    "table": {"default": catalog.GOLD_TABLE, "help": "catalog name of gold"},
    "database_folder": {"help": "location of the database, if it has to be created"},
    "grid_steps": {
        "type": int,
        "default": GRID_STEPS,
        "help": "probe grid steps per side",
    },
    "strict": {"action": "store_true", "help": "fail if any run cannot land"},
    "infer_fields": {
        "action": "store_true",
        "help": "also store added members as columns",
    },
    "since": {
        "type": _parse_timestamp,
        "help": "only files that arrived after this time (UTC)",
    },
    "as_of": {
        "type": _parse_timestamp,
        "help": "the present (UTC), for queries that look from it",
    },
    "every": {"help": "keep running at this interval, like '5 minutes'"},
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "test_share": {
        "type": float,
        "default": features.TEST_FRACTION,
        "help": "share held out",
    },
    "seed": {"type": int, "default": features.SPLIT_SEED, "help": "seed of the split"},
    "situations": {"help": "Parquet table of traffic situations"},
    "speed": {"type": float, "help": "speed in km/h"},
    "congestion": {"type": float, "help": "congestion index, 0 to 1"},
    "hour": {"type": int, "help": "hour of day"},
    "rush_hour": {"action": "store_true", "help": "it is rush hour"},
    "rows": {"type": int, "default": 20, "help": "rows to show"},
    "master": {"help": "Spark master; leave out under spark-submit"},
    "log_level": {"default": "INFO", "help": "least level to log"},
    "log_file": {"help": "also append the log to this local file"},
}
POSITIONALS = {
    "name": {"help": "a query from 'roadair list'"},
    "statement": {"help": "Spark SQL"},
    "view": {"choices": list(MONITORS)},
}
COMMON_OPTIONS = "master log_level log_file"

# Supported config file sections and their defaults.
CONFIG_SECTIONS = {"rules": CleaningRules(), "layout": LandingLayout(), "spark": {}}


def _get_landing(spark: SparkSession, args: Namespace) -> LandingZone:
    return LandingZone(spark, args.landing, args.layout)


def _get_warehouse(spark: SparkSession, args: Namespace) -> store.Warehouse:
    return store.Warehouse.at(spark, args.silver, args.gold)


def _write_or_show(df: DataFrame, name: str, args: Namespace) -> None:
    if args.output:
        store.overwrite_table(df, args.output, name)
    else:
        df.show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Land both feeds, rebuild silver and gold, and register gold in the catalog."""
    settings = {
        field.name: getattr(args, field.name) for field in fields(refresh.Settings)
    }
    log.info("%s is ready", refresh.refresh(spark, refresh.Settings(**settings)))


def _land_air(spark: SparkSession, args: Namespace) -> None:
    """Land the captured air quality runs and report record counts by run and location."""
    tables = (
        read_input(spark, args.inputs, name) for name in ("areas", "sites", "air_pages")
    )
    _write_or_show(
        land.land_air_runs(*tables, _get_landing(spark, args)).counts,
        "air_counts",
        args,
    )


def _land_traffic(spark: SparkSession, args: Namespace) -> None:
    """Land the captured traffic runs and report record counts."""
    tables = (
        read_input(spark, args.inputs, name) for name in ("areas", "flow_responses")
    )
    report = land.land_traffic_runs(*tables, _get_landing(spark, args), args.grid_steps)
    _write_or_show(report.counts, "traffic_counts", args)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Land any captured runs, then compact the landing folder into an archive table."""
    paths = (args.inputs, args.landing, args.archive, args.earlier)
    archive.land_and_archive(spark, *paths, args.layout, args.grid_steps)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from a landing folder, an archive or both."""
    paths = (args.landing, args.silver, args.gold, args.archive)
    rebuild.rebuild_tables(spark, *paths, args.rules, args.layout, args.infer_fields)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge landed files into silver and gold, rewriting only the affected date partitions."""
    landing = _get_landing(spark, args)
    files_df = landing.read_since(args.since) if args.since else landing.read()
    incremental.apply_landed_files(files_df, _get_warehouse(spark, args), args.rules)
    if args.infer_fields:
        rebuild.write_wide_silver(_get_warehouse(spark, args))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run update as a streaming job that tracks processed files in a checkpoint."""
    files_df = _get_landing(spark, args).stream(args.files_per_batch)
    warehouse = _get_warehouse(spark, args)
    maintain_warehouse(
        files_df, warehouse, args.checkpoint, args.rules, args.every
    ).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Update a live view as files are added to the record tables."""
    monitor_cls, tables = MONITORS[args.view]
    job = monitor_cls(
        spark, filesystem.join(args.output, args.view), args.every, args.rules
    )
    streams = [
        stream_input(spark, args.inputs, name, args.files_per_batch) for name in tables
    ]
    query = (
        job.start(*streams, args.model)
        if monitor_cls is AqiScoring
        else job.start(*streams)
    )
    query.awaitTermination()
    job.result().show(args.rows, truncate=False)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the gold table in the catalog."""
    gold = store.gold_table(spark, args.gold)
    catalog.register_table(gold, args.database, args.table, args.database_folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Register the gold table and run a SQL statement."""
    _register(spark, args)
    _write_or_show(spark.sql(args.statement), "sql", args)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the linear model."""
    training.train(spark, args.gold, args.model, args.test_share, args.seed).show()


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Print the saved model's AQI prediction for a single traffic scenario."""
    row = (args.speed, args.congestion, args.rush_hour, args.hour)
    model = linear.LinearModel.load(spark, args.model)
    print(
        linear.score(create_small_dataframe(spark, [row], TRAFFIC_SCENARIO), model)
        .first()
        .predicted_aqi
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict AQI for a table of traffic scenarios with the saved model."""
    model = linear.LinearModel.load(spark, args.model)
    _write_or_show(
        linear.score(spark.read.parquet(args.situations), model), "predictions", args
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Save the summary statistics, chart data and model."""
    analysis.analyse(spark, args.gold, args.output, args.model).show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on the input tables."""
    kwargs = {"as_of": args.as_of} if args.as_of else {}
    _write_or_show(
        all_queries()[args.name](spark, args.inputs, **kwargs), args.name, args
    )


class Command(NamedTuple):
    """A subcommand's handler, option names and positional argument name, if any."""

    run: Callable[[SparkSession, Namespace], None]
    required: str
    optional: str = ""
    positional: str = ""


_CATALOG_OPTIONS = "database table database_folder"
COMMANDS = {
    "refresh": Command(
        _refresh,
        "inputs landing silver gold",
        f"archive grid_steps strict infer_fields {_CATALOG_OPTIONS}",
    ),
    "land-air": Command(_land_air, "inputs landing", "output rows"),
    "land-traffic": Command(_land_traffic, "inputs landing", "grid_steps output rows"),
    "archive": Command(_archive, "landing archive", "inputs earlier grid_steps"),
    "rebuild": Command(_rebuild, "silver gold", "landing archive infer_fields"),
    "update": Command(_update, "landing silver gold", "since infer_fields"),
    "follow": Command(
        _follow, "landing silver gold checkpoint", "every files_per_batch"
    ),
    "monitor": Command(
        _monitor, "inputs output", "model every files_per_batch rows", "view"
    ),
    "register": Command(_register, "gold", _CATALOG_OPTIONS),
    "sql": Command(_sql, "gold", f"output rows {_CATALOG_OPTIONS}", "statement"),
    "train": Command(_train, "gold model", "test_share seed"),
    "predict": Command(_predict, "model speed congestion hour", "rush_hour"),
    "score": Command(_score, "model situations", "output rows"),
    "analyse": Command(_analyse, "gold output model"),
    "query": Command(_query, "inputs", "as_of output rows", "name"),
}


def _option_to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _read_config(path: str) -> dict:
    """Load values for `OPTIONS` and `CONFIG_SECTIONS` from a TOML file."""
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if unknown_keys := set(config) - {*OPTIONS, *CONFIG_SECTIONS}:
            raise ValueError(f"unknown settings {sorted(unknown_keys)}")
        rules = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.get("rules", {}).items()
        }
        if "aqi_bands" in rules:
            rules["aqi_bands"] = tuple(AqiBand(**band) for band in rules["aqi_bands"])
        layout = LandingLayout(**config.get("layout", {}))
        return {**config, "rules": CleaningRules(**rules), "layout": layout}
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its options, using `--config` values as defaults."""
    config_parser = argparse.ArgumentParser(
        prog="roadair", add_help=False, allow_abbrev=False
    )
    config_parser.add_argument(
        "--config", type=_read_config, default={}, help="TOML file of options"
    )
    config = config_parser.parse_known_args(argv)[0].config

    parser = argparse.ArgumentParser(
        prog="roadair", description=__doc__, parents=[config_parser]
    )
    parser.set_defaults(
        **{name: config.get(name, default) for name, default in CONFIG_SECTIONS.items()}
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[config_parser]
        )
        if command.positional:
            subparser.add_argument(
                command.positional, **POSITIONALS[command.positional]
            )
        for option in f"{command.required} {command.optional} {COMMON_OPTIONS}".split():
            is_required = option in command.required.split()
            overrides = (
                {"default": config[option]}
                if option in config
                else {"required": is_required}
            )
            subparser.add_argument(
                _option_to_flag(option), **{**OPTIONS[option], **overrides}
            )
    subparsers.add_parser("list", help="List the ready-made queries.")

    args = parser.parse_args(argv)
    if conflict := _find_option_conflict(args):
        parser.error(conflict)
    return args


def _find_option_conflict(args: Namespace) -> str | None:
    if args.command == "monitor" and args.view == "scoring" and not args.model:
        return "scoring needs --model"
    if args.command == "query":
        query = all_queries().get(args.name)
        if query is None:
            return f"no query named {args.name}; see 'roadair list'"
        if args.as_of and "as_of" not in inspect.signature(query).parameters:
            return f"{args.name} takes no --as-of"
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0

    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    log.setLevel(args.log_level.upper())
    try:
        COMMANDS[args.command].run(build_session(args.master, args.spark), args)
    except Exception as error:
        log.exception("%s stopped: %s", args.command, error)
        return 1
    return 0
