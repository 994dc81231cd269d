"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from zoneflow import catalog
from zoneflow.incremental.listings import backfill_neighborhood_ids
from zoneflow.incremental.monthly import monthly_flat_prices, monthly_income_estimates
from zoneflow.models.linear import DEFAULT_SEED
from zoneflow.models.store import ModelStore
from zoneflow.plans.dashboard import run_dashboard
from zoneflow.plans.features import run_feature_export
from zoneflow.plans.formatting import run_formatting
from zoneflow.plans.refresh import STAGE_DEPENDENCIES, RefreshPipeline
from zoneflow.plans.training import run_training
from zoneflow.plans.views import ZONE_CONFIG_KEY, Views
from zoneflow.session import build_session
from zoneflow.sources.jdbc import CREDENTIAL_ENV_VARS, Database
from zoneflow.sources.raw import Deliveries, RawFiles
from zoneflow.sources.scratch import SIDE_OUTPUT_DIR_KEY
from zoneflow.sources.zone import Zone
from zoneflow.streaming.adverts import ListingSessionizer, PriceCutDetector
from zoneflow.streaming.feed import AdvertFeed
from zoneflow.streaming.monitor import ArrivalMonitor
from zoneflow.streaming.tables import start_formatting_stream, start_indicator_stream

STREAMS = (
    "listings",
    "flat-prices",
    "income-estimates",
    "price-cuts",
    "spells",
    "arrivals",
)

_SOURCES = [source.name for source in fields(Deliveries)]
_LOCATIONS = ["deliveries", *_SOURCES]

_OPTIONS = {
    "deliveries": "folder that holds listings/, income/, prices/ and lookups/",
    **{
        name: f"location of the {name}, if it is not {name}/ under --deliveries"
        for name in _SOURCES
    },
    "zone": "root of the formatted zone",
    "jdbc-url": f"database address; credentials are read from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    "jdbc-driver": "class of the JDBC driver, if the address does not tell it",
    "features": "CSV folder of the feature export",
    "models": "folder of saved models",
    "output": "folder for the job's output",
    "run-id": "name of this run; repeat it to resume after a stop",
    "tables": "folder with one <name>.parquet per raw table",
    "landing": "folder in which Parquet files of raw adverts land",
    "checkpoint": "this stream's own checkpoint folder",
    "keep": "folder in which to keep the quarantines, tables and models that the report stores",
    "interval": "time between batches, such as '10 minutes'; without it, take in what has landed and end",
}


def _database_from_args(args: Namespace) -> Database:
    return Database.at(
        args.jdbc_url, {"driver": args.jdbc_driver, **dict(args.jdbc_property)}
    )


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _resolve_source_paths(
    args: Namespace, needed: Sequence[str] = _SOURCES
) -> Deliveries:
    """Each source's own location if it is given, and otherwise its folder under ``--deliveries``."""
    usual = asdict(Deliveries.under(args.deliveries)) if args.deliveries else {}
    locations = {name: getattr(args, name) or usual.get(name) for name in _SOURCES}
    if missing := [f"--{name}" for name in needed if not locations[name]]:
        raise SystemExit(f"Give --deliveries, or else {', '.join(missing)}")
    return Deliveries(**locations)


def _format(args: Namespace) -> None:
    """Rebuild the formatted zone from the delivered files."""
    run_formatting(
        build_session(),
        _resolve_source_paths(args),
        args.zone,
        listings_by_date=args.by_date,
    ).show()


def _dashboard(args: Namespace) -> None:
    """Publish the three dashboard tables to a database."""
    run_dashboard(
        build_session(), args.zone, _database_from_args(args), args.as_text
    ).show(truncate=False)


def _features(args: Namespace) -> None:
    """Export mean sale price and mean income per neighborhood as CSV."""
    run_feature_export(build_session(), args.zone, args.features)


def _train(args: Namespace) -> None:
    """Fit, test and save the income model."""
    run_training(build_session(), args.features, args.models, args.seed)


def _refresh(args: Namespace) -> None:
    """Run all four jobs in order, keeping the stages that this run has already finished."""
    reports = _database_from_args(args) if args.jdbc_url else None
    refresh = RefreshPipeline(
        build_session(), _resolve_source_paths(args), args.output, reports, args.seed
    )
    refresh.run(args.run_id, args.stage)


def _backfill(args: Namespace) -> None:
    """Repair adverts without a neighborhood id from the office's lookup, in a zone that is stored by date."""
    spark = build_session()
    lookup = RawFiles(
        spark, _resolve_source_paths(args, ["lookups"])
    ).income_lookups.neighborhood
    repairs = backfill_neighborhood_ids(
        spark, Zone(spark, args.zone).path("listings"), lookup
    )
    repairs.groupBy().sum("row_count").toDF("repaired_rows").fillna(0).show()


def _reports(_args: Namespace) -> None:
    """List the reports."""
    for name, report in sorted(catalog.reports().items()):
        print(f"{name:34}{inspect.getdoc(report)}")


def _report(args: Namespace) -> None:
    """Run one report, and write it to a new Parquet folder or show its first rows."""
    settings = {ZONE_CONFIG_KEY: args.zone, SIDE_OUTPUT_DIR_KEY: args.keep}
    spark = build_session(
        settings={name: value for name, value in settings.items() if value}
    )
    result = catalog.reports()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stream(args: Namespace) -> None:
    """Keep a table current as advert files land."""
    spark = build_session()
    feed = AdvertFeed(spark, args.landing, args.checkpoint, args.interval)
    views = Views(RawFiles(spark, _resolve_source_paths(args, ["lookups"])))
    rent = views.raw.rent_lookups
    match args.name:
        case "listings":
            query = start_formatting_stream(feed, rent, args.output)
        case "flat-prices":
            query = start_indicator_stream(
                feed,
                monthly_flat_prices(
                    args.output, rent, views.districts, views.neighborhoods
                ),
            )
        case "income-estimates":
            model = (
                ModelStore(spark, args.models).load_latest() if args.models else None
            )
            if model is None:
                raise SystemExit(
                    "income-estimates needs --models to name a folder with a saved model"
                )
            query = start_indicator_stream(
                feed, monthly_income_estimates(spark, args.output, rent, model)
            )
        case "price-cuts":
            query = PriceCutDetector(spark, args.output).start(feed)
        case "spells":
            query = ListingSessionizer(spark, args.output).start(feed)
        case "arrivals":
            query = ArrivalMonitor(spark, args.output).start(feed, rent.neighborhood)
    query.awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="zoneflow", description="Reconciled housing tables, indicators and models."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Namespace], None], *required: str, optional: Sequence[str] = ()
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}", required=name in required, help=_OPTIONS[name]
            )
        return command

    formatting = add(_format, "zone", optional=_LOCATIONS)
    formatting.add_argument(
        "--by-date",
        action="store_true",
        help="partition adverts by date, to append to them later",
    )
    dashboard = add(_dashboard, "zone", "jdbc-url", optional=["jdbc-driver"])
    dashboard.add_argument(
        "--as-text",
        action="store_true",
        help="publish the yearly and monthly tables as text",
    )
    add(_features, "zone", "features")
    train = add(_train, "features", "models")
    refresh = add(
        _refresh, "output", "run-id", optional=[*_LOCATIONS, "jdbc-url", "jdbc-driver"]
    )
    refresh.add_argument(
        "--stage",
        choices=STAGE_DEPENDENCIES,
        help="run only this stage, even if it has finished",
    )
    for command in (dashboard, refresh):
        command.add_argument(
            "--jdbc-property",
            action="append",
            default=[],
            type=_key_and_value,
            help="a connection property, KEY=VALUE",
        )
    for command in (train, refresh):
        command.add_argument(
            "--seed",
            type=int,
            default=DEFAULT_SEED,
            help="seed of the train and test split",
        )
    add(_backfill, "zone", optional=_LOCATIONS)
    add(_reports)
    report = add(_report, "tables", optional=["zone", "output", "keep"])
    report.add_argument("name", choices=catalog.reports(), metavar="name")
    stream = add(
        _stream,
        "landing",
        "checkpoint",
        "output",
        optional=[*_LOCATIONS, "interval", "models"],
    )
    stream.add_argument("name", choices=STREAMS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zoneflow").setLevel(logging.INFO)
    args.run(args)
