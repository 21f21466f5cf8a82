"""Command-line interface with one subcommand per job. Each prints the metrics that its job reports."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pedalcover.config import (
    MODEL_YEAR,
    Assumptions,
    BoundingBox,
    CrashScope,
    FileNames,
    ScoringRules,
    Tariff,
)
from pedalcover.jobs import (
    amendments,
    claims,
    explore,
    full_run,
    ingest,
    preprocess,
    pricing,
    repair,
    sales,
    scoring,
)
from pedalcover.jobs.compaction import compact_table
from pedalcover.jobs.layout import Output
from pedalcover.ml import ride_models
from pedalcover.ml.classifiers import BOOSTED, LOGISTIC
from pedalcover.ml.station_hours import train_station_hours
from pedalcover.ml.tariff import train_tariff
from pedalcover.operators.portfolio import count_months_covered
from pedalcover.operators.staging import releasing_working_folders
from pedalcover.plans.catalog import QUERIES
from pedalcover.plans.study import Study
from pedalcover.session import build_session
from pedalcover.sources.schemas import TRIP_COLUMNS
from pedalcover.sources.store import Snapshot, TableStore
from pedalcover.sources.tables import read_table, stream_table
from pedalcover.streaming import counts, exposure, matches, quotes

_STREAMS = ("quotes", "departures", "multipliers", "exposure", "matches", "ledger")

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--landing": {"required": True, "help": "folder of landed ZIP and CSV files"},
    "--output": {"required": True, "help": "folder in which jobs save their tables"},
    "--data": {
        "help": "folder of NAME.parquet input tables (default: the tables ingested into --output)"
    },
    "--year": {"type": int, "default": MODEL_YEAR, "help": "the model year"},
    "--columns": {
        "nargs": "+",
        "default": TRIP_COLUMNS,
        "choices": TRIP_COLUMNS,
        "metavar": "NAME",
    },
    "--first-member-only": {
        "action": "store_true",
        "help": "ignore an archive's further members",
    },
    "--months": {
        "type": int,
        "help": "months that the trips cover (default: their archives)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a rider type that the model lacks",
    },
    "--partner-rate": {
        "type": float,
        "default": Assumptions.partner_rate,
        "help": "the operator's share of premiums",
    },
    "--every": {"help": "keep running, with a batch so often, such as '1 minute'"},
    "--to": {
        "help": "write the rows to this new Parquet folder instead of printing the first ones"
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "a name from the list below",
    },
    "stream": {"choices": _STREAMS},
    "model": {"choices": (LOGISTIC, BOOSTED, "claims", "tariff", "station-hours")},
    "store": {"help": "a job's folder below --output, such as station_risk"},
    "table": {"help": "a table of that store"},
}
_SCOPE_ARGUMENTS = ("--year", BoundingBox)


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a CLI command."""

    spark: SparkSession
    args: argparse.Namespace

    def settings(self, settings_cls: type) -> Any:
        """Build a settings dataclass from the CLI options that match its field names."""
        return settings_cls(
            **{
                field.name: getattr(self.args, field.name)
                for field in fields(settings_cls)
            }
        )

    @property
    def scope(self) -> CrashScope:
        return CrashScope(self.args.year, self.settings(BoundingBox))

    @property
    def names(self) -> FileNames:
        return self.settings(FileNames)

    @property
    def data_dir(self) -> str:
        if not self.args.data:
            raise SystemExit("this command needs --data")
        return self.args.data

    def from_files(self) -> full_run.BatchPipeline:
        settings = map(self.settings, (ScoringRules, Tariff, FileNames))
        return full_run.BatchPipeline(
            self.spark, self.args.landing, self.args.output, self.scope, *settings
        )

    def saved(self, output: Output) -> Snapshot:
        return output.store(self.spark, self.args.output).latest()

    def table(self, name: str) -> DataFrame:
        """Read an input table from --data if set, otherwise from the tables ingested into --output."""
        ingested_readers = {
            "trips": lambda: ingest.read_loaded_trips(self.saved(Output.TRIPS)),
            "crashes": lambda: self.saved(Output.CRASHES).read("crashes"),
            "crash_vehicles": lambda: self.saved(Output.VEHICLES).read("vehicles"),
        }
        if name in ingested_readers and not self.args.data:
            return ingested_readers[name]()
        return read_table(self.spark, self.data_dir, name)

    def collisions(self) -> tuple[DataFrame, DataFrame]:
        return self.table("crashes"), self.table("crash_vehicles")

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to --to, or show its first rows sorted by all columns (key columns come first)."""
        if self.args.to:
            df.write.parquet(self.args.to)
        else:
            df.orderBy(*df.columns).show(200, truncate=40)


Command = Callable[[Invocation], Snapshot | list[Snapshot] | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str | type]]] = {}


def _command(name: str, *arguments: str | type) -> Callable[[Command], Command]:
    """Register a subcommand. Each argument is an _ARGUMENTS key or a settings class whose fields become options."""

    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


@_command(
    "full-run",
    "--landing",
    "--output",
    *_SCOPE_ARGUMENTS,
    ScoringRules,
    Tariff,
    Assumptions,
    FileNames,
)
def _full_run(run: Invocation) -> Snapshot:
    """Build the reports and the business case from landed files, skipping completed stages."""
    settings = map(run.settings, (ScoringRules, Tariff, Assumptions, FileNames))
    return full_run.full_run(
        run.spark, run.args.landing, run.args.output, run.scope, *settings
    )


@_command(
    "publish-reports",
    "--landing",
    "--output",
    *_SCOPE_ARGUMENTS,
    ScoringRules,
    Tariff,
    FileNames,
)
def _publish_reports(run: Invocation) -> Snapshot:
    """Build the sorted station, crash and premium reports from landed files."""
    return run.from_files().publish_reports()


@_command(
    "revise-rates",
    "--landing",
    "--output",
    *_SCOPE_ARGUMENTS,
    ScoringRules,
    Tariff,
    FileNames,
)
def _revise_rates(run: Invocation) -> Snapshot:
    """Load newly landed files, refit the model, and compare its premiums with the previous model's."""
    return run.from_files().revise_rates()


@_command(
    "ingest-trips",
    "--landing",
    "--output",
    "--year",
    "--columns",
    "--first-member-only",
    FileNames,
)
def _ingest_trips(run: Invocation) -> Snapshot:
    """Overwrite the trips table with the year's archives."""
    args = run.args
    return ingest.ingest_trips(
        run.spark,
        args.landing,
        args.output,
        args.year,
        args.columns,
        args.first_member_only,
        run.names,
    )


@_command("load-new-trips", "--landing", "--output", "--year", FileNames)
def _load_new_trips(run: Invocation) -> Snapshot:
    """Append the archives that are not loaded yet."""
    return ingest.load_new_trips(
        run.spark, run.args.landing, run.args.output, run.args.year, run.names
    )


@_command("manifest", "--landing", "--year", "--to", FileNames)
def _manifest(run: Invocation) -> None:
    """Build a manifest of the trip archives without ingesting them."""
    run.deliver(
        ingest.build_archive_manifest(
            run.spark, run.args.landing, run.args.year, run.names
        )
    )


@_command("ingest-collisions", "--landing", "--output", "--year", FileNames)
def _ingest_collisions(run: Invocation) -> list[Snapshot]:
    """Overwrite the crashes and vehicles tables with the landed exports."""
    jobs = (ingest.ingest_crashes, ingest.ingest_vehicles)
    return [
        job(run.spark, run.args.landing, run.args.output, run.args.year, run.names)
        for job in jobs
    ]


@_command("preprocess", "--data", "--output", *_SCOPE_ARGUMENTS)
def _preprocess(run: Invocation) -> list[Snapshot]:
    """Clean the crashes and derive the stations."""
    return preprocess.preprocess(
        run.table("trips"), *run.collisions(), run.args.output, run.scope
    )


@_command("explore", "--data", "--output", *_SCOPE_ARGUMENTS)
def _explore(run: Invocation) -> list[Snapshot]:
    """Save the exploratory analysis tables for trips and crashes."""
    return [
        explore.explore_trips(run.table("trips"), run.args.output),
        explore.explore_crashes(*run.collisions(), run.args.output, run.scope),
    ]


@_command("score", "--data", "--output", ScoringRules)
def _score(run: Invocation) -> list[Snapshot]:
    """Score the saved stations and save the station reports."""
    return [
        scoring.score_stations(
            run.table("trips"), run.args.output, run.settings(ScoringRules)
        ),
        scoring.report_stations(run.spark, run.args.output),
    ]


@_command("price", "--data", "--output", Tariff)
def _price(run: Invocation) -> list[Snapshot]:
    """Fit and freeze the pricing model, and save every ride's premium."""
    trips = run.table("trips")
    return [
        pricing.fit_model(trips, run.args.output, run.settings(Tariff)),
        pricing.save_premiums(trips, run.args.output),
    ]


@_command("portfolio", "--data", "--output", "--months", Assumptions)
def _portfolio(run: Invocation) -> Snapshot:
    """Aggregate the saved premiums into the annual business case."""
    months = run.args.months or count_months_covered(run.table("trips"))
    return pricing.report_portfolio(
        run.spark, run.args.output, months, run.settings(Assumptions)
    )


@_command("rate-card", "--output")
def _rate_card(run: Invocation) -> Snapshot:
    """Publish the frozen model's rate card."""
    return pricing.publish_rate_card(run.spark, run.args.output)


@_command("price-new", "--landing", "--output", "--year", "--strict", FileNames)
def _price_new(run: Invocation) -> list[Snapshot]:
    """Price newly landed archives with the frozen model."""
    args = run.args
    snapshot = ingest.ingest_trips(
        run.spark, args.landing, f"{args.output}/new", args.year, names=run.names
    )
    return [
        snapshot,
        pricing.price_new_trips(snapshot.read("trips"), args.output, args.strict),
    ]


@_command("amend", "--data", "--output")
def _amend(run: Invocation) -> Snapshot:
    """Merge amendments into the crash history, initializing it from the crashes table on the first run."""
    if not Output.CRASH_HISTORY.store(run.spark, run.args.output).exists():
        amendments.store_crash_history(run.table("crashes"), run.args.output)
    return amendments.merge_amendments(run.table("crash_amendments"), run.args.output)


@_command("refresh", "--data", "--output")
def _refresh(run: Invocation) -> Snapshot:
    """Rescore the saved stations against the amended crash history."""
    crashes = amendments.read_current_crashes(run.spark, run.args.output)
    return scoring.refresh_station_risk(
        crashes, run.table("crash_vehicles"), run.args.output
    )


@_command("claim-intake", "--data", "--output")
def _claim_intake(run: Invocation) -> Snapshot:
    """Rebuild the claim intake records."""
    tables = map(run.table, ("ride_claims", "ride_policies", "trips", "ride_tracks"))
    return claims.prefill_intake(*tables, run.args.output)


@_command("repair", "--data", "--output", BoundingBox, ScoringRules)
def _repair(run: Invocation) -> Snapshot:
    """Save one record per ride, with start and end stations that can be priced."""
    return repair.repair_trips(
        run.table("trips"),
        run.args.output,
        *map(run.settings, (BoundingBox, ScoringRules)),
    )


@_command("reconcile", "--data", "--output", "--partner-rate")
def _reconcile(run: Invocation) -> Snapshot:
    """Reconcile sold policies against the trips and the frozen model, and report the operator's share."""
    tables = map(run.table, ("ride_policies", "trips"))
    model = pricing.load_model(run.spark, run.args.output)
    return sales.reconcile_policies(
        *tables, model, run.args.output, run.args.partner_rate
    )


@_command("stream", "stream", "--data", "--output", "--every", *_SCOPE_ARGUMENTS)
def _stream(run: Invocation) -> None:
    """Run a streaming job that writes to live/STREAM. Quotes need a frozen model; exposure needs saved stations."""
    read_vehicles = partial(run.table, "crash_vehicles")
    streaming_jobs = {
        "quotes": lambda **kwargs: quotes.quote_rides(
            run.stream("trips"),
            pricing.load_model(run.spark, run.args.output),
            **kwargs,
        ),
        "departures": lambda **kwargs: counts.count_departures(
            run.stream("trips"), **kwargs
        ),
        "multipliers": lambda **kwargs: counts.track_temporal_multipliers(
            run.stream("crashes"), read_vehicles, scope=run.scope, **kwargs
        ),
        "exposure": lambda **kwargs: exposure.track_station_exposure(
            run.stream("crash_amendments"),
            *run.collisions(),
            run.saved(Output.STATIONS).read("stations"),
            arriving_vehicles=run.stream("crash_vehicles"),
            scope=run.scope,
            **kwargs,
        ),
        "matches": lambda **kwargs: matches.match_crashes_to_rides(
            run.stream("trips"),
            run.stream("crashes"),
            read_vehicles,
            scope=run.scope,
            **kwargs,
        ),
        "ledger": lambda **kwargs: counts.track_premium_ledger(
            run.stream("ride_policies"), **kwargs
        ),
    }
    folder = f"{run.args.output}/live/{run.args.stream}"
    streaming_jobs[run.args.stream](
        folder=folder, every=run.args.every
    ).awaitTermination()


@_command("train", "model", "--data", "--output")
def _train(run: Invocation) -> Snapshot:
    """Train a model and save it to models/MODEL. All but the tariff are evaluated against the formula or a baseline."""
    study = Study(run.spark, run.data_dir)
    folder = f"{run.args.output}/models/{run.args.model}"
    if run.args.model == "station-hours":
        return train_station_hours(*study.together("stations", "bike_history"), folder)
    if run.args.model == "tariff":
        return train_tariff(*study.together("priced_trips", "ride_outcomes"), folder)
    if run.args.model == "claims":
        inputs = study.together("priced_trips", "ride_outcomes", "weather_hours")
        return ride_models.train_claim_model(*inputs, folder)
    inputs = study.together("priced_trips", "stations", "bike_history")
    return ride_models.train_proximity_model(*inputs, folder, run.args.model)


@_command("query", "query", "--data", "--to")
def _query(run: Invocation) -> None:
    """Run a named query on a data folder."""
    run.deliver(QUERIES[run.args.query](run.spark, run.data_dir))


@_command("show", "store", "table", "--output", "--to")
def _show(run: Invocation) -> None:
    """Print or export a saved table."""
    run.deliver(
        TableStore(run.spark, f"{run.args.output}/{run.args.store}").read(
            run.args.table
        )
    )


@_command("compact", "store", "table", "--output")
def _compact(run: Invocation) -> Snapshot:
    """Compact a table's batches into one. The job that writes the table must not be running."""
    return compact_table(
        TableStore(run.spark, f"{run.args.output}/{run.args.store}"), run.args.table
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalcover", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            if isinstance(argument, str):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
                continue
            group = subparser.add_argument_group(
                description=argument.__doc__.splitlines()[0]
            )
            for field in fields(argument):
                flag = f"--{field.name.replace('_', '-')}"
                group.add_argument(
                    flag,
                    type=type(field.default),
                    default=field.default,
                    help="default: %(default)s",
                )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pedalcover").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_working_folders(spark):
        result = args.command(Invocation(spark, args)) or []
    for snapshot in result if isinstance(result, list) else [result]:
        summary = {
            "store": snapshot.folder,
            "tables": sorted(snapshot.tables),
            **snapshot.figures,
        }
        print(json.dumps(summary, default=str))
