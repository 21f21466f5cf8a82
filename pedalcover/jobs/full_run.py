"""Resumable pipeline from a landing folder to station scores, premiums, reports and the business case."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcover.config import Assumptions, CrashScope, FileNames, ScoringRules, Tariff
from pedalcover.jobs import explore, ingest, preprocess, pricing, scoring, study_reports
from pedalcover.jobs.layout import Output
from pedalcover.operators.staging import run_concurrently
from pedalcover.sources.landing import file_name_matches, list_files
from pedalcover.sources.store import Snapshot

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A job with its output store and its dependencies (parameters and upstream stores)."""

    output: Output
    inputs: Sequence[object]
    job: Callable[[], Snapshot]


@dataclass(frozen=True)
class BatchPipeline:
    """Orchestrates the batch jobs from a landing folder to an output folder.

    Each stage reads upstream outputs and runs only if its own output is missing or stale. Rerunning
    after an interruption therefore skips completed stages and repeats the interrupted one.
    """

    spark: SparkSession
    landing_dir: str
    output_dir: str
    scope: CrashScope = CrashScope()
    rules: ScoringRules = ScoringRules()
    tariff: Tariff = Tariff()
    names: FileNames = FileNames()

    def __post_init__(self) -> None:
        if self.scope.year is None:
            raise ValueError(
                "a run from files needs a year, to choose the trip archives"
            )

    def revise_rates(self) -> Snapshot:
        """Refresh the model and compare its premiums with those of the previous model.

        Until the first archive lands, the model has no stations.
        """
        trip_store = Output.TRIPS.store(self.spark, self.output_dir)
        trips = self._fit(
            needs_trips=trip_store.exists() and trip_store.latest().figures["trips"] > 0
        )
        compare_job = partial(pricing.compare_models, trips, self.output_dir)
        return self._run(
            Stage(Output.RATE_REVISION, [Output.PRICING_MODEL], compare_job)
        )[0]

    def publish_reports(self) -> Snapshot:
        """Refresh the model, the premiums and all reports."""
        trips = self._fit()
        job_args = (self.spark, self.output_dir)
        upstream_stages = [
            Stage(
                Output.TRIP_EXPLORATION,
                [Output.TRIPS],
                partial(explore.explore_trips, trips, self.output_dir),
            ),
            self._on_collisions(Output.CRASH_EXPLORATION, explore.explore_crashes),
            Stage(
                Output.STATION_REPORTS,
                [Output.STATION_RISK],
                partial(scoring.report_stations, *job_args),
            ),
            Stage(
                Output.PREMIUMS,
                [Output.PRICING_MODEL],
                partial(pricing.save_premiums, trips, self.output_dir),
            ),
        ]
        self._run(*upstream_stages)
        inputs = [stage.output for stage in upstream_stages]
        return self._run(
            Stage(
                Output.STUDY_REPORTS, inputs, partial(study_reports.publish, *job_args)
            )
        )[0]

    def business_case(self, assumptions: Assumptions = Assumptions()) -> Snapshot:
        """Run the full pipeline and return the business case, with quarantine counts added to its metrics."""
        quarantine_metrics = self.publish_reports().figures
        months = ingest.count_loaded_months(self._saved(Output.TRIPS))
        portfolio_job = partial(
            pricing.report_portfolio, self.spark, self.output_dir, months, assumptions
        )
        (snapshot,) = self._run(
            Stage(Output.PORTFOLIO, [Output.PREMIUMS, assumptions], portfolio_job)
        )
        return replace(snapshot, figures=snapshot.figures | quarantine_metrics)

    def _fit(self, needs_trips: bool = True) -> DataFrame:
        """Run all stages through model fitting and return the trips that the model is fitted on."""
        self._load(needs_trips)
        trips = self._saved(Output.TRIPS).read("trips")
        stations_job = partial(
            preprocess.build_stations, trips, self.output_dir, needs_trips
        )
        self._run(
            self._on_collisions(Output.CLEAN_CRASHES, preprocess.preprocess_crashes),
            Stage(Output.STATIONS, [Output.TRIPS], stations_job),
        )
        score_job = partial(scoring.score_stations, trips, self.output_dir, self.rules)
        fit_job = partial(pricing.fit_model, trips, self.output_dir, self.tariff)
        self._run(
            Stage(
                Output.STATION_RISK,
                [Output.CLEAN_CRASHES, Output.STATIONS, self.rules],
                score_job,
            )
        )
        self._run(
            Stage(Output.PRICING_MODEL, [Output.STATION_RISK, self.tariff], fit_job)
        )
        return trips

    def _load(self, needs_trips: bool) -> None:
        """Ingest each feed whose file metadata digest has changed. Raise if a required feed has no files."""
        files = list_files(self.spark, self.landing_dir)
        patterns = [feed.pattern(self.names, self.scope.year) for feed in ingest.FEEDS]
        file_hash = F.xxhash64("uri", "bytes", "modified_ns")
        digests = files.select(
            *(
                F.bit_xor(F.when(file_name_matches(pattern), file_hash))
                for pattern in patterns
            )
        ).first()
        stages = []
        for feed, pattern, digest in zip(ingest.FEEDS, patterns, digests, strict=True):
            required = needs_trips or not feed.archives
            if required and digest is None:
                raise FileNotFoundError(
                    f"no file named like {pattern} in {self.landing_dir}"
                )
            job = partial(
                ingest.synchronise,
                feed,
                files.filter(file_name_matches(pattern)),
                self.output_dir,
                required,
            )
            stages.append(Stage(feed.output, [digest], job))
        self._run(*stages)
        if needs_trips and not self._saved(Output.TRIPS).figures["loaded_archives"]:
            raise ingest.UnreadableInputError(
                f"no trip archive in {self.landing_dir} is readable"
            )

    def _on_collisions(self, output: Output, job: Callable[..., Snapshot]) -> Stage:
        tables = self._saved(Output.CRASHES).read("crashes"), self._saved(
            Output.VEHICLES
        ).read("vehicles")
        inputs = [Output.CRASHES, Output.VEHICLES, self.scope]
        return Stage(output, inputs, partial(job, *tables, self.output_dir, self.scope))

    def _saved(self, output: Output) -> Snapshot:
        return output.store(self.spark, self.output_dir).latest()

    def _run(self, *stages: Stage) -> list[Snapshot]:
        return run_concurrently(
            self.spark, *(partial(self._run_stage, stage) for stage in stages)
        )

    def _run_stage(self, stage: Stage) -> Snapshot:
        """Run a stage unless its latest snapshot was built from the same inputs.

        Upstream stores are versioned by their latest commit, so rerunning a stage invalidates downstream stages.
        """
        inputs = [
            self._saved(dep).number if isinstance(dep, Output) else repr(dep)
            for dep in stage.inputs
        ]
        store = stage.output.store(self.spark, self.output_dir)
        progress_store = stage.output.store(self.spark, f"{self.output_dir}/_progress")
        if store.exists() and progress_store.exists():
            latest_snapshot = store.latest()
            if progress_store.latest().figures == {
                "inputs": inputs,
                "commit": latest_snapshot.number,
            }:
                log.info("keeping the finished stage %s", stage.output.value)
                return latest_snapshot
        snapshot = stage.job()
        with progress_store.commit() as pending:
            pending.figures = {"inputs": inputs, "commit": snapshot.number}
        return snapshot


def full_run(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    scope: CrashScope = CrashScope(),
    rules: ScoringRules = ScoringRules(),
    tariff: Tariff = Tariff(),
    assumptions: Assumptions = Assumptions(),
    names: FileNames = FileNames(),
) -> Snapshot:
    """Run every stage whose output is missing or stale, and return the business case."""
    return BatchPipeline(
        spark, landing_dir, output_dir, scope, rules, tariff, names
    ).business_case(assumptions)
