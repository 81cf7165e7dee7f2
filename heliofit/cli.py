"""Command-line interface: ``python -m heliofit <job>``, or ``spark-submit`` on a cluster."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from heliofit.operators.ordering import N_FOLDS
from heliofit.params import DEFAULT_RECIPE, FILL_RULES, OUTLIER_METHODS, Recipe
from heliofit.plans import release, scoring
from heliofit.plans.preprocess import read_training_readings
from heliofit.plans.training import STEPS, run_steps
from heliofit.schema import TABLE_SCHEMAS
from heliofit.scorer import Scorer
from heliofit.session import build_session
from heliofit.sources.artifacts import Workspace
from heliofit.sources.csv_files import read_lines
from heliofit.sources.files import require_paths_exist
from heliofit.streaming.scoring import watch_uploads

log = logging.getLogger("heliofit")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if an input is missing or invalid."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    try:
        options.job(build_session(), options)
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "heliofit", description="Predict solar panel efficiency."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        return command

    _add_training_options(add_job("train", _train))
    export = add_job("export", _export)
    export.add_argument("--workspace", required=True, help="folder of a training run")
    export.add_argument("--output", required=True, help="folder for the saved tables")
    promote = add_job("promote", _promote)
    promote.add_argument("--input", required=True, help="labelled readings")
    promote.add_argument(
        "--artifacts", required=True, help="workspace or saved tables in service"
    )
    promote.add_argument(
        "--workspace", required=True, help="folder in which to publish the winner"
    )
    _add_csv_option(promote)
    batches = add_job("score", _score)
    uploads = add_job("score-uploads", _score_uploads)
    requests = add_job("score-requests", _score_requests)
    watch = add_job("watch-uploads", _watch_uploads)
    for command in (batches, uploads, requests, watch):
        command.add_argument("--input", required=True, help="file or folder to score")
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--artifacts", required=True, help="workspace or saved tables"
        )
        command.add_argument(
            "--model", help="model document to use instead of the best model"
        )
        command.add_argument(
            "--history", help="folder of the call history; by default the output"
        )
        command.add_argument(
            "--run-id", default="", help="tells apart calls that reuse an id"
        )
    for command in (uploads, watch):
        command.add_argument(
            "--id-column", default="id", help="column with the sender's ids"
        )
    _add_csv_option(batches)
    watch.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    return parser


def _add_training_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--workspace", required=True, help="folder for all outputs")
    command.add_argument("--input", help="labelled readings, for the preprocess step")
    _add_csv_option(command)
    for step in STEPS:
        command.add_argument(
            f"--{step}", action="store_true", help=f"run the {step} step"
        )
    command.add_argument(
        "--fast", action="store_true", help="use fewer trees and trials"
    )
    command.add_argument(
        "--trials", type=int, help="number of trials in the select step"
    )
    command.add_argument(
        "--tuned-record", help="best_model_info.json whose settings to train"
    )
    command.add_argument(
        "--folds", type=int, default=N_FOLDS, help="folds of cross-validation"
    )
    command.add_argument(
        "--no-validation", action="store_true", help="evaluate without folds"
    )
    command.add_argument(
        "--no-reports", action="store_true", help="skip the winner's reports"
    )
    command.add_argument(
        "--outliers", choices=OUTLIER_METHODS, default=DEFAULT_RECIPE.outliers
    )
    command.add_argument("--fill", choices=FILL_RULES, default=DEFAULT_RECIPE.fill)
    command.add_argument(
        "--no-repair", action="store_true", help="keep copies and faulty values"
    )
    command.add_argument(
        "--rank-error", type=float, help="estimate quantiles to this rank error"
    )


def _add_csv_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--csv", action="store_true", help="read CSV; implied by a .csv input"
    )


def _is_csv(options: argparse.Namespace) -> bool:
    return options.csv or options.input.endswith(".csv")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the chosen training steps, or all four if none is chosen."""
    readings = None
    if options.input:
        readings = read_training_readings(spark, options.input, _is_csv(options))
    run_steps(
        spark,
        Workspace(options.workspace),
        [step for step in STEPS if getattr(options, step)],
        readings,
        recipe=Recipe(
            options.outliers, options.fill, not options.no_repair, options.rank_error
        ),
        tuned_record=options.tuned_record,
        fast=options.fast,
        n_trials=options.trials,
        n_folds=options.folds,
        validate=not options.no_validation,
        reports=not options.no_reports,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a training run's parameters and models as tables, for reports and scoring."""
    models = release.export_tables(spark, Workspace(options.workspace), options.output)
    log.info("Exported %s", ", ".join(model.name for model in models))


def _promote(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrain the best model, and publish it if it does better on the latest readings."""
    readings = read_training_readings(spark, options.input, _is_csv(options))
    current_scorer = Scorer.load(spark, options.artifacts)
    release.promote_if_better(current_scorer, readings, Workspace(options.workspace))


def _load_scorer(spark: SparkSession, options: argparse.Namespace) -> Scorer:
    scorer = Scorer.load(spark, options.artifacts, options.model)
    return scorer.logging_to(options.history or options.output, options.run_id)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score batches of readings, and write an id,efficiency CSV for each."""
    scorer = _load_scorer(spark, options)
    readings = scoring.read_batches(spark, options.input, _is_csv(options))
    predictions = scoring.score_batches(scorer, readings, options.output)
    log.info("Wrote %d predictions below %s", predictions.count(), options.output)


def _score_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score CSV files, keeping the sender's ids, and list the unreadable ones."""
    scorer = _load_scorer(spark, options)
    scored = scoring.score_uploads(
        scorer, read_lines(spark, options.input), options.id_column
    )
    scored.write_predictions(options.output)
    scored.write_refused(options.output)
    log.info(
        "Scored %d lines and refused %d files",
        scored.lines.count(),
        scored.refused.count(),
    )


def _score_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a Parquet table of JSON requests, and add them to the request history."""
    scorer = _load_scorer(spark, options)
    require_paths_exist(spark, {"requests": options.input})
    requests = spark.read.schema(TABLE_SCHEMAS["scoring_requests"]).parquet(
        options.input
    )
    predictions = scoring.score_requests(scorer, requests, options.output)
    log.info("Wrote %d predictions below %s", predictions.count(), options.output)


def _watch_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each CSV file that appears in a folder once, and keep a ledger of files."""
    scorer = _load_scorer(spark, options)
    query = watch_uploads(
        scorer, options.input, options.output, options.every, options.id_column
    )
    query.awaitTermination()
