"""The command line: score a wallet, score it again later, retrain, or check a score file."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from lapsecast.models.recipe import Recipe
from lapsecast.operators.validation import require_checks_passed
from lapsecast.plans.retraining import ModelRegistry
from lapsecast.plans.score_files import check_score_files
from lapsecast.plans.scoring_run import STAGES, Scorer, ScoringRun
from lapsecast.session import build_session
from lapsecast.settings import STUDY
from lapsecast.sources.wallet import WalletData


def _build_recipe(args: argparse.Namespace) -> Recipe:
    return Recipe(
        folds=args.folds, chunk_rounds=args.chunk_rounds, overlap=args.overlap
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    scoring_run = ScoringRun(
        WalletData(spark, args.data),
        args.work,
        STUDY.at(args.cutoff),
        _build_recipe(args),
        search_sample=args.search_sample,
        single_file=args.single_file,
    )
    if args.stage:
        scoring_run.run_stage(args.stage)
        print(f"Finished stage '{args.stage}' in {args.work}")
    else:
        print(
            f"Scored and validated {scoring_run.run().count():,} accounts in {args.work}"
        )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    path = f"{args.work}/score_history"
    Scorer.load(spark, args.work).publish(
        WalletData(spark, args.data, with_later=True), [args.cutoff], path
    )
    print(f"Published the scores at {args.cutoff} in {path}")


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    registry = ModelRegistry(spark, args.work)
    registry.retrain(
        WalletData(spark, args.data, with_later=True),
        [args.cutoff],
        _build_recipe(args),
    )
    print(f"The champion is the ensemble trained at {registry.decisions()[-1]['kept']}")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    require_checks_passed(
        check_score_files(spark, {date.today(): args.scores}, args.accounts)
    )
    print(f"{args.scores} passed all checks")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the wallet tables"
    )
    common_parser.add_argument(
        "--work", required=True, help="folder for stored models and results"
    )
    common_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=STUDY.cutoff,
        help="last day of the history",
    )

    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--folds", type=int, default=Recipe.folds, help="cross-validation folds"
    )
    training_parser.add_argument(
        "--chunk-rounds",
        type=int,
        default=Recipe.chunk_rounds,
        help="boosting rounds between saves",
    )
    training_parser.add_argument(
        "--overlap",
        action="store_true",
        help="grow several trees at once, in fewer passes",
    )

    parser = argparse.ArgumentParser(prog="lapsecast", description=__doc__)
    parser.add_argument("--master", help="Spark master URL, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, training_parser],
        help="go from raw data to a validated score file",
    )
    run_parser.add_argument(
        "--stage",
        choices=STAGES,
        help="run only this stage, from the stored output of the one before",
    )
    run_parser.add_argument(
        "--search-sample",
        type=int,
        help="search the blend weights on this many accounts, not all",
    )
    run_parser.add_argument(
        "--single-file", action="store_true", help="write the score file as one part"
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="score at another cutoff with a saved run",
    )
    refresh_parser.set_defaults(command=_refresh)

    retrain_parser = subparsers.add_parser(
        "retrain",
        parents=[common_parser, training_parser],
        help="train anew and keep the better model",
    )
    retrain_parser.set_defaults(command=_retrain)

    validate_parser = subparsers.add_parser(
        "validate", help="check a score file; fails if any check does"
    )
    validate_parser.add_argument("--scores", required=True, help="the CSV score file")
    validate_parser.add_argument(
        "--accounts",
        required=True,
        help="CSV with the ACCOUNT_ID of each account to be scored",
    )
    validate_parser.set_defaults(command=_validate)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsecast").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"lapsecast: {error}", file=sys.stderr)
        return 1
    return 0
