"""CLI entry point: `python -m tickerloom --data-dir DIR --output-dir DIR` runs the pipeline."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from tickerloom.jobs.backtest import FULL_RUN_TRADING, Trading
from tickerloom.jobs.end_to_end import (
    PRICE_SOURCES,
    STAGES,
    UNIVERSE_SOURCES,
    RunSettings,
    run,
    run_with_signals,
)
from tickerloom.jobs.training import TrainingConfig
from tickerloom.operators.benchmark import DEFAULT_BENCHMARK
from tickerloom.operators.positions import STRATEGIES
from tickerloom.operators.prices import DEFAULT_START
from tickerloom.operators.signals import MODEL_NAMES
from tickerloom.operators.training_data import TEST, TRAIN, VALIDATION
from tickerloom.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Go from stored prices to the dashboard's files."
    )
    add = parser.add_argument
    add("--data-dir", required=True, help="folder of the input tables")
    add("--output-dir", required=True, help="folder for all results")
    add(
        "--models-dir",
        help="folder of the model bundle (default: inside the output folder)",
    )
    add(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_START,
        help="default: %(default)s",
    )
    add("--end", type=date.fromisoformat, help="date to stop before (default: none)")
    add("--universe-source", choices=UNIVERSE_SOURCES, default="index")
    add("--custom-file", help="CSV with a ticker column, for the source custom")
    add("--max-tickers", type=int, help="use only the first entries of the list")
    add("--price-source", choices=PRICE_SOURCES, default="history")
    add(
        "--inputs",
        nargs="+",
        default=TrainingConfig.inputs,
        help="the features that models learn from",
    )
    add("--gain", type=float, help="the five-bar gain to predict (default: 0.02)")
    add(
        "--train-share",
        type=float,
        default=TrainingConfig.train_share,
        help="of the dates",
    )
    add(
        "--validation-share",
        type=float,
        default=TrainingConfig.validation_share,
        help="of the dates",
    )
    add(
        "--train",
        dest="force_training",
        action="store_true",
        help="train even if models exist",
    )
    add("--strategy", choices=STRATEGIES, default=FULL_RUN_TRADING.strategy)
    add("--threshold", type=float, default=FULL_RUN_TRADING.threshold)
    add("--capital", type=float, default=FULL_RUN_TRADING.capital)
    add(
        "--evaluate-on",
        choices=(TRAIN, VALIDATION, TEST),
        help="backtest only this split's dates",
    )
    add("--benchmark-symbol", default=DEFAULT_BENCHMARK)
    add(
        "--signals",
        choices=MODEL_NAMES,
        help="trade on this supplied model instead of training",
    )
    add(
        "--resume",
        action="store_true",
        help="skip the stages that the previous run finished",
    )
    add("--start-at", choices=list(STAGES))
    add("--stop-after", choices=list(STAGES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    trading = Trading(*map(options.pop, ("strategy", "threshold", "capital")))
    signal_model = options.pop("signals")
    stage_options = {
        name: options.pop(name) for name in ("resume", "start_at", "stop_after")
    }
    if signal_model and (any(stage_options.values()) or options["force_training"]):
        parser.error(
            "--signals does not go with --train, --resume, --start-at or --stop-after"
        )
    try:
        training_config = TrainingConfig(
            *[options.pop(field.name) for field in fields(TrainingConfig)]
        )
        settings = RunSettings(**options, study=training_config, trading=trading)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    if signal_model:
        run_with_signals(build_session(), settings, signal_model)
    else:
        run(build_session(), settings, **stage_options)


if __name__ == "__main__":
    main()
