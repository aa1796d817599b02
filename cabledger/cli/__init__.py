"""Command-line interface with one subcommand per job and two for querying results."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import cabledger
from cabledger.cli import batch_jobs, live_jobs, lookups
from cabledger.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, starting a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="cabledger", description=cabledger.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (live_jobs, batch_jobs, lookups):
        module.register(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(cabledger.__name__).setLevel(logging.INFO)
    return (
        options.run(
            spark or start_session(f"cabledger {options.run.__name__}"), options
        )
        or 0
    )
