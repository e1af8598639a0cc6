"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from faremill.cli.parser import build_parser
from faremill.session import build_session
from faremill.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Configure logging, run the requested job and clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("faremill").setLevel(logging.INFO)
    spark = build_session(f"faremill {args.command}")
    with scratch_scope(spark):
        args.job(spark, args)
