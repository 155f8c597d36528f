"""``python -m kithstars.llm NAME DATA_DIR OUTPUT`` writes one corpus report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from kithstars.llm import queries
from kithstars.session import start_session
from kithstars.sources.scratch import scratch_scope

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        "kithstars.llm", description="Reports on a text corpus."
    )
    parser.add_argument("name", choices=list(REPORTS))
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(f"kithstars {args.name}")
    with scratch_scope(spark):
        REPORTS[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
