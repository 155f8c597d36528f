"""Command-line interface. Each subcommand is generated from a job function's signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithstars.jobs import loads, merges, reports
from kithstars.plans.catalog import QUERIES
from kithstars.session import start_session
from kithstars.sources.paths import OutputOverlapsInput
from kithstars.sources.scratch import scratch_scope
from kithstars.sources.sinks import OutputSink
from kithstars.sources.text import OnError
from kithstars.streaming import friends, ratings
from kithstars.streaming.batches import StreamOptions, await_termination

# Errors caused by invalid job input, where the message is more useful than a stack trace.
USER_ERRORS = (
    OutputOverlapsInput,
    loads.MalformedInput,
    FileNotFoundError,
    AnalysisException,
    SparkRuntimeException,
)

# Versioned table types maintained by merge and streaming jobs.
STORES = {
    "businesses": merges.business_store,
    "reviews": merges.review_store,
    "review-history": merges.history_store,
    "links": merges.link_store,
    "pair-counts": merges.pair_count_store,
    "top-rated": ratings.top_rated_table,
    "daily-ratings": ratings.daily_table,
    "current-ratings": ratings.current_table,
    "top-pairs": friends.top_pairs_table,
    "friendships": friends.friendship_table,
}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query over a folder of tables, and write its rows as Parquet."""
    OutputSink(spark, output, [data_dir]).write_table(QUERIES[name](spark, data_dir))


def export_store(spark: SparkSession, kind: str, store: str, output: str) -> None:
    """Export the current snapshot of a merge or streaming job's table as plain Parquet."""
    table = STORES[kind](spark, store).existing()
    OutputSink(spark, output, [store]).write_table(table.read())


COMMANDS = (
    reports.mutual_friends,
    reports.mutual_friends_all_pairs,
    reports.top_mutual_pairs,
    reports.symmetric_adjacency,
    reports.top_rated_businesses,
    reports.ratings_in_area,
    reports.enrich_scores,
    reports.average_rating,
    reports.business_ranking,
    reports.export_ratings,
    loads.check_text,
    loads.load_adjacency,
    loads.load_reviews,
    loads.load_businesses,
    merges.store_businesses,
    merges.merge_business_export,
    merges.append_new_reviews,
    merges.store_reviews,
    merges.apply_review_events,
    merges.store_review_history,
    merges.extend_review_history,
    merges.store_friend_lists,
    merges.apply_friend_events,
    merges.store_pair_counts,
    merges.refresh_pair_counts,
    ratings.stream_ratings_in_area,
    ratings.stream_top_rated,
    ratings.stream_daily_ratings,
    ratings.stream_current_ratings,
    friends.stream_top_pairs,
    friends.stream_requests,
    friends.stream_friendships,
    export_store,
    query,
)


def positive_integer(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


# The argparse options for each job parameter, keyed by parameter name.
ARGUMENTS = {
    "adjacency": {"help": "text files of user<TAB>friend,friend,..."},
    "reviews": {"help": "text files of review::user::business::stars"},
    "delivery": {"help": "text files of review::user::business::stars"},
    "businesses": {"help": "text files of business::address::categories"},
    "export": {"help": "text files of business::address::categories"},
    "score_file": {"help": "text files of business<TAB>score"},
    "review_table": {"help": "Parquet table of reviews"},
    "business_table": {"help": "Parquet table of businesses"},
    "list_table": {"help": "Parquet table of friend lists"},
    "event_table": {"help": "Parquet table of events"},
    "data_dir": {"help": "folder of <table>.parquet inputs"},
    "inbox": {"help": "folder in which input files arrive"},
    "output": {"help": "folder for the result"},
    "table": {"help": "Parquet table to replace"},
    "quarantine": {"help": "folder for malformed lines"},
    "store": {"help": "folder of a versioned table"},
    "user_1": {"help": "id of one user"},
    "user_2": {"help": "id of the other user"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "line_format": {
        "choices": list(loads.PARSERS),
        "help": "what the files should hold",
    },
    "files": {"help": "text files to check"},
    "kind": {"choices": list(STORES), "help": "what the store holds"},
    "k": {"type": positive_integer, "help": "length of the ranking"},
    "max_files": {"type": positive_integer, "help": "the most files to write"},
    "area": {"help": "text to look for in addresses"},
    "on_error": {
        "choices": get_args(OnError),
        "help": "what to do with malformed lines",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "kithstars", description="Friend-graph and review analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion, then clean up its intermediate tables."""
    job_kwargs = dict(vars(args))
    job = job_kwargs.pop("job")
    if "checkpoint" in job_kwargs:
        settings = {
            field.name: job_kwargs.pop(field.name) for field in fields(StreamOptions)
        }
        job_kwargs["options"] = StreamOptions(**settings)
    with scratch_scope(spark):
        result = job(spark, **job_kwargs)
        if isinstance(result, StreamingQuery):
            await_termination(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success or 1 on invalid job input; usage errors exit with 2."""
    args = build_parser().parse_args(argv)
    try:
        run(start_session(f"kithstars {args.job.__name__}"), args)
    except USER_ERRORS as error:
        print(f"kithstars: {error}", file=sys.stderr)
        return 1
    return 0


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is StreamOptions:
            parser.add_argument("checkpoint", help="folder for progress and state")
            parser.add_argument(
                "--files-per-batch", type=positive_integer, help="batch size"
            )
            parser.add_argument(
                "--interval", help="keep running, e.g. every '1 minute'"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(option, default=parameter.default, **ARGUMENTS[name])
        elif parameter.annotation is not SparkSession:
            parser.add_argument(name, **ARGUMENTS[name])
