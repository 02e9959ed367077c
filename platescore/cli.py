"""Command-line interface: rank a folder, watch a folder, or run a named query."""

import argparse
from collections.abc import Sequence

from pyspark.sql.types import StructType

from platescore.jobs.folder_ranking import rank_folder, rank_folder_by_schema
from platescore.operators.ranking import NO_NEGATIVE_SHARE_LIMIT
from platescore.plans.catalog import discover_queries
from platescore.session import open_session
from platescore.streaming.folder_ranking import FolderRankingStream
from platescore.streaming.windows import WindowSpec


def _get_ranking_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("max_negative_share", "fractional", "strict", "quarantine_dir")
    }


def _run_rank(args: argparse.Namespace) -> None:
    spark = open_session()
    options = _get_ranking_options(args)
    if args.schema is None:
        rank_folder(spark, args.input_dir, args.result_dir, **options)
        return
    del options["fractional"]
    schema = None if args.schema == "infer" else StructType.fromDDL(args.schema)
    rank_folder_by_schema(
        spark, args.input_dir, args.result_dir, schema=schema, **options
    )


def _run_watch(args: argparse.Namespace) -> None:
    window_spec = WindowSpec(
        args.interval, args.width, args.width if args.slide is None else args.slide
    )
    job = FolderRankingStream(
        open_session(),
        args.watched_dir,
        args.checkpoint_dir,
        args.result_dir,
        windows=window_spec,
        timed_from_start=args.timed_from_start,
        **_get_ranking_options(args),
    )
    if args.catch_up:
        job.catch_up(max_files=args.max_files)
        return
    try:
        job.start(args.poll_seconds, args.max_files).awaitTermination(args.run_seconds)
        job.drain()
    finally:
        job.stop()


def _run_query(args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](open_session(), args.data_dir)
    if args.output_dir:
        result.write.parquet(args.output_dir)
    else:
        result.show(truncate=60)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--max-negative-share",
        type=float,
        default=NO_NEGATIVE_SHARE_LIMIT,
        help="keep cuisines whose share of Negative reviews is under this fraction, such as 0.1 (default: all)",
    )
    common_parser.add_argument(
        "--fractional", action="store_true", help="accept points such as 7.5"
    )
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a bad line instead of quarantining it",
    )
    common_parser.add_argument(
        "--quarantine-dir", help="where bad lines go (default: RESULT_DIR_quarantine)"
    )

    parser = argparse.ArgumentParser(
        prog="platescore", description="Rank cuisines from restaurant reviews."
    )
    subparsers = parser.add_subparsers(required=True)

    rank = subparsers.add_parser(
        "rank", parents=[common_parser], help="rank a whole folder of JSON reviews"
    )
    rank.add_argument("input_dir")
    rank.add_argument("result_dir", help="is replaced by the ranking")
    rank.add_argument(
        "--schema",
        help="read by these fields, given as DDL, or with 'infer' by those that occur",
    )
    rank.set_defaults(run=_run_rank)

    watch = subparsers.add_parser(
        "watch",
        parents=[common_parser],
        help="rank each batch or window of a watched folder",
    )
    watch.add_argument("watched_dir")
    watch.add_argument("checkpoint_dir")
    watch.add_argument("result_dir", help="gets one folder per batch or window")
    watch.add_argument(
        "--interval", type=int, default=3, help="seconds per batch (default: 3)"
    )
    watch.add_argument(
        "--width", type=int, default=1, help="intervals per window (default: 1)"
    )
    watch.add_argument(
        "--slide",
        type=int,
        help="intervals from one window to the next (default: the width)",
    )
    watch.add_argument(
        "--timed-from-start",
        action="store_true",
        help="count windows from the job's first start",
    )
    watch.add_argument(
        "--poll-seconds",
        type=float,
        default=1,
        help="how often to look for files (default: 1)",
    )
    watch.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )
    duration = watch.add_mutually_exclusive_group()
    duration.add_argument(
        "--run-seconds",
        type=float,
        help="after this long, finish the open windows and stop",
    )
    duration.add_argument(
        "--catch-up",
        action="store_true",
        help="rank the waiting files by their own times and stop",
    )
    watch.set_defaults(run=_run_watch)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of review tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir",
        help="write all rows to this new folder as Parquet, instead of showing some",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)
