"""Run the shop's clickstream jobs and reports."""

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import get_all_queries
from shoptrail.plans.dashboard.feeds import (
    FEED_FIELDS,
    MANIFEST,
    PublishedFeeds,
    read_feed,
)
from shoptrail.plans.dashboard.jobs import backfill
from shoptrail.plans.dashboard.totals import get_totals_table
from shoptrail.plans.lookups.current import CITY_SOURCES, SERVICE, Lookups
from shoptrail.plans.lookups.loads import read_stored_lookups
from shoptrail.plans.shop import Shop
from shoptrail.session import build_session
from shoptrail.sources.log_files import read_log_files
from shoptrail.sources.tables import read_table
from shoptrail.sources.topics import (
    EARLIEST,
    SHOP_TOPICS,
    TopicOffsets,
    check_topic,
    decode_records,
    is_at_or_after_offsets,
    kafka_brokers,
    parse_start,
    parse_topics,
    subscribe,
)
from shoptrail.streaming.dashboard import dashboard_job
from shoptrail.streaming.followers import STREAM_JOB_SPECS
from shoptrail.streaming.handover import backfill_records, read_backfilled_offsets
from shoptrail.streaming.job import DEFAULT_INTERVAL, StreamJob
from shoptrail.streaming.transport import archive_job, shipping_job

Arguments = argparse.Namespace

# Options of `run` that are forwarded to queries with a parameter of the same name.
_QUERY_OPTIONS = ("output", "as_of", "cities")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments and run the command, starting Spark if needed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    if args.command == "feed" and Path(args.output, MANIFEST).exists():
        print(json.dumps(read_feed(args.output, args.name), ensure_ascii=False))
        return
    if args.command == "run":
        query_params = inspect.signature(get_all_queries()[args.query]).parameters
        for option in _get_query_options(args).keys() - query_params.keys():
            parser.error(f"{args.query} does not take --{option.replace('_', '-')}")
    args.action(build_session(f"shoptrail {args.command}"), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of tables."""
    result = get_all_queries()[args.query](
        spark, args.data_dir, **_get_query_options(args)
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _ship_logs(spark: SparkSession, args: Arguments) -> None:
    """Publish lines from completed log files to a topic."""
    job = shipping_job(
        spark, args.logs, args.to, args.topic, args.output, args.batch_limit
    )
    _run_streaming_job(job, args)


def _archive_topics(spark: SparkSession, args: Arguments) -> None:
    """Append records from the given topics to a raw archive."""
    _run_streaming_job(archive_job(_read_topic_stream(spark, args), args.output), args)


def _run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Update the dashboard's totals and feeds by streaming from the given topics."""
    backfill_offsets = read_backfilled_offsets(spark, args.output)
    records = _read_topic_stream(spark, args, backfill_offsets or EARLIEST)
    # Filter by offset, or a checkpoint that predates the backfill would double-count records.
    lines = decode_records(
        records.filter(is_at_or_after_offsets(backfill_offsets))
        if backfill_offsets
        else records
    )
    _run_streaming_job(
        dashboard_job(lines, lambda: _load_lookups(spark, args), args.output), args
    )


def _run_file_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a named streaming job on files arriving in a table's directory."""
    shop = Shop(spark, args.data_dir)
    table, build_job = STREAM_JOB_SPECS[args.job]
    _run_streaming_job(
        build_job(shop.stream(table, args.batch_limit), shop, args.output), args
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the dashboard's totals and feeds from raw log lines or from topic records."""
    lookups = _load_lookups(spark, args)
    if args.records:
        records = read_table(spark, args.records, "log_messages")
        topic_records = records.filter(records["topic"].isin(parse_topics(args.topics)))
        backfill_records(topic_records, lookups, args.output, args.before)
    elif args.logs:
        backfill(read_log_files(spark, args.logs), lookups, args.output)
    else:
        backfill(read_table(spark, args.log_table, "access_log"), lookups, args.output)


def _publish_feeds(spark: SparkSession, args: Arguments) -> None:
    """Publish the five feeds from a dashboard's stored totals and print the manifest path."""
    PublishedFeeds(spark, args.output).follow(get_totals_table(spark, args.output))
    print(f"{args.output}/{MANIFEST}")


def _print_feed(spark: SparkSession, args: Arguments) -> None:
    """Print one published feed."""
    feeds = PublishedFeeds(spark, args.output).read()
    print(feeds.filter(feeds["feed"] == args.name).first()["json"])


def _get_query_options(args: Arguments) -> dict[str, object]:
    return {name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)}


def _read_topic_stream(
    spark: SparkSession, args: Arguments, start: str | TopicOffsets = EARLIEST
) -> DataFrame:
    start = parse_start(args.start) if args.start else start
    return subscribe(
        spark, args.source, args.topics, args.batch_limit, start, args.output
    )


def _load_lookups(spark: SparkSession, args: Arguments) -> Lookups:
    if args.stored_lookups:
        return read_stored_lookups(spark, args.stored_lookups, args.cities)
    return Shop(spark, args.lookups).lookups(args.cities)


def _run_streaming_job(job: StreamJob, args: Arguments) -> None:
    if args.finish:
        job.finish()
    elif args.once:
        job.catch_up()
    else:
        job.run(args.interval)


def _make_validated_type(validator: Callable[[str], object]) -> Callable[[str], str]:
    """Build an argparse type that reports `validator` errors and returns valid text unchanged."""

    def validate(text: str) -> str:
        try:
            validator(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error
        return text

    return validate


def _validate_interval(text: str) -> None:
    if not re.fullmatch(r"[0-9]+ (second|minute|hour)s?", text):
        raise ValueError(f"expected a time such as {DEFAULT_INTERVAL!r}, got {text!r}")


def _build_parser() -> argparse.ArgumentParser:
    address_kwargs = {
        "type": _make_validated_type(kafka_brokers),
        "help": "kafka://host:port[,...] or a folder",
    }
    cities_kwargs = {
        "choices": CITY_SOURCES,
        "help": f"the lookup of an IP's city (default: {SERVICE})",
    }

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the tables and checkpoints"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    stream_parser.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka records, per batch"
    )
    trigger_group = stream_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=_make_validated_type(_validate_interval),
        default=DEFAULT_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    trigger_group.add_argument(
        "--finish", action="store_true", help="catch up and close all open windows"
    )

    topics_parser = argparse.ArgumentParser(add_help=False)
    topics_parser.add_argument("source", **address_kwargs)
    topics_parser.add_argument(
        "topics", type=_make_validated_type(parse_topics), help="comma-separated topics"
    )
    topics_parser.add_argument(
        "--start",
        type=_make_validated_type(parse_start),
        help='where the first run begins: earliest, latest or positions like {"shop_web":{"0":23}} '
        "(default: where a backfill of records ended, else earliest)",
    )

    lookups_parser = argparse.ArgumentParser(add_help=False)
    lookup_source_group = lookups_parser.add_mutually_exclusive_group(required=True)
    lookup_source_group.add_argument(
        "--lookups", help="folder of the raw price, profile and location tables"
    )
    lookup_source_group.add_argument(
        "--stored-lookups", help="output folder of the load queries"
    )
    lookups_parser.add_argument("--cities", default=SERVICE, **cities_kwargs)

    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        text = action.__doc__
        subparser = subparsers.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query", choices=get_all_queries(), metavar="query", help="a name from `list`"
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the tables of a query that stores some"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="use only the days before this one"
    )
    run_parser.add_argument("--cities", **cities_kwargs)
    run_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )

    ship_parser = add_command("ship", _ship_logs, stream_parser)
    ship_parser.add_argument(
        "logs", nargs="+", help="one folder of finished log files per host"
    )
    ship_parser.add_argument("--to", required=True, **address_kwargs)
    ship_parser.add_argument(
        "--topic", required=True, type=_make_validated_type(check_topic)
    )

    add_command("archive", _archive_topics, topics_parser, stream_parser)
    add_command(
        "dashboard", _run_dashboard, topics_parser, lookups_parser, stream_parser
    )

    follow_parser = add_command("follow", _run_file_stream, stream_parser)
    follow_parser.add_argument("job", choices=STREAM_JOB_SPECS)
    follow_parser.add_argument("data_dir", help="folder of the input tables")

    backfill_parser = add_command("backfill", _backfill, lookups_parser, output_parser)
    log_source_group = backfill_parser.add_mutually_exclusive_group(required=True)
    log_source_group.add_argument("--logs", nargs="+", help="folders of text files")
    log_source_group.add_argument(
        "--log-table", help="Parquet data with the columns of access_log"
    )
    log_source_group.add_argument(
        "--records", help="Parquet data with the columns of log_messages"
    )
    backfill_parser.add_argument(
        "--topics", type=_make_validated_type(parse_topics), default=SHOP_TOPICS
    )
    backfill_parser.add_argument(
        "--before", type=date.fromisoformat, help="first day left to the stream"
    )

    add_command("publish", _publish_feeds, output_parser)
    add_command("feed", _print_feed, output_parser).add_argument(
        "name", choices=FEED_FIELDS
    )
    return parser
