"""Run a job on a data directory, or run a predefined query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchloom.commands import JOBS, OPTIONS, Job
from matchloom.operators.wire import decode_feed, feed_to_log_table, undecodable
from matchloom.plans.index import discover_queries
from matchloom.session import build_session
from matchloom.sources.catalog_store import Catalog, load_catalog, read_catalog_jdbc
from matchloom.sources.inputs import (
    filter_raw_records,
    read_lines_as_raw_records,
    read_seasons,
    read_table,
    stream_table,
)
from matchloom.sources.outputs import OutputTable, read_output
from matchloom.sources.registry import (
    ENVELOPE_TOPIC,
    REQUEST_TOPIC,
    STANDARD_REGISTRY,
    STATUS_TOPIC,
    Registry,
)
from matchloom.sources.topics import to_raw_records, read_topic, send_to_kafka
from matchloom.streaming.pairing import write_refetch_list
from matchloom.streaming.runner import StreamRun, await_all

# Maps each input log to its source topic.
_TOPICS = {
    "download_requests": REQUEST_TOPIC,
    "download_statuses": STATUS_TOPIC,
    "match_envelopes": ENVELOPE_TOPIC,
}
# Input names that refer to a record kind in `raw_records` rather than to a table.
_RAW_KINDS = ("topic", "roster", "dump")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.execute(args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job plus subcommands for queries and external systems."""
    parser = argparse.ArgumentParser(prog="matchloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(execute=handler)
        for option, help_text in required_options.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    add_command("queries", "List the ready-made queries.", _list_queries)
    query_parser = add_command(
        "query",
        "Run a ready-made query.",
        _run_query,
        data="the folder of the input tables",
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", help="store the result as a table here instead of showing it"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            add_command(
                name,
                inspect.getdoc(job.run),
                _run_job,
                output="the folder of the output tables",
            ),
            job,
        )
    add_command(
        "list-refetch",
        inspect.getdoc(write_refetch_list),
        lambda args: write_refetch_list(
            _get_or_create_session(), StreamRun(args.output, args.checkpoint)
        ),
        output="the output folder of pair-matches",
        checkpoint="its checkpoint folder",
    )
    add_command(
        "send-messages",
        inspect.getdoc(send_to_kafka),
        lambda args: send_to_kafka(
            read_output(_get_or_create_session(), args.messages), args.to
        ),
        messages="the `messages` table of a publishing job",
        to="kafka://HOSTS",
    )
    return parser


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    sources = (
        "files",
        "topic",
        "topics",
        "envelopes",
        "catalog",
        "catalog_url",
        "schemas",
    )
    command.set_defaults(
        job=job,
        binary=False,
        interval=None,
        files_per_batch=None,
        **dict.fromkeys(sources),
    )
    command.add_argument(
        "--data", help=f"the folder of the input tables ({', '.join(job.inputs)})"
    )
    if job.inputs[0] in ("roster", "dump"):
        command.add_argument(
            "--files", help="read a folder of text files instead of raw_records"
        )
    if job.inputs[0] == "topic":
        command.add_argument(
            "--topic",
            nargs=2,
            metavar=("LOCATION", "NAME"),
            help="read this instead of raw_records",
        )
    if _TOPICS.keys() & job.inputs:
        command.add_argument(
            "--topics",
            help="read logs from framed topics at kafka://HOSTS or in this folder",
        )
    if "match_envelopes" in job.inputs:
        command.add_argument(
            "--envelopes", help="read the `envelopes` table that publish-fetched writes"
        )
    if set(Catalog._fields) & set(job.inputs):
        command.add_argument(
            "--catalog",
            help="read the bucketed catalogue that sync-catalog or index-catalog wrote",
        )
        command.add_argument(
            "--catalog-url", help="read the catalogue tables from this JDBC address"
        )
        if "names" not in job.options:
            command.add_argument("--names", **OPTIONS["names"])
    if "player_rows" in job.inputs:
        command.add_argument(
            "--rows",
            required=True,
            help="the `player_match_stats` table of store-player-stats",
        )
        command.add_argument(
            "--seasons", help="a Parquet table of season, first_day and last_day"
        )
    if _TOPICS.keys() & job.inputs or job.uses_registry:
        command.add_argument(
            "--schemas", help="a folder of registered schemas, as <subject>/<id>.avsc"
        )
        command.add_argument(
            "--user-field",
            default="userId",
            help="what those schemas call the site user",
        )
        command.add_argument(
            "--binary",
            action="store_true",
            help="bodies are binary Avro, not JSON; needs spark-avro",
        )
    if job.streams:
        command.add_argument(
            "--checkpoint", required=True, help="where the job keeps its progress"
        )
        command.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )
    if job.follows_stream:
        command.add_argument(
            "--checkpoint",
            required=True,
            help="the checkpoint of the job that wrote the output",
        )
    if job.streams and not job.in_order:
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog this many files at a time",
        )
    for option in job.options:
        command.add_argument(
            f"--{option.replace('_', '-')}",
            default=argparse.SUPPRESS,
            **OPTIONS[option],
        )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](_get_or_create_session(), args.data)
    if args.output:
        OutputTable(result.sparkSession, args.output).replace(result)
    else:
        result.show()


def _run_job(args: argparse.Namespace) -> None:
    job = args.job
    registry = (
        Registry.load(args.schemas, {args.user_field: "userId"})
        if args.schemas
        else STANDARD_REGISTRY
    )
    registry = replace(registry, binary=args.binary)
    inputs = [
        _open_input(name, index < job.streams, args, registry)
        for index, name in enumerate(job.inputs)
    ]
    target = (
        StreamRun(args.output, args.checkpoint, args.interval)
        if "checkpoint" in args
        else args.output
    )
    options = {name: getattr(args, name) for name in job.options if name in args}
    quarantine_queries = []
    try:
        for index, name in enumerate(job.inputs):
            if args.topics and name in _TOPICS:
                quarantine_queries += _quarantine_undecodable(
                    _TOPICS[name],
                    target if index < job.streams else None,
                    args,
                    registry,
                )
        job.run(
            *inputs,
            target,
            **options,
            **({"registry": registry} if job.uses_registry else {}),
        )
        await_all(*quarantine_queries)
    finally:
        for query in quarantine_queries:
            query.stop()


def _quarantine_undecodable(
    topic: str, run: StreamRun | None, args: argparse.Namespace, registry: Registry
) -> list[StreamingQuery]:
    """Write a topic's undecodable messages to `undecodable/<topic>`, using a streaming query for streaming inputs."""
    spark = _get_or_create_session()
    rejected = undecodable(
        decode_feed(
            read_topic(spark, args.topics, topic, run is not None), topic, registry
        )
    )
    table = OutputTable(spark, f"{args.output}/undecodable/{topic}")
    if run:
        return [run.start_batches(rejected, f"undecodable-{topic}", table.append)]
    table.replace(rejected)
    return []


def _open_input(
    name: str, streaming: bool, args: argparse.Namespace, registry: Registry
) -> DataFrame | Callable[[], DataFrame]:
    """Read an input from the source specified in `args`, falling back to the data directory.

    The schema table can change while a job runs, so it is returned as a loader function instead of a DataFrame.
    """
    spark = _get_or_create_session()
    if name == "player_rows":
        return read_output(spark, args.rows)
    if name == "seasons":
        return read_seasons(spark, args.seasons)
    if args.files:
        return read_lines_as_raw_records(spark, args.files)
    if args.topic:
        return to_raw_records(read_topic(spark, *args.topic, streaming), args.topic[1])
    if args.envelopes and name == "match_envelopes":
        envelope_table = OutputTable(spark, args.envelopes)
        return (
            envelope_table.stream(envelope_table.read().schema)
            if streaming
            else envelope_table.read()
        )
    if args.topics and (topic := _TOPICS.get(name)):
        return feed_to_log_table(
            decode_feed(
                read_topic(spark, args.topics, topic, streaming), topic, registry
            ),
            topic,
        )
    if args.catalog and name in Catalog._fields:
        return getattr(load_catalog(spark, args.catalog), name)
    if args.catalog_url and name in Catalog._fields:
        return getattr(
            read_catalog_jdbc(spark, args.catalog_url, vars(args).get("names")), name
        )
    table = "raw_records" if name in _RAW_KINDS else name
    if not args.data:
        raise SystemExit(f"--data is needed to read {table}")
    if name == "wire_schemas":
        return partial(read_table, spark, args.data, name)
    if streaming:
        df = stream_table(spark, args.data, table, args.files_per_batch)
    else:
        df = read_table(spark, args.data, table)
    return filter_raw_records(df, name) if name in _RAW_KINDS else df
