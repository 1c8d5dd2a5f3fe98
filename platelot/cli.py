"""Restaurant inspection and tax lot analytics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from platelot.analytics.preparation import Grain
from platelot.plans.end_to_end import STAGES, Workspace
from platelot.plans.load import FeedLoader
from platelot.queries import feeds, quality, reports, streams, studies, tables
from platelot.schemas import FEEDS, Feed
from platelot.session import build_session
from platelot.sources.page_client import HttpPages
from platelot.sources.pages import PAUSE_SECONDS, audit_pulls
from platelot.sources.remote_feed import PAGE_SIZE, RemoteFeed
from platelot.sources.topics import KafkaTopic
from platelot.streaming.consumer import BATCH_SIZE

_FEEDS = {feed.name: feed for feed in FEEDS}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``platelot.queries``, keyed by name."""
    return {
        name: query
        for module in (feeds, streams, tables, reports, quality, studies)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platelot").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platelot", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for argument in positional:
            command_parser.add_argument(
                argument, choices=list(_FEEDS) if argument == "feed" else None
            )
        return command_parser

    fetch = add_command("fetch", _fetch, "url", "pages")
    fetch.add_argument(
        "--pull", type=int, default=1, help="a known number resumes that pull"
    )
    relay = add_command("relay", _relay, "workspace", "inspection_url", "lot_url")
    for paging_parser in (fetch, relay):
        paging_parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
        paging_parser.add_argument(
            "--pause", type=float, default=PAUSE_SECONDS, help="seconds a request"
        )
        paging_parser.add_argument("--max-records", type=int)

    publish = add_command("publish", _publish, "workspace", "feed", "pages")
    ingest = add_command("ingest", _ingest, "workspace", "feed")
    ingest.add_argument(
        "--reset", action="store_true", help="start over from the first message"
    )
    for streaming_parser in (publish, ingest):
        streaming_parser.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
        streaming_parser.add_argument(
            "--follow", action="store_true", help="run until interrupted"
        )

    add_command("replay", _replay, "workspace", "feed")
    add_command("prepare", _prepare, "workspace")
    analyse = add_command("analyse", _analyse, "workspace")
    add_command("insights", _insights, "workspace")
    run_all = add_command("run", _run, "workspace", "inspection_pages", "lot_pages")
    run_all.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    for multi_feed_parser in (relay, run_all):
        multi_feed_parser.add_argument(
            "--kafka", nargs=3, metavar=("SERVERS", "INSPECTION_TOPIC", "LOT_TOPIC")
        )
    for consumer_parser in (ingest, run_all):
        help_text = "most messages per batch; 0 for all that are waiting"
        consumer_parser.add_argument(
            "--batch-size", type=int, default=BATCH_SIZE, help=help_text
        )
    for analysis_parser in (analyse, run_all):
        analysis_parser.add_argument(
            "--grain", type=Grain, choices=list(Grain), default=Grain.VIOLATION
        )
        analysis_parser.add_argument(
            "--as-of-year", type=int, help="default: the current year"
        )

    add_command("queries", _list_queries)
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(get_builtin_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(master=options.master)


def _create_workspace(options: argparse.Namespace) -> Workspace:
    return Workspace(_create_session(options), options.workspace)


def _create_loader(
    options: argparse.Namespace, batch_size: int | None = None
) -> FeedLoader:
    topic = KafkaTopic(*options.kafka) if options.kafka else None
    return _create_workspace(options).loader(_FEEDS[options.feed], topic, batch_size)


def _get_kafka_topics(options: argparse.Namespace) -> dict[Feed, KafkaTopic]:
    servers, *topic_names = options.kafka or [None]
    return {feed: KafkaTopic(servers, name) for feed, name in zip(FEEDS, topic_names)}


def _fetch(options: argparse.Namespace) -> None:
    """Fetch a paginated remote feed and save the responses to a folder."""
    source = HttpPages(options.url)
    feed = RemoteFeed(
        _create_session(options), source, options.pages, options.pull, options.page_size
    )
    audit_pulls(feed.responses(options.max_records, options.pause)).show()


def _relay(options: argparse.Namespace) -> None:
    """Page through both remote feeds, publishing each page to its topic as it arrives."""
    urls = dict(zip(FEEDS, (options.inspection_url, options.lot_url)))
    paging_args = options.page_size, options.max_records, options.pause
    for name, counts in (
        _create_workspace(options)
        .relay(urls, _get_kafka_topics(options), *paging_args)
        .items()
    ):
        print(name, dict(counts))


def _publish(options: argparse.Namespace) -> None:
    """Publish records from fetched pages to the feed's topic."""
    print(
        dict(_create_loader(options).publish(options.pages, drain=not options.follow))
    )


def _ingest(options: argparse.Namespace) -> None:
    """Consume the feed's topic into its typed table and quarantine."""
    loader = _create_loader(options, options.batch_size)
    if options.reset:
        loader.table.reset()
    print(dict(loader.ingest(drain=not options.follow)))


def _replay(options: argparse.Namespace) -> None:
    """Replay quarantined messages into the table, setting values that fail to cast to null."""
    table = _create_workspace(options).loader(_FEEDS[options.feed]).table
    print({"replayed": table.replay_quarantine()})


def _prepare(options: argparse.Namespace) -> None:
    """Deduplicate the ingested tables and join restaurants to their lots."""
    _create_workspace(options).prepare()


def _analyse(options: argparse.Namespace) -> None:
    """Clean and join the prepared tables, and export the reports as CSV."""
    print(
        _create_workspace(options)
        .analyse(options.as_of_year, options.grain)
        .exports.folder
    )


def _insights(options: argparse.Namespace) -> None:
    """Derive chart data and findings from the exported reports."""
    _print_findings(_create_workspace(options).insights().findings)


def _run(options: argparse.Namespace) -> None:
    """Run every stage up to the findings. Each feed is a folder of fetched pages, or a URL."""
    locations = options.inspection_pages, options.lot_pages
    sources = (
        HttpPages(loc) if loc.startswith(("http://", "https://")) else loc
        for loc in locations
    )
    topics = _get_kafka_topics(options)
    insights = _create_workspace(options).feeds_to_findings(
        *sources,
        options.as_of_year,
        options.grain,
        options.start_at,
        topics,
        options.batch_size,
    )
    _print_findings(insights.findings)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    print(
        "\n".join(
            f"{name:32}{query.__doc__}" for name, query in get_builtin_queries().items()
        )
    )


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of source tables."""
    result = get_builtin_queries()[options.name](
        _create_session(options), options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _print_findings(findings: DataFrame) -> None:
    for finding in findings.orderBy("finding_no").collect():
        print(f"{finding.finding_no}. {finding.statement}")
