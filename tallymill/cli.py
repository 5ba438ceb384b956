"""Command-line interface: one subcommand per batch job, plus ``query``, ``load`` and ``stream``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.incremental.prices import load_prices
from tallymill.incremental.traffic import load_host_totals, load_sessions
from tallymill.incremental.words import load_word_counts
from tallymill.jobs import corpus, graph, ingest, prices, traffic
from tallymill.plans.catalog import QUERIES
from tallymill.session import build_session
from tallymill.sources.prices import read_price_lines
from tallymill.sources.sinks import write_table
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.text import is_archive, read_file_lines, read_lines
from tallymill.streaming import retries as retry_streams
from tallymill.streaming import sessions as session_streams
from tallymill.streaming import totals as total_streams
from tallymill.streaming import traffic as traffic_streams
from tallymill.streaming.runner import read_parquet_stream, read_text_stream

# Load name -> (load function, reader for its input batches).
LOADERS = {
    "host_totals": (load_host_totals, read_lines),
    "sessions": (load_sessions, read_lines),
    "word_counts": (load_word_counts, read_file_lines),
    "prices": (load_prices, read_price_lines),
}

# Stream name -> (start function, line table whose schema Parquet input must match).
STREAMS = {
    "log_ingest": (traffic_streams.start_log_ingest, "access_log"),
    "daily_requests": (traffic_streams.start_daily_requests, "access_log"),
    "error_windows": (traffic_streams.start_error_windows, "access_log"),
    "visits": (traffic_streams.start_visits, "access_log"),
    "top_images": (traffic_streams.start_top_images, "access_log"),
    "sessions": (session_streams.start_sessions, "access_log"),
    "failure_retries": (retry_streams.start_failure_retries, "access_log"),
    "word_counts": (total_streams.start_word_counts, "corpus_lines"),
    "latest_prices": (total_streams.start_latest_prices, "stock_csv_lines"),
    "degrees": (total_streams.start_degrees, "edge_file_lines"),
}

Choice = TypeVar("Choice")


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on a data directory. If an output directory is given, also write the full result there."""
    result = _resolve_choice("query", name, QUERIES)(spark, data_dir)
    return write_table(result, f"{output}/{name}") if output else result


def load(
    spark: SparkSession, name: str, input_path: str, table: str, delivery: str
) -> DataFrame:
    """Merge a batch of files into an incremental table.

    The delivery argument is the batch ID. A batch that has already been loaded is skipped.
    """
    loader, reader = _resolve_choice("load", name, LOADERS)
    return loader(reader(spark, input_path), table, delivery).read()


def stream(
    spark: SparkSession, name: str, inbox: str, output: str, every: str = ""
) -> None:
    """Process new files in a directory. Keep running if given a trigger interval such as "1 minute".

    Files are read as text, or as Parquet line tables if the directory name ends in ".parquet".
    """
    start_stream, table = _resolve_choice("stream", name, STREAMS)
    if is_archive(inbox):
        lines = read_parquet_stream(spark, inbox, SCHEMAS[table])
    elif table == "stock_csv_lines":
        raise SystemExit(
            "Price records are ordered by line_id, so this stream needs a folder of line tables."
        )
    else:
        lines = read_text_stream(spark, inbox)
    start_stream(
        lines, output, {"processingTime": every} if every else None
    ).awaitTermination()


def _resolve_choice(kind: str, name: str, choices: Mapping[str, Choice]) -> Choice:
    if name not in choices:
        raise SystemExit(
            f"There is no {kind} {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


COMMANDS: tuple[Callable, ...] = (
    corpus.corpus_report,
    corpus.top_words,
    corpus.count_words,
    corpus.count_bigrams,
    corpus.clean_corpus,
    corpus.corpus_index,
    corpus.find_phrase,
    traffic.traffic_report,
    traffic.top_hosts_by_session_time,
    traffic.monthly_session_time_ranking,
    traffic.top_images_per_year,
    traffic.monthly_active_days,
    traffic.monthly_active_weekdays,
    traffic.estimate_distinct_hosts,
    traffic.page_association_rules,
    traffic.outage_impact,
    traffic.heavy_traffic_segments,
    prices.stock_report,
    prices.stock_daily_series,
    prices.stock_reconciliation,
    prices.query_prices,
    graph.graph_report,
    graph.related_vertices,
    graph.graph_backlink_store,
    graph.links_into,
    ingest.ingest_access_log,
    ingest.ingest_prices,
    ingest.ingest_graph,
    query,
    load,
    stream,
)

_COMMAND_REGISTRIES = {
    query: QUERIES,
    load: {name: loader for name, (loader, _) in LOADERS.items()},
    stream: {name: start_stream for name, (start_stream, _) in STREAMS.items()},
}


def _format_choices_help(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in functions.items()
    )


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a Spark job and show the top of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__,
            help=description.split(".")[0],
            description=description,
            epilog=_format_choices_help(_COMMAND_REGISTRIES.get(command, {})),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(name)
            elif isinstance(default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default!r}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    args = vars(build_parser(commands).parse_args(argv))
    command = args.pop("command")
    result = command(build_session(f"tallymill {command.__name__}"), **args)
    if isinstance(result, DataFrame):
        result.show(50, truncate=80)
