"""Run a price-tick job or query on Spark."""

from __future__ import annotations

import inspect
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace
from functools import partial

from pyspark.sql import SparkSession

from tickloom.commands import COMMANDS, Command, Opener, BatchInput, get_address_kind
from tickloom.ladder import WindowSet
from tickloom.options import StreamOptions
from tickloom.queries import catalogue
from tickloom.session import build_session
from tickloom.sources import MongoCollections

_ADDRESS_HELP = (
    "A TOPIC is kafka://HOST:PORT/TOPIC, lines:FOLDER or a folder. "
    "A document STORE is mongodb://HOST:PORT/DATABASE or a folder."
)

# Argparse settings for optional job parameters. Defaults come from each job's signature.
_SETTING_ARGUMENTS = {
    "ladder": {"type": WindowSet.parse, "help": "window lengths (default %(default)s)"},
    "lateness_seconds": {
        "type": int,
        "help": "how long results wait for stragglers (default %(default)s)",
    },
    "horizon_seconds": {
        "type": int,
        "help": "how far a tick looks ahead (default %(default)s)",
    },
    "silence_seconds": {
        "type": int,
        "help": "the silence that ends a session (default %(default)s)",
    },
    "window_seconds": {
        "type": int,
        "help": "length of a reporting window (default %(default)s)",
    },
    "quiet_seconds": {
        "type": int,
        "help": "calm needed before the next alert (default %(default)s)",
    },
    "threshold": {
        "type": float,
        "help": "least absolute z-score that alerts (default %(default)s)",
    },
    "all_fields": {
        "action": "store_true",
        "help": "pass on every further field of a response",
    },
    "show": {"action": "store_true", "help": "also print the output, untruncated"},
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.action(arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description=__doc__, epilog=_ADDRESS_HELP)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_kwargs = {
            "help": _get_doc_summary(command.job),
            "description": command.job.__doc__,
            "epilog": _ADDRESS_HELP,
        }
        _add_job_arguments(subparsers.add_parser(name, **help_kwargs), command)

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=catalogue(), metavar="NAME")
    query_parser.add_argument("data_dir", metavar="FOLDER")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )
    query_parser.set_defaults(action=_run_query)
    return parser


def _add_job_arguments(parser: ArgumentParser, command: Command) -> None:
    for name, parameter in inspect.signature(command.job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name in command.openers:
            parser.add_argument(
                flag, required=True, metavar=get_address_kind(command.openers[name])
            )
        elif name == "options":
            _add_stream_arguments(parser)
        elif name != "spark":
            parser.add_argument(
                flag, default=parameter.default, **_SETTING_ARGUMENTS[name]
            )
    parser.set_defaults(action=partial(_run_job, command))


def _add_stream_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for offsets and state; reuse it to resume",
    )
    group.add_argument(
        "--first-offsets",
        default="latest",
        help="where a new job begins: latest (default) or earliest",
    )
    group.add_argument(
        "--drain", action="store_true", help="process what is there and stop"
    )
    group.add_argument(
        "--interval-seconds",
        type=float,
        default=0,
        help="least time between micro-batches",
    )
    group.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (folders) per micro-batch",
    )


def _run_job(command: Command, arguments: Namespace) -> None:
    spark = build_session(f"tickloom-{arguments.command}")
    resolved_args = vars(arguments) | {"spark": spark}
    resolved_args |= {
        name: _open(spark, opener, resolved_args[name], arguments)
        for name, opener in command.openers.items()
    }
    parameters = inspect.signature(command.job).parameters
    if "options" not in parameters:
        command.job(**{name: resolved_args[name] for name in parameters})
        return
    resolved_args["options"] = StreamOptions(
        **{field.name: resolved_args[field.name] for field in fields(StreamOptions)}
    )
    with _stop_on_signal() as stop_event:
        command.job(**{name: resolved_args[name] for name in parameters}).run(
            stop_event
        )


def _open(
    spark: SparkSession, opener: Opener, address: str, arguments: Namespace
) -> object:
    resource = opener(address)
    if isinstance(resource, MongoCollections) and "ladder" in arguments:
        resource = replace(resource, ladder=arguments.ladder)
    return opener.read(spark, resource) if isinstance(opener, BatchInput) else resource


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_query(arguments: Namespace) -> None:
    result_df = catalogue()[arguments.name](
        build_session(f"tickloom-{arguments.name}"), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _list_queries(_: Namespace) -> None:
    for name, query in catalogue().items():
        print(f"{name:27} {_get_doc_summary(query)}")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
