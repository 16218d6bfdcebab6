"""Command-line interface: ``python -m crossline <command> --option value``.

Each function in :mod:`crossline.commands` becomes a subcommand, and its parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from crossline.commands import COMMANDS
from crossline.session import build_session
from crossline.settings import SettingsError


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Callable] = COMMANDS
) -> None:
    """Run one command. Exit with status 2 if settings are missing or invalid."""
    parser = build_parser(commands)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crossline").setLevel(logging.INFO)
    try:
        command(build_session(), **options)
    except SettingsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser(commands: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser("crossline")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
    for parameter in parameters:
        kwargs = _get_argument_kwargs(parameter.annotation)
        if parameter.default is inspect.Parameter.empty:
            kwargs["required"] = True
        elif parameter.default:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **kwargs)


def _get_argument_kwargs(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        return _get_argument_kwargs(typing.get_args(annotation)[0])
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is list:
        return {"nargs": "+"}
    return {"type": annotation}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
