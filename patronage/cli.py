"""Run a job from the command line: `python -m patronage brand_ratings /data --output-dir /out`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from patronage.plans import (
    brands,
    delivered,
    explore,
    factorization,
    files,
    matrices,
    members,
    merchants,
    neighbors,
    popular,
    postings,
    scoring,
    streams,
    studies,
)
from patronage.session import build_session

_JOB_MODULES = (
    members,
    postings,
    brands,
    merchants,
    files,
    delivered,
    matrices,
    popular,
    neighbors,
    factorization,
    scoring,
    studies,
    streams,
    explore,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the extracts")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the result's rows"
        )
        for parameter in _get_job_options(job):
            for option in _fields(parameter) or [parameter]:
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    default=option.default,
                    help="default: %(default)s",
                    **_get_argument_kwargs(option.annotation),
                )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _fields(parameter: inspect.Parameter) -> list[inspect.Parameter]:
    """Return a dataclass parameter's fields as separate options, or [] for other parameters."""
    if not is_dataclass(parameter.annotation):
        return []
    fields = inspect.signature(parameter.annotation).parameters.values()
    return [
        field.replace(default=getattr(parameter.default, field.name))
        for field in fields
    ]


class _StorePairs(argparse.Action):
    """Argparse action that stores `NAME=VALUE` arguments in a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )


def _get_argument_kwargs(annotation: type) -> dict:
    type_args = get_args(annotation)
    if isinstance(annotation, UnionType):
        return _get_argument_kwargs(type_args[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is tuple:
        return {
            "type": type_args[0],
            "nargs": "+" if ... in type_args else len(type_args),
        }
    if get_origin(annotation) is Mapping:
        return {"action": _StorePairs, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": annotation}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    for parameter in filter(_fields, _get_job_options(job)):
        values = {field.name: options.pop(field.name) for field in _fields(parameter)}
        options[parameter.name] = parameter.annotation(**values)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
