"""Command-line interface: ``python -m shelfwright JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from shelfwright import jobs
from shelfwright.fields import Fields, parse_field
from shelfwright.session import build_session


def _discover_public_jobs() -> Iterator[Callable[..., DataFrame]]:
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module_info.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            yield from (
                job
                for name, job in functions
                if job.__module__ == module_info.name and not name.startswith("_")
            )


JOBS = {job.__name__: job for job in _discover_public_jobs()}

_ARGUMENT_TYPES = {
    str: {"type": str},
    int: {"type": int},
    Sequence[int]: {"type": int, "nargs": "+"},
    Fields: {"type": parse_field, "nargs": "*"},
}

_PARAMETER_HELP = {
    "data_dir": "the folder of tables to read",
    "output_dir": "where to publish changes; give data_dir to update in place (default: a new folder)",
    "folder": "a folder of CSV and XLSX files",
    "run_date": "YYYY-MM-DD (default: that of the run in the inbox, or else today)",
    "table": "the name of a table, such as products or import_ledger",
    "file_ids": "ids from the table feed_files",
    "stale_policy": "archive, flag, none, or company for the company's own setting (default: %(default)s)",
    "company_id": "the company on whose behalf the job runs",
    "extra_fields": "columns of your own, each as name:LABEL or name:LABEL:decimal",
    "files_per_batch": "Parquet files per micro-batch (default: all that have arrived)",
}


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run the selected job from ``offered``, then print its report or write it as Parquet."""
    arguments = vars(_build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    job_name, report_dir, rows_to_show = (
        arguments.pop(name) for name in ("job", "report_dir", "show")
    )
    report = offered[job_name](build_session(arguments.pop("local_cores")), **arguments)
    if report_dir:
        report.write.parquet(report_dir)
    else:
        report.show(rows_to_show, truncate=40)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwright", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--report-dir", help="write the whole report to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="otherwise, how many of its rows to print",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many threads of this machine"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job parameter as a CLI argument if its type is supported. Other types require the Python API."""
    annotation = parameter.annotation
    accepted_types = (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    arg_kwargs = next(
        (
            kwargs
            for arg_type, kwargs in _ARGUMENT_TYPES.items()
            if arg_type in accepted_types
        ),
        None,
    )
    description = _PARAMETER_HELP.get(parameter.name, "default: %(default)s")
    if arg_kwargs and parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **arg_kwargs, help=description)
    elif arg_kwargs:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, **arg_kwargs, default=parameter.default, help=description
        )
