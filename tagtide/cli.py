"""Run any job from the command line. Options are derived from the job's parameters."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame

from tagtide import plans, streaming
from tagtide.execution import scratch_scope
from tagtide.session import build_session

Job = Callable[..., DataFrame]


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, spark_conf, save_to, show_rows = (
        options.pop(name) for name in ("job", "master", "conf", "save_to", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark = build_session(master, dict(spark_conf))
    with scratch_scope(spark) as scratch_dir:
        spark.sparkContext.setCheckpointDir(scratch_dir)
        result = job(spark, **options)
        if save_to:
            result.write.parquet(save_to)
        else:
            result.show(show_rows, truncate=80)


def find_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find public functions that take ``spark``, ``data_dir`` and options, and return a DataFrame.

    By default, all modules of ``plans`` and ``streaming`` are searched.
    """
    modules = modules or [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--save-to", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="else print this many rows of it"
    )
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=parameter.default is parameter.empty,
                help=_format_default_help(parameter),
                **_get_argument_kwargs(parameter.annotation),
            )
    return parser


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = (
        p for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    )
    required = [p.name for p in positional if p.default is p.empty]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_argument_kwargs(annotation) -> dict:
    if get_origin(annotation) in (UnionType, Union):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    arg_type = get_origin(annotation) or annotation
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        datetime: {"type": _instant, "metavar": "YYYY-MM-DDTHH:MM"},
        Sequence: {"nargs": "*"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
        Callable: {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
    }
    return kwargs_by_type.get(arg_type, {"type": arg_type})


def _format_default_help(parameter: inspect.Parameter) -> str | None:
    default = parameter.default
    return None if default is None or callable(default) else f"default: {default}"


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
