"""Command-line interface: ``python -m shelfcast <job> --data-dir DIR --out-dir DIR [options]``.

Each job in ``shelfcast.plans`` is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shelfcast import plans
from shelfcast.config import ForecastConfig
from shelfcast.errors import ShelfcastError
from shelfcast.models.boosting import PRESETS, BoostedTrees
from shelfcast.session import build_session
from shelfcast.storage.outputs import Outputs
from shelfcast.storage.staging import staging_scope

Job = Callable[..., DataFrame]

_NON_OPTION_PARAMS = ("spark", "out_dir", "config", "learner")
# These settings depend on columns that can only be supplied through the Python API.
_NON_CLI_CONFIG_FIELDS = ("keys", "id_feature", "extra_features")


def available_jobs() -> dict[str, Job]:
    """Return the jobs by name: the public functions in ``plans`` that take a session and return a DataFrame."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if function.__module__ == module.name and not name.startswith("_"):
                hints = typing.get_type_hints(function)
                if "spark" in hints and hints["return"] is DataFrame:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Daily demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out-dir", required=True, help="folder for tables, models and state"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
        )
        _add_options(subparser, job, _NON_OPTION_PARAMS)
        parameters = inspect.signature(job).parameters
        if "config" in parameters:
            _add_options(
                subparser.add_argument_group("forecast"),
                ForecastConfig,
                _NON_CLI_CONFIG_FIELDS,
            )
        if "learner" in parameters:
            tree_group = subparser.add_argument_group(
                "trees", "Each option overrides the preset."
            )
            tree_group.add_argument(
                "--preset",
                choices=PRESETS,
                default=_preset_name(parameters["learner"].default),
            )
            _add_options(tree_group, BoostedTrees, ["seed"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/<job>`` in the output directory, and print the first rows."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        options = _job_options(args)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    try:
        with staging_scope(spark):
            result = Outputs(spark, args.out_dir).write(
                f"results/{args.job.__name__}", args.job(spark, **options)
            )
    except (ShelfcastError, AnalysisException) as error:
        parser.exit(1, f"shelfcast: {error}\n")
    if args.show:
        result.show(args.show)


def _preset_name(learner: BoostedTrees) -> str:
    return next(name for name, preset in PRESETS.items() if preset == learner)


def _job_options(args: argparse.Namespace) -> dict[str, Any]:
    options = _get_provided_options(args, args.job)
    parameters = inspect.signature(args.job).parameters
    if "out_dir" in parameters:
        options["out_dir"] = args.out_dir
    if "config" in parameters:
        options["config"] = ForecastConfig(
            **_get_provided_options(args, ForecastConfig)
        )
    if "learner" in parameters:
        options["learner"] = replace(
            PRESETS[args.preset], **_get_provided_options(args, BoostedTrees)
        )
    return options


def _add_options(
    group: Any, target: Callable[..., Any], exclude: Sequence[str]
) -> None:
    """Add one option per parameter of a function or dataclass, inferring its type from the annotation."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name in exclude:
            continue
        origin = typing.get_origin(hints[name])
        type_args = typing.get_args(hints[name])
        if origin is typing.Literal:
            type_kwargs = {"choices": type_args}
        else:
            type_kwargs = {
                "type": type_args[0] if type_args else hints[name],
                "metavar": name.split("_")[-1].upper(),
            }
        is_required = parameter.default is inspect.Parameter.empty
        group.add_argument(
            f"--{name.replace('_', '-')}",
            dest=f"{target.__name__}.{name}",
            nargs="+" if origin in (tuple, Sequence) else None,
            required=is_required,
            help=None if is_required else f"default: {parameter.default}",
            **type_kwargs,
        )


def _get_provided_options(
    args: argparse.Namespace, target: Callable[..., Any]
) -> dict[str, Any]:
    """Return the options of ``target`` that were explicitly set on the command line."""
    prefix = f"{target.__name__}."
    return {
        name.removeprefix(prefix): tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
        if name.startswith(prefix) and value is not None
    }
