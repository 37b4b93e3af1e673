"""Command-line interface: run a job, run the configured pipeline, or inspect a stored table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirlake.config import LakeConfig
from weirlake.jobs import JOBS
from weirlake.plans.lakehouse import Lakehouse
from weirlake.silver.versions import table_changes
from weirlake.sources.dataset import is_config_file
from weirlake.sources.stored import read_table, table_history

_STAGES = {
    "catch-up": Lakehouse.catch_up,
    "stream": Lakehouse.stream,
    "gold": Lakehouse.refresh_gold,
    "gold-changes": Lakehouse.follow_gold,
    "optimize": Lakehouse.optimize,
    "validate": Lakehouse.validate,
}
_TABLE_COMMANDS = {
    "show": read_table,
    "history": table_history,
    "changes": table_changes,
}
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirlake").setLevel(logging.INFO)
    options.action(options).show(options.show, truncate=False)


def _call_function(options: argparse.Namespace) -> DataFrame:
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_parameters(options.function)
    }
    data_dir = kwargs.get("data_dir", "")
    spark_conf = LakeConfig.load(data_dir).spark if is_config_file(data_dir) else {}
    return options.function(_create_session(options, spark_conf), **kwargs)


def _run_stage(options: argparse.Namespace) -> DataFrame:
    config = LakeConfig.load(options.config)
    return options.function(Lakehouse(_create_session(options, config.spark), config))


def _create_session(
    options: argparse.Namespace, spark_conf: Mapping[str, str]
) -> SparkSession:
    settings = {**_SESSION_DEFAULTS, **spark_conf, **dict(options.conf)}
    builder = SparkSession.builder.appName(f"weirlake {options.function.__name__}")
    return builder.config(map=settings).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirlake")
    groups = parser.add_subparsers(required=True)
    for group_name, help_text, functions, action in (
        ("run", "run one job over a dataset folder", JOBS, _call_function),
        (
            "pipeline",
            "run the pipeline that a TOML file describes",
            _STAGES,
            _run_stage,
        ),
        ("table", "look into a stored table", _TABLE_COMMANDS, _call_function),
    ):
        group = groups.add_parser(group_name, help=help_text)
        commands = group.add_subparsers(metavar="NAME", required=True)
        for name, function in functions.items():
            text = inspect.getdoc(function)
            command = commands.add_parser(
                name, help=text.splitlines()[0], description=text
            )
            command.set_defaults(action=action, function=function)
            _add_shared_options(command)
            if action is _run_stage:
                command.add_argument(
                    "--config", required=True, help="the pipeline's TOML file"
                )
            else:
                _add_parameters(command, function)
    return parser


def _add_shared_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--show", type=int, default=20, help="result rows to print")
    command.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a function's parameters after the SparkSession; each becomes a CLI option."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    for param in _get_parameters(function):
        flag = "--" + param.name.replace("_", "-")
        default = param.default
        if default is param.empty or default is None:
            command.add_argument(flag, required=default is param.empty)
        else:
            command.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
