"""The command line: list the jobs, run one, or turn ``.sql`` exports into a table of lines."""

import argparse
from collections.abc import Sequence
from datetime import date

from tallyvault.catalog import JOBS
from tallyvault.loading.scripts import read_script_files
from tallyvault.operators.scenarios import Scenario, SettingError
from tallyvault.session import build_session
from tallyvault.sources.schemas import DUMP_LINES, SchemaError, SourceChangedError
from tallyvault.sources.tables import create_table

_SETTINGS = {
    "scenario": (str, "name to store the answers under"),
    "rate": (float, "annual interest rate, such as 0.045"),
    "threshold": (float, "growth that counts, in percent"),
    "window": (int, "days of the trailing mean"),
    "as_of": (date.fromisoformat, "last day that counts, as YYYY-MM-DD"),
    "seed": (int, "seed of a random draw"),
}

_USER_FACING_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    SchemaError,
    SettingError,
    SourceChangedError,
)


def _to_cli_flag(setting: str) -> str:
    return f"--{setting.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyvault", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="show all jobs").set_defaults(action=_list_jobs)

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=JOBS, metavar="JOB")
    run_cmd.add_argument("--input", required=True, help="folder that holds the tables")
    run_cmd.add_argument(
        "--output", help="folder to store results in; reuse it to resume a load"
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    group = run_cmd.add_argument_group(
        "settings", "the list of jobs shows which of these each takes"
    )
    for name, (arg_type, help_text) in _SETTINGS.items():
        group.add_argument(_to_cli_flag(name), type=arg_type, help=help_text)
    run_cmd.set_defaults(action=_run_job)

    import_cmd = subparsers.add_parser(
        "import-scripts", help="store .sql export files as dump_lines"
    )
    import_cmd.add_argument(
        "--input", required=True, help="a file, a folder or a pattern"
    )
    import_cmd.add_argument(
        "--output", required=True, help="folder to store dump_lines in"
    )
    import_cmd.set_defaults(action=_import_scripts)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for job in JOBS.values():
        print(
            f"{job.topic:<13}{job.name:<33}{job.summary}",
            *map(_to_cli_flag, job.settings),
        )


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    settings = {
        name: value
        for name in _SETTINGS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported_flags := [
        _to_cli_flag(name) for name in settings if name not in job.settings
    ]:
        raise SettingError(f"{job.name} does not take {' or '.join(unsupported_flags)}")
    Scenario(**{name: value for name, value in settings.items() if name != "seed"})
    spark = build_session(arguments.master)
    if job.stores_tables:
        result = job.run(spark, arguments.input, arguments.output, **settings)
    else:
        result = job.run(spark, arguments.input, **settings)
        if arguments.output:
            result = create_table(result, arguments.output, job.name)
    if arguments.show:
        result.show(arguments.show, truncate=False)


def _import_scripts(arguments: argparse.Namespace) -> None:
    lines = read_script_files(build_session(arguments.master), arguments.input)
    create_table(lines, arguments.output, DUMP_LINES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message on invalid settings, bad input or existing output."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except _USER_FACING_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
