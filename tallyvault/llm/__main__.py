"""Run and store one text job: ``python -m tallyvault.llm JOB --input IN --output OUT``."""

import argparse
from collections.abc import Sequence

from tallyvault.llm.jobs import JOBS
from tallyvault.session import build_session
from tallyvault.sources.schemas import SchemaError
from tallyvault.sources.tables import create_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Exit with a message on missing input, a schema error or existing output."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyvault.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output", required=True, help="folder to store <job>.parquet in"
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    arguments = parser.parse_args(argv)
    try:
        result = JOBS[arguments.job](build_session(arguments.master), arguments.input)
        create_table(result, arguments.output, arguments.job)
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
