"""Run a job from the command line. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tablewarden.errors import StatementRejectedError
from tablewarden.operators.mutations import Statement
from tablewarden.session import build_session
from tablewarden.smarthome import JOBS

log = logging.getLogger("tablewarden")

_OPTION_HELP = {
    "out_dir": "store that the job maintains; by default a new one under spark.checkpoint.dir",
    "inbox": "folder in which new files arrive; by default the stored feed is replayed",
    "namespace": "name or prefix of the catalog databases; by default derived from the store",
    "statements": 'each like {"op": "update", "where": "SQL", "assign": {"column": "SQL"}}',
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = {
        "default": parameter.default,
        "help": _OPTION_HELP.get(parameter.name, "default: %(default)s"),
    }
    match parameter.default:
        case tuple() if parameter.name == "statements":
            kwargs.update(type=Statement.parse, nargs="+")
        case bool():
            kwargs.update(action=argparse.BooleanOptionalAction)
        case date():
            kwargs.update(type=date.fromisoformat, default=date.today())
        case tuple((first, *_)):
            kwargs.update(type=type(first), nargs="+")
        case int() | float() as number:
            kwargs.update(type=type(number))
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tablewarden", description="Run a smart-home data job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="folder with one <name>.parquet per table and feed"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; by default it is shown"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a statement is rejected."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    output_path = options.pop("result")
    spark = build_session(options.pop("master"))
    try:
        result = job(spark, **options)
    except StatementRejectedError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
    return 0
