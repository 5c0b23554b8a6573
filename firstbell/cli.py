"""Command-line interface for running any job by name."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from firstbell.plans.catalog import Job, get_all_jobs
from firstbell.plans.end_to_end import STAGES
from firstbell.session import build_session

# Extra argparse options, keyed by job parameter name.
_CLI_OPTIONS = {
    "stage": {"choices": STAGES, "help": "run only this stage"},
    "model_dir": {
        "metavar": "FOLDER",
        "help": "use this saved model instead of training",
    },
    "first_year": {
        "type": int,
        "metavar": "YEAR",
        "help": "earliest year of opening (default: %(default)s)",
    },
    "max_attempts": {
        "type": int,
        "metavar": "N",
        "help": "attempts of a request that count (default: %(default)s)",
    },
    "window_days": {
        "type": int,
        "metavar": "N",
        "help": "days of prices after listing (default: %(default)s)",
    },
}


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firstbell", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        if "output_dir" in parameters:
            subparser.add_argument(
                "output_dir", help="folder for the job's tables, quarantine and reports"
            )
        for param in list(parameters.values())[2:]:
            if param.name != "output_dir" and param.kind != param.VAR_KEYWORD:
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=param.default, **_CLI_OPTIONS.get(param.name, {})
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print unless saving",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job, save_path, num_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firstbell").setLevel(logging.INFO)

    try:
        result = job(build_session(master), **options)
    except FileNotFoundError as exc:
        raise SystemExit(f"firstbell: {exc}") from exc
    if save_path:
        result.write.parquet(save_path)
    else:
        result.orderBy(*result.columns[:2]).show(num_rows, truncate=40)
