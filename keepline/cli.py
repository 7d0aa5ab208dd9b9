"""The command line: ``python -m keepline JOB --source-dir FOLDER [--output-dir FOLDER]``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from keepline import streaming
from keepline.errors import KeeplineError
from keepline.plans import assistant, business, intake, modelling, retention
from keepline.plans.assistant.query_service import QueryService, Status
from keepline.session import build_session

# Job parameters exposed as CLI options. Each job only gets the options that appear in its signature.
OPTIONS = {
    "source_dir": {"required": True, "help": "folder of the source tables"},
    "output_dir": {
        "help": "folder to write to; a new one under spark.checkpoint.dir by default"
    },
    "model_dir": {
        "help": "model folder of a training job, to use instead of the saved model"
    },
    "split_dir": {
        "help": "output folder of prepare_churn_splits or prepare_offer_splits, to train or test on"
    },
    "threshold": {"type": float, "help": "score from which churn is predicted"},
    "load_files_dir": {"help": "output folder of export_load_files"},
    "value_dir": {"help": "output folder of prepare_customer_value"},
    "shortlist": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "models to put on the shortlist",
    },
    "files_per_batch": {"type": int, "help": "most files to read in one batch"},
    "poll_interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
}


def get_all_jobs() -> dict[str, Callable]:
    packages = (intake, business, modelling, retention, assistant, streaming)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    parser = argparse.ArgumentParser(
        "keepline", description="Subscriber retention analytics on Apache Spark."
    )
    add_command = add_job_commands(parser, get_all_jobs())
    ask_parser = add_command(
        "ask", help="Answer one question through the guarded query service, and log it."
    )
    for option in ("source_dir", "output_dir", "model_dir"):
        ask_parser.add_argument(_option_to_flag(option), **OPTIONS[option])
    ask_parser.add_argument("--question", required=True)
    ask_parser.add_argument(
        "--statement", help="not needed for a question about the churn model"
    )
    ask_parser.set_defaults(action=_answer_question)
    return run_command(parser, argv)


def add_job_commands(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    options: Mapping[str, dict] = OPTIONS,
) -> Callable[..., argparse.ArgumentParser]:
    """Add a subcommand to ``parser`` for each job and return a function for adding more subcommands."""
    add_command = parser.add_subparsers(
        dest="command", required=True, metavar="JOB"
    ).add_parser
    for name, job in jobs.items():
        configure_job_parser(
            add_command(
                name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
            ),
            job,
            options,
        )
    return add_command


def configure_job_parser(
    parser: argparse.ArgumentParser,
    job: Callable,
    options: Mapping[str, dict] = OPTIONS,
) -> None:
    """Configure ``parser`` to run ``job``, adding the ``options`` that match the job's parameters."""
    parser.description = inspect.getdoc(job)
    for option, parameter in inspect.signature(job).parameters.items():
        if option in options:
            parser.add_argument(
                _option_to_flag(option), default=parameter.default, **options[option]
            )
    parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; else its first rows are shown",
    )
    parser.set_defaults(action=partial(_run_job, job))


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> int:
    """Run the command in ``argv`` and return the exit status. A ``KeeplineError`` is printed without a traceback."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command", parser.prog)
    action = options.pop("action")
    try:
        return action(build_session(f"keepline {command}"), **options)
    except KeeplineError as error:
        print(f"{command}: {error}", file=sys.stderr)
        return 1


def _option_to_flag(option: str) -> str:
    return f"--{option.replace('_', '-')}"


def _run_job(
    job: Callable, spark: SparkSession, result: str | None, **options: object
) -> int:
    df = job(spark, **options)
    if result:
        df.write.parquet(result)
    else:
        df.show(truncate=40)
    return 0


def _answer_question(
    spark: SparkSession, question: str, statement: str | None, **folders: str | None
) -> int:
    response = QueryService(spark, **folders).run(question, statement)
    print(response.answer)
    return 0 if response.status is Status.SUCCESS else 1
