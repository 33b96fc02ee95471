"""Run any job from the command line or through spark-submit."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame

from tillmark import analysis, plans, profiling, reporting
from tillmark.operators.checks import CheckFailed
from tillmark.plans.register import get_job_description
from tillmark.policy import ReportingWindow
from tillmark.reporting.catalogue import MEASURE_FOLDERS
from tillmark.session import start_session
from tillmark.sources.extracts import stage_extracts
from tillmark.sources.staging import ORDERS, RETURNS, TEXT_COLUMNS
from tillmark.streaming import jobs as streams
from tillmark.streaming.arrivals import read_arrivals

LOG = logging.getLogger(__name__)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take `spark` and a `source` or `staging` location and return a DataFrame."""
    jobs = {}
    for package in (profiling, plans, analysis, reporting):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] in (
                    ["spark", "source"],
                    ["spark", "staging"],
                )
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and has_job_params
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


def _get_job_options(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, reading the value as JSON with a fallback to plain text. Floats are parsed as `Decimal`."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not '{text}'")
    try:
        return name, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_batch_jobs().items():
        print(
            f"{name}({', '.join(_get_job_options(job))})\n    {get_job_description(job)}"
        )


def _list_measures(_: argparse.Namespace) -> None:
    for folder, measures in MEASURE_FOLDERS.items():
        print(
            folder,
            *(f"    {name}: {title}" for name, title in measures.items()),
            sep="\n",
        )


def _stage(arguments: argparse.Namespace) -> None:
    extract_paths = {
        table: path for table in TEXT_COLUMNS if (path := getattr(arguments, table))
    }
    if not extract_paths:
        raise SystemExit("name at least one extract to load")
    stage_extracts(
        start_session(), extract_paths, arguments.root, arguments.line_breaks
    ).show(100, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    job = discover_batch_jobs()[arguments.job]
    parameters = dict(arguments.parameters)
    if unknown := parameters.keys() - _get_job_options(job):
        raise SystemExit(
            f"{arguments.job}({', '.join(_get_job_options(job))}) doesn't take {', '.join(sorted(unknown))}"
        )
    if "window" in parameters:
        parameters["window"] = ReportingWindow(*parameters["window"])
    result = job(start_session(), arguments.source, **parameters)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.orderBy(*result.columns[:3]).show(arguments.rows, truncate=60)


def _stream(arguments: argparse.Namespace) -> None:
    spark = start_session()
    inputs = [read_arrivals(spark, arguments.orders, ORDERS, arguments.files_per_batch)]
    if "returns" in arguments:
        inputs.append(
            read_arrivals(spark, arguments.returns, RETURNS, arguments.files_per_batch)
        )
    if "caps_source" in arguments:
        inputs.append(streams.get_product_caps(spark, arguments.caps_source))
    arguments.start(
        *inputs, arguments.output, arguments.every, ReportingWindow(*arguments.years)
    ).awaitTermination()


def _add_stream_subparsers(parser: argparse.ArgumentParser) -> None:
    extra_inputs_by_job = {
        streams.start_clean_orders: {},
        streams.start_daily_sales: {},
        streams.start_returned_orders: {
            "returns": "folder in which return notices arrive"
        },
        streams.start_cap_breaches: {
            "caps_source": "star or staging folder from which to derive the caps"
        },
    }
    subparsers = parser.add_subparsers(required=True)
    for start_fn, extra_inputs in extra_inputs_by_job.items():
        job_parser = subparsers.add_parser(
            start_fn.__name__.removeprefix("start_"), help=get_job_description(start_fn)
        )
        job_parser.add_argument("orders", help="folder in which order rows arrive")
        for name, help_text in extra_inputs.items():
            job_parser.add_argument(name, help=help_text)
        job_parser.add_argument("output")
        job_parser.add_argument(
            "--every",
            help='interval such as "10 minutes"; without it, stop once caught up',
        )
        job_parser.add_argument("--files-per-batch", type=int)
        job_parser.add_argument(
            "--years",
            type=int,
            nargs=2,
            default=(),
            help="first and last year to report on",
        )
        job_parser.set_defaults(command=_stream, start=start_fn)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the batch jobs").set_defaults(
        command=_list_jobs
    )
    subparsers.add_parser("measures", help="list the named measures").set_defaults(
        command=_list_measures
    )

    stage_parser = subparsers.add_parser(
        "stage", help="load CSV extracts into <root>/staging"
    )
    stage_parser.add_argument("root")
    for table in TEXT_COLUMNS:
        stage_parser.add_argument(
            f"--{table.removeprefix('staging_').replace('_', '-')}",
            dest=table,
            metavar="CSV",
        )
    one_line_help = "no value holds a line break, so many tasks may share a file"
    stage_parser.add_argument(
        "--one-line-records",
        dest="line_breaks",
        action="store_false",
        help=one_line_help,
    )
    stage_parser.set_defaults(command=_stage)

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.add_argument("job", choices=discover_batch_jobs(), metavar="job")
    run_parser.add_argument("source", help="a staging folder or a published star")
    run_parser.add_argument(
        "parameters", nargs="*", type=_parameter, metavar="name=value"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument("--rows", type=int, default=50, help="rows to show")
    run_parser.set_defaults(command=_run)

    _add_stream_subparsers(subparsers.add_parser("stream", help="run a streaming job"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if a data quality check fails, so that a scheduler blocks downstream jobs."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except CheckFailed as error:
        LOG.error("%s", error)
        return 1
    return 0
