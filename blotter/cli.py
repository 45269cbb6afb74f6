"""Command-line interface. Run with ``python -m blotter``, or pass ``blotter/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from blotter import catalog
from blotter.functions.geo import Point
from blotter.plans.report import CODE_FILE, INCIDENT_FOLDER, run_report
from blotter.session import build_session
from blotter.sources.layout import ROWS_PER_FILE, compact
from blotter.sources.loads import InvalidLineError, load_code_csv, load_incident_csv
from blotter.streaming.inputs import read_line_stream
from blotter.streaming.loading import append_records, parse_and_deduplicate_lines
from blotter.workspace import new_folder

_STRICT_HELP = "fail on an invalid line instead of quarantining it"

# Parsers for --set values, keyed by the parameter's type annotation. Any other type is parsed as JSON.
_PARAM_PARSERS = {
    str: str,
    date: date.fromisoformat,
    Point: lambda text: Point(*map(float, text.split(","))),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:32}{catalog.summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        options.run(build_session(f"blotter {options.command}"), options)
    except InvalidLineError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Load, audit and analyse police incident records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    report_parser = subparsers.add_parser(
        "report", help="run the whole analysis on CSV files"
    )
    report_parser.add_argument(
        "prefix",
        type=_non_blank,
        help=f"the folder that holds {CODE_FILE} and {INCIDENT_FOLDER}/",
    )
    report_parser.add_argument(
        "--output",
        help="a new folder for the results (default: one in the shared workspace)",
    )
    report_parser.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    report_parser.set_defaults(run=_report)

    for name, loader in (("incidents", load_incident_csv), ("codes", load_code_csv)):
        load_parser = subparsers.add_parser(
            f"load-{name}", help=f"load CSV {name} into a typed table"
        )
        load_parser.add_argument("source", help="a CSV file, or a folder of them")
        load_parser.add_argument(
            "target", help="a new folder for the table and its quarantine"
        )
        load_parser.add_argument("--strict", action="store_true", help=_STRICT_HELP)
        load_parser.set_defaults(run=_load, loader=loader)

    watch_parser = subparsers.add_parser(
        "watch",
        help="load incident CSV files as they arrive, dropping repeated records",
    )
    watch_parser.add_argument(
        "inbox", help="the folder into which finished files are moved"
    )
    watch_parser.add_argument(
        "target",
        help="the folder of the table and its checkpoint; give it again to resume",
    )
    watch_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute" (default: catch up and stop)',
    )
    watch_parser.set_defaults(run=_watch)

    compact_parser = subparsers.add_parser(
        "compact",
        help="rewrite a Parquet table of many small files into a few large ones",
    )
    compact_parser.add_argument(
        "source", help="the table to read, which is left as it is"
    )
    compact_parser.add_argument("target", help="a new folder for the verified copy")
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="default: %(default)s"
    )
    compact_parser.set_defaults(run=_compact)

    run_parser = subparsers.add_parser("run", help="run one job on the stored tables")
    run_parser.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output",
        help="a folder for the files that the job itself writes, if it writes any",
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the returned rows as Parquet (default: show the first rows)",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.set_defaults(run=_run_job)
    return parser


def _non_blank(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be blank")
    return text


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    output_dir = options.output or new_folder(spark, "report")
    run_report(spark, options.prefix, output_dir, options.strict)
    print(f"The report is in {output_dir}/text")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.loader(spark, options.source, options.target, options.strict)
    print(
        f"Loaded {result.table().count()} lines and quarantined {result.quarantine().count()} in {options.target}"
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    append_records(
        parse_and_deduplicate_lines(read_line_stream(spark, options.inbox)),
        options.target,
        options.every,
    ).awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact(spark.read.parquet(options.source), options.target, options.rows_per_file)
    print(f"{options.target} holds exactly the rows of {options.source}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.job]
    settings = (
        [*options.set, f"output_dir={options.output}"]
        if options.output
        else options.set
    )
    result_df = job(
        spark,
        options.data_dir,
        **dict(_parse_job_param(job, setting) for setting in settings),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _parse_job_param(job: catalog.Job, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{job.__name__} has no parameter {name}. It takes: {', '.join(parameters) or 'none'}."
        )
    annotation = parameters[name].annotation
    parser = next(
        (
            parse
            for type_, parse in _PARAM_PARSERS.items()
            if annotation in (type_, type_ | None)
        ),
        json.loads,
    )
    try:
        return name, parser(raw_value)
    except (TypeError, ValueError) as error:
        raise SystemExit(f"Cannot read {setting}: {error}") from error
