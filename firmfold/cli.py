"""Command-line interface: `python -m firmfold <command> ...`."""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from firmfold.jobs import discover_jobs, writes_output
from firmfold.plans.directory.explore import execute_sql
from firmfold.plans.directory.runs import query_run, run_all_datasets, run_consolidation
from firmfold.plans.ingest.deliveries import reload_deliveries
from firmfold.plans.ingest.loading import convert_headerless, ingest_extract
from firmfold.plans.ingest.validation import validate_extracts
from firmfold.session import build_session
from firmfold.sources.catalog import SOURCE_SPECS
from firmfold.sources.folders import FILE_FORMATS, save_result
from firmfold.sources.inputs import Inputs, configured_inputs, extract_inputs
from firmfold.sources.landing import read_lines
from firmfold.sources.tables import read_table
from firmfold.streaming.ingest import start_file_ingest

_SPECS_BY_NAME = {spec.name: spec for spec in SOURCE_SPECS}
_ESCAPES = {"quote": '"', "backslash": "\\"}


def _build_inputs(args: argparse.Namespace) -> Inputs:
    if args.input.endswith(".json"):
        return configured_inputs(
            json.loads(Path(args.input).read_text(encoding="utf-8"))
        )
    specs = [
        replace(spec, stem=stem)
        for spec, stem in zip(SOURCE_SPECS, args.stems, strict=True)
    ]
    dialect = {"escape": _ESCAPES[args.escape], "multiline": not args.one_line}
    return extract_inputs(args.input, specs, encoding=args.encoding, **dialect)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate files from the three sources into validated domains and addresses."""
    options = {"single_file": args.single_file, "preview": args.preview}
    return run_consolidation(
        spark, _build_inputs(args), args.output, **options
    ).addresses


def _export_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage files from the three sources and write all seven derived datasets."""
    inputs = _build_inputs(args)
    return run_all_datasets(
        spark, inputs, args.output, args.date, single_file=args.single_file
    )


def _consolidate_and_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate files from the three sources, query the output with SQL, and save the result."""
    return query_run(spark, _build_inputs(args), args.statement, args.run_output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest one CSV extract as Parquet, adding version and load date metadata."""
    return ingest_extract(spark, args.input, args.output, args.delimiter, args.date)


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert CSV files without a header to Parquet."""
    return convert_headerless(
        spark, args.input, args.output, args.width, args.delimiter
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the files in a landing folder and write invalid lines to the output."""
    return validate_extracts(read_lines(spark, args.input), args.output)


def _reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate each new full delivery in a landing folder, overwriting the published output."""
    return reload_deliveries(spark, args.input, args.output)


def _ingest_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream one source's files from a landing folder, ingesting each file exactly once."""
    spec = _SPECS_BY_NAME[args.source]
    return start_file_ingest(
        spark, args.input, spec, args.output, args.interval
    ).result()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the three sources in a data folder."""
    views = {
        spec.view: read_table(spark, args.data_dir, spec.table) for spec in SOURCE_SPECS
    }
    views |= {name: discover_jobs()[name](spark, args.data_dir) for name in args.view}
    return execute_sql(spark, args.statement, views, "answer")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the named job on a data folder."""
    options = {"output": args.output} if args.output else {}
    return discover_jobs()[args.name](spark, args.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmfold")
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for positional in positionals:
            cmd.add_argument(positional)
        return cmd

    consolidate = add_command("consolidate", _consolidate, "input", "output")
    export_all = add_command("export-all", _export_all, "input", "output")
    ask = add_command("ask", _consolidate_and_query, "input", "statement", "save")
    ingest = add_command("ingest", _ingest, "input", "output")
    convert = add_command("convert", _convert, "input", "output")
    add_command("validate", _validate, "input", "output")
    add_command("reload", _reload, "input", "output")
    watch = add_command("watch", _ingest_stream, "input", "output")
    sql = add_command("sql", _run_sql, "data_dir", "statement")
    job = add_command("job", _run_job, "data_dir")

    consolidate.add_argument(
        "--preview", action="store_true", help="show ten rows of each source"
    )
    ingest.add_argument("--delimiter", help="default: that of the source, else a comma")
    convert.add_argument("--delimiter", default=",")
    convert.add_argument(
        "--width", type=int, help="default: as declared, else the widest line"
    )
    watch.add_argument("--source", choices=_SPECS_BY_NAME, required=True)
    watch.add_argument(
        "--interval", help="keep running, with a batch this often: '1 minute'"
    )
    sql.add_argument(
        "--view",
        action="append",
        default=[],
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="also offer this job's result as a view of the same name",
    )
    job.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="%(choices)s"
    )
    job.add_argument(
        "--output", help="where a job that stores tables of its own puts them"
    )
    for cmd in (consolidate, export_all):
        cmd.add_argument(
            "--single-file", action="store_true", help="one CSV file per data set"
        )
    for cmd in (consolidate, export_all, ask):
        cmd.epilog = "The input is a folder of CSV extracts, or a .json file that lists the inputs."
        cmd.add_argument(
            "--escape", choices=_ESCAPES, default="quote", help="of a quote in a cell"
        )
        cmd.add_argument(
            "--one-line", action="store_true", help="cells hold no line breaks"
        )
        cmd.add_argument("--encoding", choices=("UTF-8", "ISO-8859-1"), default="UTF-8")
        cmd.add_argument(
            "--stems",
            nargs=len(SOURCE_SPECS),
            metavar=tuple(spec.name.upper() for spec in SOURCE_SPECS),
            default=[spec.stem for spec in SOURCE_SPECS],
            help="the extracts' names without '.csv'; default: %(default)s",
        )
    for cmd in (export_all, ingest):
        cmd.add_argument(
            "--date", type=datetime.date.fromisoformat, help="default: today"
        )
    for cmd in (sql, job):
        cmd.add_argument("--save", help="replace this folder by the result")
    for cmd in (sql, job, ask):
        cmd.add_argument("--format", choices=FILE_FORMATS, default=FILE_FORMATS[0])
        cmd.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
        cmd.add_argument(
            "--many-files", action="store_true", help="instead of a single file"
        )
    ask.add_argument(
        "--run-output", help="where the run publishes; default: the shared folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _run_job
        and args.output
        and not writes_output(discover_jobs()[args.name])
    ):
        parser.error(
            f"{args.name} stores nothing of its own; use --save to keep its result"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("firmfold").setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if args.save:
        write_args = args.format, args.partition_by
        result_df = save_result(
            result_df, args.save, *write_args, many_files=args.many_files
        )
    result_df.show()
