"""The command line: convert or partition one list, or run one of the jobs over a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from addonkeys.functions.formatting import escape_line
from addonkeys.functions.identifiers import FORMATS, KINDS
from addonkeys.operators.conversion import MixedListError, convert
from addonkeys.operators.partitioning import classify, kind_counts, partition
from addonkeys.plans import (
    catalog,
    conversions,
    estimates,
    history,
    lists,
    misses,
    ownership,
    partitions,
    requests,
    steps,
    streams,
)
from addonkeys.session import build_session
from addonkeys.sinks.current_catalog import CatalogReplica
from addonkeys.sinks.exports import write_by_kind, write_lines
from addonkeys.sinks.output import JobOutput
from addonkeys.sinks.snapshot import read_snapshot
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.lists import read_inline_or_files

log = logging.getLogger("addonkeys")

_PLAN_MODULES = (
    catalog,
    conversions,
    estimates,
    history,
    lists,
    misses,
    ownership,
    partitions,
    requests,
    steps,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`addonkeys.plans` that accept ``data_dir``, keyed by name."""
    return {
        name: job
        for module in _PLAN_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and _has_parameter(job, "data_dir")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _convert and not (
        options.data or options.snapshot or (options.current and not options.wx)
    ):
        parser.error(
            "convert needs --data or --snapshot; without --wx, --current is enough"
        )
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (MixedListError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    ids = read_inline_or_files(spark, options.identifiers, options.files)
    converted = convert(
        ids,
        _load_catalog(spark, options),
        options.kind,
        options.formats or FORMATS,
        by_owner=options.by_owner,
        wx=options.wx,
        ignore_case=options.ignore_case,
    )
    conversions.write_conversion(ids, converted, JobOutput(spark, options.out))


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    """Load the catalog from a snapshot or data directory, taking add-ons and owners from ``--current`` if set."""
    if options.snapshot:
        base_catalog = read_snapshot(spark, options.snapshot)
    else:
        base_catalog = options.data and Catalog.from_parquet(spark, options.data)
    return (
        CatalogReplica(spark, options.current).open(base_catalog)
        if options.current
        else base_catalog
    )


def _partition(spark: SparkSession, options: argparse.Namespace) -> None:
    ids = read_inline_or_files(spark, options.identifiers, options.files)
    output = JobOutput(spark, options.out)
    partitioned = partition(ids, options.kinds)
    if options.kinds:
        write_lines(
            partitioned.select(escape_line(partitioned.identifier).alias("line")),
            output.path("export"),
        )
    else:
        write_by_kind(partitioned, output.path("export"))
    output.report(**kind_counts(classify(ids)).first().asDict())


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    out_dir_args = [options.out] if _has_parameter(job, "out_dir") else []
    JobOutput(spark, options.out).publish(
        job(spark, options.data, *out_dir_args), options.job
    )


def _has_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--out", required=True, help="folder to write to")
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("identifiers", nargs="*", help="the list, inline")
    input_parser.add_argument(
        "--files", help="text files to read if no list is given inline"
    )

    parser = argparse.ArgumentParser(prog="addonkeys", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "convert", parents=[input_parser, output_parser], help="convert a list"
    )
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument("--data", help="folder of the Parquet tables")
    source_group.add_argument("--snapshot", help="folder that catalog_load wrote")
    subparser.add_argument(
        "--current",
        help="catalog that convert_current_catalog keeps; --wx also needs the tables",
    )
    subparser.add_argument(
        "--kind", choices=[*FORMATS, "auto", "mixed"], default="auto"
    )
    subparser.add_argument(
        "--to", dest="formats", action="append", choices=FORMATS, help="repeatable"
    )
    subparser.add_argument(
        "--by-owner", action="store_true", help="add the owners' other add-ons"
    )
    subparser.add_argument("--wx", action="store_true", help="keep only WebExtensions")
    subparser.add_argument(
        "--ignore-case", action="store_true", help="match text in any case"
    )
    subparser.set_defaults(command=_convert)

    subparser = subparsers.add_parser(
        "partition", parents=[input_parser, output_parser], help="split a mixed list"
    )
    subparser.add_argument(
        "--only", dest="kinds", action="append", choices=KINDS, help="repeatable"
    )
    subparser.set_defaults(command=_partition)

    subparser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job over whole tables"
    )
    subparser.add_argument("--data", required=True, help="folder of the Parquet tables")
    subparser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="one of %(choices)s"
    )
    subparser.set_defaults(command=_run)
    return parser
