"""Command-line interface: ingest or watch a landing folder, report on or compact the warehouse, or run a job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta, timezone
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from chartmill.cluster.scratch import new_scratch_path
from chartmill.operators.fingerprints import DedupPolicy
from chartmill.plans import maintenance
from chartmill.plans.ingest import ingest_folder
from chartmill.queries import all_jobs
from chartmill.reports import audit, curation, operations, quality
from chartmill.rules import RuleSet
from chartmill.session import build_session
from chartmill.sources.schemas import (
    CLAIMS,
    DEAD_LETTERS,
    LAB_RESULTS,
    MEDICATIONS,
    RUNS,
)
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.loads import ingest_new_files, watch_folder, watch_manifest
from chartmill.streaming.notices import RetryPolicy

# Maps each warehouse report to its input tables.
REPORT_TABLES = {
    operations.warehouse_totals: (CLAIMS, LAB_RESULTS, MEDICATIONS, DEAD_LETTERS),
    operations.recent_runs: (RUNS,),
    operations.last_productive_run: (RUNS,),
    operations.claims_by_source: (CLAIMS,),
    operations.classification_mix: (LAB_RESULTS,),
    operations.flagged_queue: (LAB_RESULTS,),
    operations.dead_letter_log: (DEAD_LETTERS,),
    operations.ingest_lag_percentiles: (CLAIMS,),
    quality.source_quality: (CLAIMS, LAB_RESULTS, DEAD_LETTERS),
    quality.duplicate_events_by_source: (CLAIMS, DEAD_LETTERS),
    quality.clinic_quality: (LAB_RESULTS,),
    quality.alias_coverage: (LAB_RESULTS,),
    curation.unmapped_tests: (LAB_RESULTS,),
    audit.lineage_audit: (CLAIMS, LAB_RESULTS, MEDICATIONS),
    audit.claim_review_summary: (CLAIMS, LAB_RESULTS, MEDICATIONS),
}
# Input tables for the reports that require a search parameter.
LOOKUP_TABLES = {
    audit.search_claims: (CLAIMS,),
    audit.inspect_document: (CLAIMS, LAB_RESULTS, MEDICATIONS),
}
_REPORTS_BY_NAME = {
    report.__name__: (report, tables)
    for report, tables in (REPORT_TABLES | LOOKUP_TABLES).items()
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every JSON file under a folder as one run, and print the run's log row."""
    rules = RuleSet.from_folder(spark, args.rules, args.rules_format)
    manifest = spark.read.parquet(args.manifest) if args.manifest else None
    run = ingest_folder(
        spark,
        args.input,
        rules,
        args.warehouse,
        manifest=manifest,
        policy=_build_dedup_policy(rules, args),
    )
    print(json.dumps(asdict(run), default=str))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load newly landed files, once or at an interval."""
    rules = RuleSet.from_folder(spark, args.rules, args.rules_format)
    load_args = args.input, rules, Warehouse(spark, args.warehouse)
    checkpoint_path = args.progress or new_scratch_path(spark, "progress")
    load_kwargs = {
        "policy": _build_dedup_policy(rules, args),
        "retry": RetryPolicy(args.attempts, timedelta(seconds=args.retry_after)),
    }
    if args.manifest:
        watch_manifest(
            args.manifest, *load_args, checkpoint_path, args.every, **load_kwargs
        ).awaitTermination()
    elif args.every:
        watch_folder(
            *load_args, checkpoint_path, args.every, **load_kwargs
        ).awaitTermination()
    elif run := ingest_new_files(*load_args, **load_kwargs):
        print(json.dumps(asdict(run), default=str))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on a warehouse."""
    (report, tables), snapshot = (
        _REPORTS_BY_NAME[args.name],
        Warehouse(spark, args.warehouse).snapshot(),
    )
    rules_kwargs = (
        {"rules": RuleSet.from_folder(spark, args.rules, args.rules_format)}
        if args.rules
        else {}
    )
    _write_or_show(
        _call_with_settings(
            report, [*map(snapshot.read, tables)], args.set, **rules_kwargs
        ),
        args.output,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the built-in jobs over a folder of Parquet tables."""
    _write_or_show(
        _call_with_settings(all_jobs()[args.name], [spark, args.data], args.set),
        args.output,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact all tables, or only their small folders, into a few evenly sized files."""
    maintenance.compact(
        Warehouse(spark, args.warehouse),
        below_bytes=args.below_mb and args.below_mb * 2**20,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.mode("errorifexists").parquet(output_path)
    else:
        df.show(truncate=60)


def _call_with_settings(
    func: Callable[..., DataFrame],
    inputs: list[Any],
    settings: Sequence[str],
    **optional_kwargs: Any,
) -> DataFrame:
    """Call ``func`` with ``name=value`` settings parsed by its type hints, plus any ``optional_kwargs`` it accepts."""
    parameters = list(inspect.signature(func).parameters.values())[len(inputs) :]
    type_hints = get_type_hints(func)
    param_names = [param.name for param in parameters]
    raw_settings = dict(setting.partition("=")[::2] for setting in settings)
    accepted_kwargs = {
        name: value for name, value in optional_kwargs.items() if name in param_names
    }
    if raw_settings.keys() - param_names or {
        param.name for param in parameters if param.default is param.empty
    } - {*raw_settings, *accepted_kwargs}:
        raise SystemExit(
            f"{func.__name__} takes these parameters: {', '.join(param_names) or 'none'}"
        )
    return func(
        *inputs,
        **accepted_kwargs,
        **{
            name: _parse_setting(text, type_hints[name])
            for name, text in raw_settings.items()
        },
    )


def _parse_setting(text: str, type_hint: Any) -> Any:
    if get_origin(type_hint) is UnionType:
        return _parse_setting(text, get_args(type_hint)[0])
    if get_origin(type_hint) is Mapping:
        return json.loads(text)
    if get_origin(type_hint):
        return tuple(
            _parse_setting(part, get_args(type_hint)[0]) for part in text.split(",")
        )
    if type_hint is datetime:
        timestamp = (
            datetime.now(timezone.utc)
            if text == "now"
            else datetime.fromisoformat(text)
        )
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return type_hint(text)


def _build_dedup_policy(rules: RuleSet, args: argparse.Namespace) -> DedupPolicy:
    overrides = (
        {}
        if args.section_fields is None
        else {"section_fields": tuple(args.section_fields)}
    )
    return replace(
        DedupPolicy.from_rules(rules),
        **overrides,
        **dict.fromkeys(args.allow_repeated, False),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    watch = add_command("watch", _watch)
    for load_parser in (ingest, watch):
        load_parser.add_argument("--input", required=True, help="the landing folder")
        load_parser.add_argument(
            "--allow-repeated",
            nargs="*",
            choices=("file_content", "document_id", "sections"),
            default=[],
            help="the duplicate rules to switch off",
        )
        load_parser.add_argument(
            "--section-fields",
            nargs="*",
            help="what besides its body identifies a section",
        )
        load_parser.add_argument(
            "--manifest",
            help="a Parquet table of relative paths (file_path) to load, without listing",
        )
    watch.add_argument(
        "--every", help='keep running, with a load every so often, such as "1 minute"'
    )
    watch.add_argument(
        "--progress", help="where to remember how far the manifest has been read"
    )
    watch.add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="how often to try an unreadable file",
    )
    watch.add_argument(
        "--retry-after",
        type=float,
        default=0,
        metavar="SECONDS",
        help="the least time between tries",
    )

    report = add_command("report", _report)
    run = add_command("run", _run)
    report.add_argument("name", choices=_REPORTS_BY_NAME)
    run.add_argument("name", choices=sorted(all_jobs()))
    run.add_argument(
        "--data", required=True, help="the folder with the input and rule tables"
    )
    for query_parser in (report, run):
        query_parser.add_argument(
            "--output",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        query_parser.add_argument(
            "--set",
            nargs="*",
            default=[],
            metavar="NAME=VALUE",
            help="parameters; commas split lists",
        )
    for command in (ingest, watch, report):
        command.add_argument(
            "--rules",
            required=command is not report,
            help="the folder with the rule tables",
        )
        command.add_argument(
            "--rules-format", choices=("parquet", "json"), default="parquet"
        )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--below-mb", type=int, help="merge only the folders that are smaller than this"
    )
    for command in (ingest, watch, report, compact):
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
    return parser
