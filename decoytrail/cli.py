"""CLI for audits and named queries. Spark configuration comes from the environment or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from decoytrail.jobs import audit, loading, sites
from decoytrail.plans.catalog import get_named_queries
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings
from decoytrail.sources.manifests import read_manifests
from decoytrail.sources.snapshots import read_records
from decoytrail.sources.tables import InputTables

FORMATS = ("parquet", "orc", "json")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("decoytrail").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="decoytrail", description="Sample, match and audit network snapshots."
    )
    commands = parser.add_subparsers(required=True)

    settings = argparse.ArgumentParser(add_help=False)
    for field in fields(AuditSettings):
        settings.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=field.type,
            help=f"usually {field.default}",
        )
    site_files = argparse.ArgumentParser(add_help=False)
    site_files.add_argument("snapshots", help="file or folder of snapshot records")
    site_files.add_argument(
        "manifests", help="table of manifests, or folder of manifest files"
    )
    site_files.add_argument("output")
    site_files.add_argument("--snapshot-format", choices=FORMATS, default="parquet")
    site_files.add_argument(
        "--manifest-format", choices=[*FORMATS, "text"], default="parquet"
    )
    raw_files = argparse.ArgumentParser(add_help=False)
    raw_files.add_argument("base", help="records of the known snapshot")
    raw_files.add_argument("observed", help="records of the later snapshot")
    raw_files.add_argument("manifest", help="text file that lists the changes")
    raw_files.add_argument("--snapshot-format", choices=FORMATS, default="parquet")

    command = commands.add_parser(
        "report",
        parents=[raw_files, settings],
        help="audit raw files, with all id lists",
    )
    command.add_argument("output")
    command.set_defaults(run=_run_report)

    command = commands.add_parser(
        "import",
        parents=[raw_files],
        help="turn one network's raw files into input tables",
    )
    command.add_argument("data", help="folder for the tables")
    command.set_defaults(run=_run_import)

    command = commands.add_parser(
        "export", help="turn one network's input tables into raw files"
    )
    command.add_argument("data", help="folder of input tables")
    command.add_argument("output")
    command.add_argument("--snapshot-format", choices=FORMATS, default="parquet")
    command.set_defaults(run=_run_export)

    command = commands.add_parser(
        "audit", parents=[settings], help="audit one large network"
    )
    command.add_argument("data", help="folder of input tables")
    command.add_argument("output")
    command.set_defaults(run=_run_audit)

    command = commands.add_parser(
        "resume", help="continue a finished audit to a higher coverage"
    )
    command.add_argument("data", help="folder of input tables")
    command.add_argument("output", help="output folder of the earlier audit")
    command.add_argument("--coverage", type=float, required=True)
    command.set_defaults(run=_run_resume)

    command = commands.add_parser(
        "sites", parents=[site_files, settings], help="write a report for every site"
    )
    command.set_defaults(run=_run_report_sites)

    command = commands.add_parser(
        "summaries",
        parents=[site_files, settings],
        help="fill a table of site summaries",
    )
    command.add_argument(
        "--batches", type=int, default=1, help="commit the sites in this many batches"
    )
    command.add_argument(
        "--stop-after", type=int, help="end the run after this many batches"
    )
    command.set_defaults(run=_run_summarize_sites)

    command = commands.add_parser("query", parents=[settings], help="run a named query")
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    command.add_argument("data", help="folder of input tables")
    command.add_argument(
        "--output",
        help="keep the tables, reports or stream state that the query writes here",
    )
    command.add_argument(
        "--result",
        help="write the result as Parquet to this new folder instead of showing its start",
    )
    command.set_defaults(run=_run_query)

    commands.add_parser("list", help="describe the named queries").set_defaults(
        run=_list_queries
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("decoytrail").getOrCreate()


def _settings(
    args: argparse.Namespace, defaults: AuditSettings = DEFAULT_SETTINGS
) -> AuditSettings:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(AuditSettings)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_report(args: argparse.Namespace) -> None:
    input_paths = (args.base, args.observed, args.manifest)
    audit.audit_raw_files(
        _get_spark_session(),
        *input_paths,
        args.output,
        _settings(args),
        args.snapshot_format,
    )


def _run_import(args: argparse.Namespace) -> None:
    loading.import_network(
        _get_spark_session(),
        args.base,
        args.observed,
        args.manifest,
        args.data,
        args.snapshot_format,
    )


def _run_export(args: argparse.Namespace) -> None:
    loading.export_network(
        InputTables(_get_spark_session(), args.data), args.output, args.snapshot_format
    )


def _run_audit(args: argparse.Namespace) -> None:
    audit.run_audit(_get_spark_session(), args.data, args.output, _settings(args))


def _run_resume(args: argparse.Namespace) -> None:
    audit.resume_audit(_get_spark_session(), args.data, args.output, args.coverage)


def _run_report_sites(args: argparse.Namespace) -> None:
    formats = {
        "snapshot_format": args.snapshot_format,
        "manifest_format": args.manifest_format,
    }
    sites.audit_sites(
        _get_spark_session(),
        args.snapshots,
        args.manifests,
        args.output,
        _settings(args),
        **formats,
    )


def _run_summarize_sites(args: argparse.Namespace) -> None:
    records = read_records(_get_spark_session(), args.snapshots, args.snapshot_format)
    manifests = read_manifests(
        _get_spark_session(), args.manifests, args.manifest_format
    )
    sites.store_site_summaries(
        records,
        manifests,
        args.output,
        _settings(args),
        n_batches=args.batches,
        stop_after=args.stop_after,
    )


def _run_query(args: argparse.Namespace) -> None:
    query = get_named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    options = {}
    if "settings" in parameters:
        options["settings"] = _settings(args, parameters["settings"].default)
    elif _settings(args) != DEFAULT_SETTINGS:
        raise SystemExit(f"{args.name} has no settings")
    if "output" in parameters:
        options["output"] = args.output
    elif args.output:
        raise SystemExit(f"{args.name} writes nothing but its result; use --result")
    result = query(_get_spark_session(), args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=100)


def _list_queries(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in get_named_queries().items()
        )
    )
