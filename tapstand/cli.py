"""Command-line interface for listing, describing and running jobs and creating input tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapstand import catalog
from tapstand.plans.importing import bucket_inputs, make_input_tables
from tapstand.session import build_session, size_shuffle_partitions
from tapstand.sources.files import Location
from tapstand.sources.outputs import Output

_BUCKETS_HELP = (
    "store forms and labels in this many buckets; aim for a few million forms in each"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tapstand").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapstand", description="Water point analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its options"
    )
    describe_parser.add_argument(
        "job", choices=catalog.discover_jobs(), metavar="job", help="a name from 'list'"
    )
    describe_parser.set_defaults(command=_describe)

    import_parser = subparsers.add_parser(
        "import-csv", help="turn CSV files into input tables"
    )
    import_parser.add_argument(
        "csv_dir", help="folder that holds the CSV files, at any depth"
    )
    import_parser.add_argument("data_dir", help="new folder for the input tables")
    import_parser.add_argument("--buckets", type=int, help=_BUCKETS_HELP)
    import_parser.set_defaults(command=_import)

    bucket_parser = subparsers.add_parser(
        "bucket", help="copy input tables so that joins need no shuffle"
    )
    bucket_parser.add_argument("source_dir", help="folder of input tables")
    bucket_parser.add_argument("data_dir", help="new folder for the copies")
    bucket_parser.add_argument("--buckets", type=int, required=True, help=_BUCKETS_HELP)
    bucket_parser.set_defaults(command=_bucket)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=catalog.discover_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument("--output", help="folder to publish the result in")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option from 'describe'",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default 20)"
    )
    run_parser.set_defaults(command=_run)

    expired_parser = subparsers.add_parser(
        "expired", help="list the old runs that an output can do without"
    )
    expired_parser.add_argument(
        "output", help="folder in which a batch job has published"
    )
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="newest versions to keep (default 1)"
    )
    expired_parser.set_defaults(command=_expired)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in catalog.discover_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.job]
    print(inspect.getdoc(job))
    for name, default in catalog.options(job).items():
        values = default if isinstance(default, tuple) else [default]
        print(f"  --set {name}={','.join(map(str, values))}")


def _import(options: argparse.Namespace) -> None:
    spark = _build_session_for_input(options.csv_dir)
    _print_row_counts(
        make_input_tables(spark, options.csv_dir, options.data_dir, options.buckets)
    )


def _bucket(options: argparse.Namespace) -> None:
    spark = _build_session_for_input(options.source_dir)
    _print_row_counts(
        bucket_inputs(spark, options.source_dir, options.data_dir, options.buckets)
    )


def _run(options: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[options.job]
    job_kwargs = dict(_parse_option(job, assignment) for assignment in options.set)
    # A stream's state partition count is permanent, so don't size it from the initial input files.
    spark = (
        build_session()
        if catalog.is_incremental(job)
        else _build_session_for_input(options.data_dir)
    )
    if catalog.writes_output(job):
        result = job(spark, options.data_dir, options.output, **job_kwargs)
    else:
        result = job(spark, options.data_dir, **job_kwargs)
        if options.output:
            with Output(spark, options.output).publish() as staging:
                result = staging.write(options.job, result)
    if options.show:
        result.show(options.show, truncate=40)


def _expired(options: argparse.Namespace) -> None:
    for run_dir in Output(build_session(), options.output).expired(options.keep):
        print(run_dir)


def _build_session_for_input(input_dir: str) -> SparkSession:
    spark = build_session()
    location = Location(spark, input_dir)
    if not location.exists():
        raise SystemExit(f"there is no folder {input_dir}")
    size_shuffle_partitions(spark, location.size())
    return spark


def _parse_option(job: catalog.Job, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    defaults = catalog.options(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no option {name}; it has {list(defaults) or 'none'}"
        )
    try:
        return name, _parse_option_value(defaults[name], raw_value)
    except (KeyError, ValueError):
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}, not {raw_value!r}"
        ) from None


def _parse_option_value(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_option_value(default[0], part) for part in raw_value.split(",")
        )
    if isinstance(default, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    return type(default)(raw_value)


def _print_row_counts(row_counts: dict[str, int]) -> None:
    for name, count in row_counts.items():
        print(f"{name}: {count} rows")
