"""Command-line interface: `python -m martwright` or `spark-submit martwright/__main__.py`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import discover_jobs
from martwright.plans.build import add_files, build_from_files
from martwright.quality.constraints import IntegrityError, require_integrity
from martwright.sources.catalog import open_tables, register_views
from martwright.sources.warehouse import Warehouse
from martwright.streaming.imports import watch_folder

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if an integrity check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    try:
        result = options.command(options)
    except IntegrityError as error:
        logger.error("%s", error)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description="A dimensional sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )

    def add_command(name, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    for name, handler, nargs in (("build", _build, "+"), ("add", _add, "*")):
        load_parser = add_command(name, handler, output_parser)
        load_parser.add_argument("warehouse")
        load_parser.add_argument(
            "files", nargs=nargs, help="CSV files, in order of arrival"
        )
        load_parser.add_argument(
            "--strict", action="store_true", help="fail on any bad file or value"
        )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("warehouse")
    watch_parser.add_argument("landing")
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    add_command("check", _check).add_argument("folder")

    sql_parser = add_command("sql", _sql, output_parser)
    sql_parser.add_argument("folder")
    sql_parser.add_argument("statement")

    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("folder", help="a warehouse or an extract")
    run_parser.add_argument(
        "--out", metavar="WAREHOUSE", help="where a job that writes tables keeps them"
    )

    add_command("jobs", _jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("martwright").getOrCreate()


def _build(options: argparse.Namespace) -> DataFrame:
    """Replace a warehouse by one built from CSV files."""
    return build_from_files(
        _get_spark_session(), options.files, options.warehouse, options.strict
    )


def _add(options: argparse.Namespace) -> DataFrame:
    """Load new CSV files, and any that `watch` has staged."""
    return add_files(
        _get_spark_session(), options.files, options.warehouse, options.strict
    )


def _watch(options: argparse.Namespace) -> None:
    """Stage each CSV file that arrives in a landing folder."""
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    watch_folder(options.landing, warehouse, options.every).awaitTermination()


def _check(options: argparse.Namespace) -> None:
    """Check required columns, unique keys and references."""
    require_integrity(open_tables(_get_spark_session(), options.folder))
    logger.info("all checks passed")


def _sql(options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the tables, by name."""
    register_views(_get_spark_session(), options.folder)
    return _get_spark_session().sql(options.statement)


def _run(options: argparse.Namespace) -> DataFrame:
    """Run a job by name."""
    job = discover_jobs()[options.job]
    if not options.out:
        return job(_get_spark_session(), options.folder)
    if "out" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} writes no tables; use --save to keep its result"
        )
    return job(_get_spark_session(), options.folder, out=options.out)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
