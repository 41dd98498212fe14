"""Run the jobs, load deliveries into the warehouse and query it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.catalog import all_jobs, summary
from starloom.operators.reshape import union_all
from starloom.plans.quality.integrity import audit_star
from starloom.plans.warehouse.bronze import validate_files
from starloom.plans.warehouse.facts import OnExisting
from starloom.plans.warehouse.model import FIELDS_BY_KIND
from starloom.plans.warehouse.progress import BatchOrderError
from starloom.plans.warehouse.runner import Warehouse
from starloom.plans.warehouse.silver import RowOrder
from starloom.session import build_session
from starloom.sources.folders import read_folder


class UsageError(Exception):
    """Raised when a command cannot run with the given arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for validation failures, 2 for usage errors."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.command(options)
    except (UsageError, BatchOrderError, AnalysisException) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 2


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:32} {summary(job)}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = all_jobs().get(options.job)
    if job is None:
        raise UsageError(f"there is no job {options.job}; 'starloom jobs' lists them")
    if options.root and "root" not in inspect.signature(job).parameters:
        raise UsageError(f"{options.job} keeps no tables, so --root does not apply")
    kwargs = {"root": options.root} if options.root else {}
    _write_or_show(
        job(build_session(options.master), options.data_dir, **kwargs), options.output
    )
    return 0


def _create(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(options.master), options.root)
    if any(table.exists() for table in warehouse.tables):
        raise UsageError(f"{options.root} already holds warehouse tables")
    warehouse.create_layers(
        "UNICODE_CI_RTRIM" if options.ignore_case else "UTF8_BINARY"
    )
    return 0


def _load_batch(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.root, options.row_order, options.on_existing)
    paths = [path for path in (options.orders, options.returns) if path]
    file_dfs = [read_folder(spark, path, null_if_not_utf8=True) for path in paths]
    if file_dfs[0].isEmpty():
        raise UsageError(f"there are no files in {options.orders}")
    if options.large_files:
        rejections = warehouse.load_large_batch(options.batch_id, *paths)
    else:
        rejections = warehouse.load_batch(options.batch_id, *file_dfs)
        if any(rejection.stage == "bronze" for rejection in rejections):
            _show_rejected_files(file_dfs)
    if any(rejection.stage == "silver" for rejection in rejections):
        warehouse.faulty_lines(options.batch_id).show(truncate=False)
    warehouse.run_log().where(f"batch_id = {options.batch_id}").show()
    return 1 if rejections else 0


def _show_rejected_files(file_dfs: Sequence[DataFrame]) -> None:
    labelled_dfs = [
        df.withColumn("kind", F.lit(kind)) for kind, df in zip(FIELDS_BY_KIND, file_dfs)
    ]
    rejected_df = validate_files(union_all(labelled_dfs)).where("fault IS NOT NULL")
    rejected_df.select("file_name", "fault").show(truncate=False)


def _query(options: argparse.Namespace) -> int:
    warehouse = _get_existing_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.query), options.output)
    return 0


def _check(options: argparse.Namespace) -> int:
    failures = (
        audit_star(_get_existing_warehouse(options).gold)
        .where("violations > 0")
        .collect()
    )
    for table_name, rule, violations in failures:
        print(f"{table_name}: {rule} ({violations})")
    print(f"{len(failures)} constraints broken")
    return 1 if failures else 0


def _get_existing_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(options.master), options.root)
    if not warehouse.gold.facts.exists():
        raise UsageError(f"there is no warehouse in {options.root}")
    return warehouse


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default Spark's own configuration"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    output_help = "new folder for the result; else its first rows are shown"

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with the raw tables")
    run.add_argument(
        "--root", help="folder in which the job keeps its tables between runs"
    )
    run.add_argument("--output", help=output_help)
    run.set_defaults(command=_run_job)

    create = commands.add_parser(
        "create", help="create a warehouse; a first load also does"
    )
    create.add_argument("root", help="folder of the warehouse")
    create.add_argument(
        "--ignore-case",
        action="store_true",
        help="compare text without case and trailing spaces",
    )
    create.set_defaults(command=_create)

    load = commands.add_parser(
        "load-batch", help="load one delivery into the warehouse"
    )
    load.add_argument("root", help="folder of the warehouse")
    load.add_argument(
        "batch_id", type=int, help="greater than that of every earlier batch"
    )
    load.add_argument("orders", help="orders CSV file, or a folder of them")
    load.add_argument(
        "returns", nargs="?", help="returns CSV file, or a folder of them"
    )
    load.add_argument(
        "--large-files", action="store_true", help="split each file among tasks"
    )
    load.add_argument(
        "--row-order",
        choices=get_args(RowOrder),
        default="text",
        help="how the row ids of a re-sent line rank; as text, 9 beats 10",
    )
    load.add_argument(
        "--on-existing",
        choices=get_args(OnExisting),
        default="reject",
        help="whether a line that is already stored rejects the batch or is skipped",
    )
    load.set_defaults(command=_load_batch)

    sql = commands.add_parser("sql", help="query the warehouse tables and the run log")
    sql.add_argument("root", help="folder of the warehouse")
    sql.add_argument(
        "query", help="Spark SQL over views such as gold_fact_sales and run_log"
    )
    sql.add_argument("--output", help=output_help)
    sql.set_defaults(command=_query)

    check = commands.add_parser(
        "check", help="check every constraint of the stored star"
    )
    check.add_argument("root", help="folder of the warehouse")
    check.set_defaults(command=_check)
    return parser
