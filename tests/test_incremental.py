"""Tests that load cost scales with batch size and temporary files are removed. Rows are synthetic."""

import re
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.operators.execution import run_concurrently
from starloom.operators.matching import prune_by_key_ranges
from starloom.plans.imports.repositories import RepositorySnapshot
from starloom.plans.inputs import read_stream
from starloom.plans.warehouse.batches import Checked, one_by_one
from starloom.plans.warehouse.bronze import decode_by_kind
from starloom.plans.warehouse.dimensions import upsert_members
from starloom.plans.warehouse.gold import Gold, dimension_table
from starloom.plans.warehouse.maintenance import run_maintenance, warehouse_maintenance
from starloom.plans.warehouse.model import CUSTOMER
from starloom.plans.warehouse.progress import BatchOrderError
from starloom.plans.warehouse.runner import Warehouse
from starloom.plans.warehouse.summary import (
    refresh_summary,
    sales_summary_refresh,
    summary_table,
)
from starloom.storage import Folder, Table, merging, stage, staging_scope
from starloom.storage.scratch import get_checkpoint_dir
from starloom.streaming.products import (
    get_complete_product_rows,
    products_table,
    upsert_products,
)
from starloom.streaming.run import run_available_now
from tests import made_up
from tests.brute_force import warehouse as by_hand
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    frame,
    physical_plan,
    python_tables,
    collect_sorted_tuples,
)
from tests.made_up import make_order_row, format_orders_csv


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def list_staging_dirs(spark) -> set[Path]:
    return set(Path(get_checkpoint_dir(spark)).glob("stage-*"))


@pytest.mark.parametrize(
    "key", ["format_string('CA-%06d', id)", "timestamp_seconds(id * 3600)"]
)
def test_outlier_keys_do_not_cause_full_scan(spark, key):
    def select_key(ids_df):
        return ids_df.selectExpr(f"{key} AS key")

    stored_df = stage(select_key(spark.range(100_000)))
    outliers_df = spark.createDataFrame([(7,), (-5000,), (None,)], "id long")
    incoming_df = select_key(spark.range(99_000, 101_000).union(outliers_df))
    pruned_df = prune_by_key_ranges(stored_df, incoming_df, "key")
    assert pruned_df.count() == pruned_df.join(incoming_df, "key").count() == 1001
    assert "PushedFilters: [Or(" in physical_plan(pruned_df)


def test_dimension_upsert_rewrites_only_changed_part(spark, root, monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_PART", 25)
    table = dimension_table(spark, root, CUSTOMER)

    def upsert(batch_id: int, count: int, segment_expr: str) -> set[str]:
        exprs = [
            "string(id) AS customer_id",
            "'Lee' AS customer_name",
            f"{segment_expr} AS segment",
        ]
        df = spark.range(count).selectExpr(f"{batch_id}L AS batch_id", *exprs)
        upsert_members(table, CUSTOMER, Checked(df, [batch_id], []))
        return set(table.version.folders)

    initial_parts = upsert(1, 99, "'a'")
    files = list_data_files(root)
    keys = collect_sorted_tuples(table.read(), "customer_key", "customer_id")
    assert (
        upsert(2, 99, "'a'") == initial_parts
        and list_data_files(root) == files
        and table.has_applied(2)
    )
    assert (
        len(initial_parts) == 4
        and len(initial_parts & upsert(3, 100, "if(id = 7, NULL, 'a')")) == 3
    )
    assert collect_sorted_tuples(table.read(), "customer_key", "customer_id") == [
        *keys,
        (100, "99"),
    ]
    changed_df = table.read().where("changed_batch_id = 3")
    assert collect_sorted_tuples(
        changed_df, "customer_id", "segment", "first_batch_id"
    ) == [
        ("7", None, 1),
        ("99", "a", 3),
    ]


def test_product_and_snapshot_upserts_do_not_rewrite_unchanged_rows(spark, root):
    def upsert_product(micro_batch_id: int, product_id: str) -> set[str]:
        orders_df = frame(spark, "order_rows", [make_order_row(1, 1, "O1", product_id)])
        upsert_products(root, get_complete_product_rows(orders_df), micro_batch_id)
        return set(products_table(spark, root).version.folders)

    def upsert_repository(response_id: int, name: str) -> set[str]:
        body = f'{{"name": "{name}", "owner": {{"html_url": "o"}}}}'
        response = {"response_id": response_id, "status_code": 200, "body": body}
        snapshot = RepositorySnapshot(spark, root)
        snapshot.upsert(frame(spark, "api_responses", [response]))
        return set(snapshot.table.version.folders)

    assert upsert_product(0, "P1") == upsert_product(1, "P1") < upsert_product(2, "P2")
    assert (
        upsert_repository(1, "a")
        == upsert_repository(1, "a")
        < upsert_repository(2, "b")
    )


def test_staging_scope_cleans_up_only_its_own_dirs_on_failure(spark):
    outer_df = stage(spark.range(3))
    initial_dirs = list_staging_dirs(spark)
    with pytest.raises(ZeroDivisionError), staging_scope():
        run_concurrently(spark, [lambda: stage(outer_df)] * 2)
        assert len(list_staging_dirs(spark) - initial_dirs) == 2
        raise ZeroDivisionError
    assert list_staging_dirs(spark) == initial_dirs and outer_df.count() == 3


def test_staging_dirs_are_cleaned_up_after_each_micro_batch(spark, tmp_path, root):
    for file_index in range(10):
        path = tmp_path / "order_rows.parquet" / f"{file_index}.parquet"
        made_up.write_rows(path, "order_rows", [make_order_row(1, 1, "O1")])
    initial_dirs = list_staging_dirs(spark)
    dir_counts = []

    def sink(_root, batch_df, _batch_id):
        stage(batch_df)
        dir_counts.append(len(list_staging_dirs(spark) - initial_dirs))

    run_available_now(
        read_stream(spark, str(tmp_path), "order_rows", max_bytes=1), sink, root
    )
    assert dir_counts == [1] * 10 and list_staging_dirs(spark) == initial_dirs


def test_release_deletes_only_dirs_created_by_current_process(spark, root):
    table = Table(spark, root, "id long")
    for count in (1, 2):
        table.replace(spark.range(count).coalesce(1))
    Path(root, "data", "foreign").mkdir()
    assert table.release_unused() == [f"{root}/data/foreign"] == table.unused_folders()
    assert not Folder(spark, root).release("data")
    assert len(list_data_files(root)) == 1 and table.read().count() == 2


def test_maintenance_compacts_files_and_preserves_rows(spark, data_root, root):
    data_dir = str(data_root / "sf0.01")
    tables = python_tables(data_dir)
    report = {
        name: metrics
        for name, *metrics in warehouse_maintenance(spark, data_dir, root).collect()
    }
    row_counts = [18_628, *list(by_hand.warehouse_restart(tables)[-1].values())[2:]]
    assert [metrics[:2] for metrics in report.values()] == [
        [count, count] for count in row_counts
    ]
    assert all(
        files_after <= files_before
        for _, _, files_before, files_after in report.values()
    )
    assert report["fact"][3] == 1

    warehouse = Warehouse(spark, root)
    files = list_data_files(root)
    assert_same_rows(collect_dicts(warehouse.sales()), by_hand.warehouse_load(tables))
    assert_same_rows(
        collect_dicts(warehouse.run_log()), by_hand.warehouse_restart(tables)
    )
    assert run_maintenance(spark, root) == [] and list_data_files(root) == files


def test_maintenance_recovers_from_failure_and_raises_on_incomplete_batch(
    spark, root, monkeypatch
):
    contents = [
        format_orders_csv([make_order_row(1, 1, order_id)])
        for order_id in ("O1", "O2", "O1")
    ]
    rows = [
        file | {"batch_id": file["file_id"], "kind": "orders"}
        for file in made_up.files(contents)
    ]
    files_df = frame(spark, "delivery_files", rows)
    Warehouse(spark, root).load(files_df.where("batch_id < 3"), one_by_one)
    facts = collect_sorted_tuples(Warehouse(spark, root).gold.facts.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_publish", lambda *_, **__: 1 / 0)
        run_maintenance(spark, root)
    assert run_maintenance(spark, root) == []

    next(Warehouse(spark, root).steps(decode_by_kind(files_df), [[3]]))
    with pytest.raises(BatchOrderError, match="batch 3 was interrupted"):
        run_maintenance(spark, root)
    warehouse = Warehouse(spark, root)
    warehouse.load(files_df)
    assert collect_sorted_tuples(warehouse.run_log(), "batch_id", "outcome")[-1] == (
        3,
        "fact",
    )
    assert collect_sorted_tuples(warehouse.gold.facts.read()) == facts


def test_summary_regroups_facts_after_old_dimension_files_are_deleted(spark, root):
    gold = Gold(spark, root)
    summary = summary_table(spark, root)
    customer_dim = gold.dimensions[CUSTOMER]
    fact = {
        "batch_id": 1,
        "customer_key": 1,
        "order_date_key": 20200105,
        "quantity": Decimal(3),
    }
    gold.facts.append(spark.createDataFrame([fact], gold.facts.schema).coalesce(1))
    for batch_id, segment in enumerate(["Consumer", None, "Corporate"], 1):
        member_df = spark.createDataFrame(
            [{"customer_key": 1, "segment": segment}], customer_dim.schema
        )
        customer_dim.replace(member_df.coalesce(1), load_id=batch_id)
        customer_dim.release_unused()
        refresh_summary(summary, gold, batch_id)
        actual = collect_sorted_tuples(
            summary.read(), "segment", "line_count", "quantity", "changed_batch_id"
        )
        assert actual == [(segment, 1, 3, batch_id)]


def test_large_dimensions_and_batch_lines_are_not_broadcast(
    spark, tmp_path, root, computed
):
    num_customers = 33_000
    segments = {1: "Consumer", 2: "Corporate"}
    orders = [
        make_order_row(batch_id, n, f"O{n}-{batch_id}")
        | {"customer_id": f"C{n}", "segment": segment}
        for batch_id, segment in segments.items()
        for n in range(1, num_customers + 1)
    ]
    made_up.write_rows(tmp_path / "order_rows.parquet", "order_rows", orders)
    made_up.write_rows(tmp_path / "return_rows.parquet", "return_rows", [])
    summary_df = sales_summary_refresh(spark, str(tmp_path), root)
    actual = collect_sorted_tuples(
        summary_df, "segment", "line_count", "changed_batch_id"
    )
    assert actual == [("Corporate", 2 * num_customers, 2)]

    broadcast_joins = re.findall(
        r"BroadcastHashJoin .*", "\n".join(map(physical_plan, computed))
    )
    assert any("city_key" in join for join in broadcast_joins)
    assert [
        join
        for join in broadcast_joins
        if re.search("customer|attribute|order_id.*product", join)
    ] == []
