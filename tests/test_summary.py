"""Test the monthly summary refresh for edge cases and incremental reads, using synthetic data."""

import re

import pytest

from starloom.plans.warehouse import facts, summary
from starloom.plans.warehouse.batches import read_rejections
from starloom.plans.warehouse.summary import sales_summary_refresh
from tests import made_up
from tests.brute_force import warehouse as by_hand
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    physical_plan,
    python_tables,
    collect_sorted_tuples,
)
from tests.made_up import make_order_row, make_return_row

EDGE_CASE_HISTORY = {
    "order_rows": [
        make_order_row(1, 1, "A"),
        make_order_row(1, 2, "B", "P2", customer_id="C2", segment="Home"),
        make_order_row(1, 3, "R"),
        # Replay of A: the batch's facts are rejected, but all three attribute updates still apply.
        make_order_row(2, 1, "A", segment="Shop", region=None, category="Tools"),
        make_order_row(2, 2, "C", "P2", customer_id="C2", segment="Home", region=None),
        make_order_row(3, 1, None),
        *[make_order_row(4, 1, "T")] * 2,
        # Not a replay, because C previously appeared only in a rejected batch.
        make_order_row(
            5, 1, "C", "P2", customer_id="C2", region=None, order_date="01/01/2020"
        ),
        make_order_row(6, 1, "C", "P2", customer_id="C2"),
        make_order_row(6, 2, "B", "P2", customer_id="C2"),
        make_order_row(7, 1, "D", "P3", customer_id="C3", order_date="01/05/2021"),
    ],
    "return_rows": [
        *[make_return_row(1, "R")] * 2,
        make_return_row(1, None),
        make_return_row(5, "A"),
    ],
}


@pytest.mark.parametrize("stopped_at", [None, 5])
def test_replays_nulls_and_overwritten_attributes(
    spark, tmp_path, root, monkeypatch, stopped_at
):
    data_dir = made_up.write_tables(tmp_path / "raw", EDGE_CASE_HISTORY)
    original_refresh = summary.refresh_summary

    def refresh_or_interrupt(table, gold, batch_id):
        if batch_id == stopped_at:
            raise InterruptedError
        original_refresh(table, gold, batch_id)

    if stopped_at:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(facts, "_BATCHES_PER_APPEND", 2)
            patch.setattr(summary, "refresh_summary", refresh_or_interrupt)
            sales_summary_refresh(spark, data_dir, root)
    actual = collect_dicts(sales_summary_refresh(spark, data_dir, root))
    assert_same_rows(actual, by_hand.sales_summary_refresh(python_tables(data_dir)))
    replays_df = read_rejections(spark, root).where("stage = 'fact'")
    assert collect_sorted_tuples(replays_df, "batch_id", "violations") == [
        (2, 1),
        (6, 2),
    ]


def test_insert_only_batch_scans_only_its_own_rows(spark, tmp_path, root, computed):
    orders = [make_order_row(batch_id, 1, f"O{batch_id}") for batch_id in (1, 2, 3)]
    data_dir = made_up.write_tables(tmp_path / "raw", {"order_rows": orders})
    summary_df = sales_summary_refresh(spark, data_dir, root)
    assert collect_sorted_tuples(summary_df, "line_count", "changed_batch_id") == [
        (3, 3)
    ]

    plans = list(map(physical_plan, computed))
    fact_scans = re.findall(r"FileScan parquet \[.*order_date_key.*", "\n".join(plans))
    assert len(fact_scans) == 3 and not any(
        "LessThanOrEqual" in scan for scan in fact_scans
    )
    assert sum("bit_or" in plan for plan in plans) == 1
    upserts = [plan for plan in plans if "lag(" in plan]
    assert len(upserts) == 9
    assert all(
        re.search(r"PartitionFilters: \[[^]]*batch_id#\d+L = \d", plan)
        for plan in upserts
    )
