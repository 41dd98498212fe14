"""Test incremental warehouse loads, rejections, crash recovery and reruns, using synthetic data."""

from decimal import Decimal

import pytest

from starloom.cli import main
from starloom.operators.constraints import ConstraintError
from starloom.plans.quality.intake import batch_rejections
from starloom.plans.quality.integrity import audit_star
from starloom.plans.reports.sales import shipping_delays
from starloom.plans.warehouse import (
    bronze,
    corrections,
    dimensions,
    facts,
    migration,
    silver,
)
from starloom.plans.warehouse.batches import Rejection, all_at_once, one_by_one
from starloom.plans.warehouse.gold import Gold
from starloom.plans.warehouse.model import CUSTOMER
from starloom.plans.warehouse.progress import STEPS
from starloom.plans.warehouse.rebuild import rebuild_gold
from starloom.plans.warehouse.runner import Warehouse
from starloom.plans.warehouse.sales_lines import (
    SalesLines,
    clean_lines,
    get_quarantined_rows,
)
from starloom.sql_models import model_sql
from starloom.storage import Journal
from tests import made_up
from tests.brute_force import warehouse as by_hand
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    frame,
    run_sql,
    collect_sorted_tuples,
)
from tests.made_up import make_order_row, format_orders_csv, make_return_row

FIRST_BATCH = [
    make_order_row(1, 9, "O1", sales="10,5"),
    make_order_row(1, 10, "O1", sales="20"),
    make_order_row(
        1, 11, "O2", customer_id="C2", product_name='Desk; 48" oak', sales="1,23455"
    ),
    make_order_row(1, 12, "O3", "P2", sales="n/a"),
]
SECOND_BATCH = [
    make_order_row(2, 1, "O5", segment="Corporate", product_name="Armchair"),
    make_order_row(2, 2, "O6", "P4", customer_id="C0"),
]
REPLAY_BATCH = [
    make_order_row(3, 1, "O5", customer_id="C7"),
    make_order_row(3, 2, "O7", customer_id="C7"),
]
RETURNS = [make_return_row(1, "O3", "No"), make_return_row(2, "O1")]
DELIVERY_FILES = [
    {"file_id": file_id, "batch_id": batch_id, "kind": kind, "content": content}
    for file_id, (batch_id, kind, content) in enumerate(
        [
            (1, "orders", format_orders_csv(FIRST_BATCH)),
            (1, "returns", "Returned;Order\nNo;O3\n"),
            (2, "orders", format_orders_csv(SECOND_BATCH)),
            (3, "orders", format_orders_csv(REPLAY_BATCH)),
            (4, "orders", "header\ntoo;short\n"),
        ]
    )
]


class SimulatedCrash(Exception):
    pass


def create_bronze_dfs(spark, orders, returns=RETURNS):
    return frame(spark, "order_rows", orders), frame(spark, "return_rows", returns)


def assert_fully_loaded(warehouse):
    tables = {"delivery_files": DELIVERY_FILES}
    assert_same_rows(collect_dicts(warehouse.sales()), by_hand.warehouse_load(tables))
    assert_same_rows(
        collect_dicts(warehouse.run_log()), by_hand.warehouse_restart(tables)
    )
    assert collect_sorted_tuples(warehouse.gold.facts.read(), "sales_key") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_loads_batches_incrementally(spark, root):
    warehouse = Warehouse(spark, root)
    files_df = frame(spark, "delivery_files", DELIVERY_FILES)
    customers = warehouse.gold.dimensions[CUSTOMER]
    assert (
        warehouse.load_batch(
            1, files_df.where("file_id = 0"), files_df.where("file_id = 1")
        )
        == []
    )
    expected = [(9, Decimal("10.5")), (11, Decimal("1.2346"))]
    assert collect_sorted_tuples(warehouse.silver.read(), "row_id", "sales") == expected
    initial_keys = collect_sorted_tuples(
        customers.read(), "customer_key", "customer_id"
    )

    warehouse.load(files_df, one_by_one)
    assert_fully_loaded(warehouse)
    new_keys = [(3, "C0"), (4, "C7")]
    assert (
        collect_sorted_tuples(customers.read(), "customer_key", "customer_id")
        == initial_keys + new_keys
    )
    replay_rejection = Rejection(3, "fact", "(order_id, product_id) already stored", 1)
    assert warehouse.rejections(3) == [replay_rejection]
    assert warehouse.rejections(4) == [Rejection(4, "bronze", "wrong_width", 1)]

    warehouse.register_views()
    assert collect_sorted_tuples(spark.table("bronze_orders"), "batch_id") == [
        (3,),
        (3,),
    ]
    assert collect_sorted_tuples(spark.table("silver_orders"), "batch_id") == [
        (3,),
        (3,),
    ]
    assert spark.table("bronze_returns").isEmpty()

    versions = [table.version for table in warehouse.tables]
    Warehouse(spark, root).load(files_df)
    assert [table.version for table in warehouse.tables] == versions and len(
        versions
    ) == 8
    with pytest.raises(
        ValueError, match="batch 0 cannot be loaded after a later batch"
    ):
        warehouse.load_batch(0, files_df)


def test_load_recovers_from_crash_between_commit_and_journal_append(
    spark, root, monkeypatch
):
    files_df = frame(spark, "delivery_files", DELIVERY_FILES)
    original_append = Journal.append
    crash_points = []

    def append_or_crash_once(journal, record):
        crash_point = record.get("batch_id")
        if "open" in record:
            crash_point = STEPS[record["open"][0]["steps_done"] - 1]
        elif (
            record.get("folders")
            and record["schema"]["fields"][0]["name"] == "product_key"
        ):
            crash_point = "two of three dimensions"
        if crash_point and crash_point not in crash_points:
            crash_points.append(crash_point)
            raise SimulatedCrash
        original_append(journal, record)

    monkeypatch.setattr(Journal, "append", append_or_crash_once)
    expected = [
        "bronze",
        "silver",
        "two of three dimensions",
        "dimensions",
        "fact",
        1,
        2,
        3,
        4,
    ]
    for _ in expected:
        with pytest.raises(SimulatedCrash):
            Warehouse(spark, root).load(files_df, all_at_once)
    with pytest.raises(ValueError, match="batch 4 was interrupted"):
        Warehouse(spark, root).load_batch(5, files_df)
    Warehouse(spark, root).load(files_df, all_at_once)
    assert crash_points == expected
    assert_fully_loaded(Warehouse(spark, root))


def test_interrupted_load_can_resume_batch_by_batch(spark, root):
    files_df = frame(spark, "delivery_files", DELIVERY_FILES)
    for step, _ in Warehouse(spark, root).steps(
        bronze.decode_by_kind(files_df), [[1, 2, 3, 4]]
    ):
        if step == "dimensions":
            break
    Warehouse(spark, root).load(files_df, one_by_one)
    assert_fully_loaded(Warehouse(spark, root))


def test_cli_loads_csv_files(spark, tmp_path, root, capsys):
    for file in DELIVERY_FILES:
        (tmp_path / f"{file['file_id']}.csv").write_text(
            file["content"], encoding="utf-8"
        )
    paths = [str(tmp_path / f"{file_id}.csv") for file_id in range(5)]
    assert main(["load-batch", root, "1", paths[0], paths[1]]) == 0
    assert main(["load-batch", root, "2", paths[2], "--large-files"]) == 0
    assert main(["load-batch", root, "3", paths[3]]) == 1
    assert main(["load-batch", root, "4", paths[4], "--large-files"]) == 1
    assert_fully_loaded(Warehouse(spark, root))
    assert main(["jobs"]) == 0 and "warehouse_load " in capsys.readouterr().out

    assert main(["load-batch", root, "5", paths[3], "--on-existing", "skip"]) == 0
    query = "SELECT order_id FROM gold_fact_sales WHERE batch_id = 5"
    output = str(tmp_path / "out")
    assert main(["sql", root, query, "--output", output]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output)) == [("O7",)]


def test_cli_rejects_invalid_input(spark, tmp_path, root, capsys, caplog):
    latin1_file = tmp_path / "latin.csv"
    empty_dir = tmp_path / "empty"
    latin1_file.write_text(format_orders_csv(SECOND_BATCH), encoding="latin-1")
    empty_dir.mkdir()
    assert main(["check", root]) == 2
    assert main(["load-batch", root, "1", str(empty_dir)]) == 2
    assert main(["load-batch", root, "1", str(latin1_file)]) == 1
    assert main(["load-batch", root, "2", str(latin1_file), "--large-files"]) == 1
    assert main(["load-batch", root, "2", str(latin1_file)]) == 1
    assert main(["load-batch", root, "0", str(latin1_file)]) == 2
    assert collect_sorted_tuples(Warehouse(spark, root).run_log(), "outcome") == [
        ("bronze",),
        ("bronze",),
    ]
    messages = "".join(capsys.readouterr()) + caplog.text
    assert "latin.csv|malformed" in messages
    for message in (
        "no warehouse",
        "no files",
        "not UTF-8",
        "were ignored",
        "after a later batch",
    ):
        assert message in messages


def test_cli_prints_rows_that_fail_silver_validation(spark, tmp_path, root, capsys):
    (tmp_path / "orders.csv").write_text(
        format_orders_csv(FIRST_BATCH), encoding="utf-8"
    )
    assert main(["load-batch", root, "1", str(tmp_path / "orders.csv")]) == 1
    assert "|O3      |P2        |unreadable sales|" in capsys.readouterr().out


def test_bronze_reload_overwrites_and_plain_load_appends(spark, tmp_path, root):
    data_dir = made_up.write_tables(tmp_path, {"delivery_files": DELIVERY_FILES})
    assert [
        bronze.bronze_orders_load(spark, data_dir, root).count() for _ in range(2)
    ] == [8, 8]
    rejected_files = bronze.rejected_files_table(spark, root, "orders")
    assert collect_sorted_tuples(rejected_files.read()) == [(4, 4, "wrong_width")]
    assert bronze.bronze_plain_load(spark, data_dir, root).count() == 8 + 4
    assert collect_sorted_tuples(rejected_files.read(), "file_id") == [(0,), (4,)]


def test_silver_reports_violated_rules_and_keeps_valid_batch(spark, root):
    invalid_rows_by_rule = {
        "unreadable sales": [make_order_row(2, 1, "O9", sales="1.234,56")],
        "missing customer_name": [make_order_row(3, 1, "O1", customer_name=None)],
        "city over 255 characters": [make_order_row(4, 1, "O1", city="é" * 256)],
        "repeated (row_id)": [
            make_order_row(5, "1", "O1"),
            make_order_row(5, "01", "O2"),
        ],
    }
    table = silver.silver_table(spark, root)
    orders = FIRST_BATCH + [
        row for rows in invalid_rows_by_rule.values() for row in rows
    ]
    orders += [make_order_row(6, 1, "O1")] * 2
    rejections = silver.load_silver(
        table, *create_bronze_dfs(spark, orders), range(1, 7), "numeric"
    )
    uniqueness_rules = ["repeated (order_id, product_id)", "repeated (row_id)"]
    assert [rejection.rule for rejection in rejections] == [
        *invalid_rows_by_rule,
        *uniqueness_rules,
    ]
    assert collect_sorted_tuples(table.read(), "batch_id", "row_id") == [
        (1, 10),
        (1, 11),
    ]


def test_load_dimensions_is_idempotent(spark, root):
    gold = Gold(spark, root)
    silver_df = silver.clean_history(*create_bronze_dfs(spark, FIRST_BATCH)).rows
    assert dimensions.load_dimensions(gold, silver_df, [1]) == []
    versions = [table.version for table in gold.tables]
    assert dimensions.load_dimensions(gold, silver_df, [1]) == []
    assert [table.version for table in gold.tables] == versions
    assert gold.growth([1]) == {(1, "customer"): 2, (1, "city"): 1, (1, "product"): 1}


def test_replay_detection_ignores_rejected_batches(spark, root):
    orders = [
        make_order_row(1, 1, "A"),
        *[make_order_row(2, 1, "A"), make_order_row(2, 2, "B")],
        *[make_order_row(3, 1, "B"), make_order_row(3, 2, "C", ship_date="1/1/2051")],
        *[make_order_row(4, 1, "B"), make_order_row(4, 2, "C")],
        *[make_order_row(5, 1, "C"), make_order_row(5, 2, "D")],
    ]
    gold = facts.maintain_star(*create_bronze_dfs(spark, orders), root)
    assert collect_sorted_tuples(gold.facts.read(), "order_id", "batch_id") == [
        ("A", 1),
        ("B", 4),
        ("C", 4),
    ]
    rejections = Journal(spark, f"{root}/rejections").records()
    assert [rejection["batch_id"] for rejection in rejections] == [2, 3, 5]
    assert rejections[1]["rule"] == "unknown ship_date"

    last_batch_df = silver.clean_history(*create_bronze_dfs(spark, orders[-2:])).rows
    assert facts.load_fact(gold, last_batch_df, [5], on_existing="skip") == []
    assert gold.growth([5]) == {(5, "fact"): 1}
    assert collect_sorted_tuples(
        gold.facts.read().where("batch_id = 5"), "sales_key", "order_id"
    ) == [(4, "D")]


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_orders_load,
        dimensions.dim_product_upsert,
        facts.sales_with_customer,
        corrections.sales_corrections_merge,
        shipping_delays,
    ],
)
def test_incremental_run_matches_full_run(spark, tmp_path, root, job):
    tables = made_up.generate_edge_case_tables(seed=5)
    names = ("order_rows", "return_rows")
    initial_tables = {
        name: [row for row in tables[name] if row["batch_id"] < 12] for name in names
    }
    job(spark, made_up.write_tables(tmp_path / "early", initial_tables), root)
    data_dir = made_up.write_tables(tmp_path / "all", tables)
    assert_same_rows(
        collect_dicts(job(spark, data_dir, root)), collect_dicts(job(spark, data_dir))
    )


def test_merge_rewrites_only_affected_batches(spark, root):
    table = corrections.current_sales_table(spark, root)
    orders_df, returns_df = create_bronze_dfs(
        spark, FIRST_BATCH + SECOND_BATCH + REPLAY_BATCH, RETURNS[:1]
    )
    silver_df = silver.clean_history(orders_df, returns_df).rows
    corrections.merge_corrections(
        table, silver_df.where("batch_id < 3"), returns_df, load_id=2
    )
    first_partition, second_partition = sorted(table.version.folders)
    for _ in range(2):
        corrections.merge_corrections(
            table, silver_df.where("batch_id = 3"), returns_df.limit(0), 3
        )
    assert (
        first_partition in table.version.folders
        and second_partition not in table.version.folders
    )
    expected = {"O1": 1, "O2": 1, "O5": 3, "O6": 2, "O7": 3}
    assert collect_sorted_tuples(table.read(), "order_id", "batch_id") == list(
        expected.items()
    )


def test_sales_lines_load_quarantines_invalid_rows_and_is_idempotent(spark, root):
    invalid_rows = [
        *[make_order_row(1, 20, "Q1", sales="1e3")] * 2,
        make_order_row(1, 21, "Q2", order_date="31/12/1999"),
        *[make_order_row(1, 22, "Q3", sales=sales) for sales in ("1", "2")],
    ]
    store = SalesLines(spark, root)
    for orders in (
        FIRST_BATCH + invalid_rows,
        FIRST_BATCH + invalid_rows + SECOND_BATCH + REPLAY_BATCH,
    ):
        store.load(*create_bronze_dfs(spark, orders))
    expected = {"O1": 1, "O2": 1, "O5": 2, "O6": 2, "O7": 3}
    assert collect_sorted_tuples(store.lines.read(), "order_id", "batch_id") == list(
        expected.items()
    )
    assert collect_sorted_tuples(
        store.quarantine.read(), "order_id", "sales", "reason"
    ) == [
        ("Q1", "1e3", "unreadable sales"),
        ("Q2", "10,5", "order_date outside the calendar"),
        ("Q3", "1", "tied with a different row"),
        ("Q3", "2", "tied with a different row"),
    ]


def test_quarantined_rows_match_sql_model(spark, tmp_path):
    tables = made_up.generate_edge_case_tables(seed=6)
    expected = run_sql(
        model_sql("quarantined_orders"), made_up.write_tables(tmp_path, tables)
    )
    quarantined_df = get_quarantined_rows(
        *create_bronze_dfs(spark, tables["order_rows"], tables["return_rows"])
    )
    assert_same_rows(collect_dicts(quarantined_df.drop("reason")), expected.to_pylist())


def test_rebuild_overwrites_gold_unless_key_constraint_is_violated(spark, root):
    gold = Gold(spark, root)
    for orders in (FIRST_BATCH, SECOND_BATCH):
        lines_df = clean_lines(*create_bronze_dfs(spark, orders))
        rebuild_gold(gold, lines_df)
    with pytest.raises(ConstraintError, match=r"repeated \(order_id, product_id\)"):
        rebuild_gold(gold, lines_df.union(lines_df))
    assert collect_sorted_tuples(gold.star(), "order_id", "customer_id") == [
        ("O5", "C1"),
        ("O6", "C0"),
    ]
    assert gold.dimensions[CUSTOMER].read().count() == 2


def test_audit_detects_star_schema_constraint_violations(spark, root):
    gold = facts.maintain_star(*create_bronze_dfs(spark, FIRST_BATCH), root)
    assert main(["check", root]) == 0
    customers = gold.dimensions[CUSTOMER]
    customers.replace(
        customers.read().where("customer_id = 'C1'").replace("Zoë Bär", None)
    )
    gold.facts.append(
        gold.facts.read().where("order_id = 'O1'").replace(20210304, 20210230)
    )
    assert collect_sorted_tuples(audit_star(gold).where("violations > 0")) == [
        ("dim_customer", "missing customer_name", 1),
        ("fact_sales", "repeated (order_id, product_id)", 1),
        ("fact_sales", "repeated (sales_key)", 1),
        ("fact_sales", "unknown customer_key", 1),
        ("fact_sales", "unknown ship_date_key", 1),
    ]


def test_every_rejection_is_reported_with_its_stage(spark, tmp_path):
    tables = made_up.generate_edge_case_tables(seed=3)
    rejections_df = batch_rejections(spark, made_up.write_tables(tmp_path, tables))
    assert set(collect_sorted_tuples(rejections_df, "batch_id", "stage")) == set(
        by_hand.rejecting_stages(tables)
    )


def test_migration_copies_rows_unchanged_and_skips_rejected_tables(
    spark, tmp_path, root
):
    orders = [
        *[
            make_order_row(1, 1, "O1", city="Åre", postal_code=code)
            for code in ("1", "2")
        ],
        make_order_row(2, 1, "O2", postal_code=None),
    ]
    data_dir = made_up.write_tables(tmp_path, {"order_rows": orders})
    report_df = migration.city_key_migration(spark, data_dir, root)
    assert collect_sorted_tuples(report_df, "batch_id", "migrated") == [
        (1, True),
        (2, False),
    ]
    old_rows = collect_sorted_tuples(migration.old_city_tables(spark, root).read())
    assert (
        collect_sorted_tuples(migration.new_city_tables(spark, root).read())
        == old_rows[:2]
        and len(old_rows) == 3
    )


def test_sales_with_customer_preview_returns_ten_rows(spark, data_root, root):
    data_dir = str(data_root / "sf0.001")
    preview = collect_sorted_tuples(
        facts.sales_with_customer(spark, data_dir, root, preview=True)
    )
    assert len(preview) == 10
    assert set(preview) < set(
        collect_sorted_tuples(facts.sales_with_customer(spark, data_dir, root))
    )
