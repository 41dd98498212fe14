"""Tests for warehouse collation that ignores case and trailing spaces. All data is synthetic."""

import random

from starloom.cli import main
from starloom.plans.quality.integrity import audit_star
from starloom.plans.warehouse.runner import Warehouse
from tests.brute_force import warehouse as by_hand
from tests.brute_force.formats import csv_records
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    frame,
    python_tables,
    collect_sorted_tuples,
)
from tests.made_up import format_csv, make_order_row, format_orders_csv

FIRST_BATCH = [
    make_order_row(1, 9, "O1"),
    make_order_row(1, 11, "O2", customer_id="C2"),
    make_order_row(1, 12, "O3", "P2", sales="n/a"),
]


def transform_file_text(file, transform):
    """Return the file with each text field converted to ASCII and passed through ``transform``."""
    records = csv_records(file["content"])
    field_names = by_hand.FIELDS[file["kind"]]
    if not records or any(len(record) != len(field_names) for record in records):
        return file
    for record in records:
        for index, name in enumerate(field_names):
            if record[index] and name not in by_hand.FIELD_PARSERS:
                record[index] = transform(
                    record[index].encode("ascii", "replace").decode()[:250]
                )
    return file | {"content": format_csv(records)}


def test_warehouse_can_ignore_case_and_trailing_spaces(spark, root):
    assert main(["create", root, "--ignore-case"]) == 0 and main(["create", root]) == 2
    deliveries = [
        (
            1,
            "orders",
            format_orders_csv(
                [*FIRST_BATCH, make_order_row(1, 8, "o1 ", "p1", sales="superseded")]
            ),
        ),
        (1, "returns", "header\nYes;o3  \n"),
        (
            2,
            "orders",
            format_orders_csv(
                [make_order_row(2, 1, "O5", customer_id="c1 ", city="SALEM")]
            ),
        ),
        (
            3,
            "orders",
            format_orders_csv(
                [make_order_row(3, 1, "o5", "p1 ", customer_name="ZOË BÄR")]
            ),
        ),
        (
            4,
            "orders",
            format_orders_csv([make_order_row(4, 1, "O6", customer_id="Ç1")]),
        ),
    ]
    files_df = spark.createDataFrame(
        deliveries, "batch_id bigint, kind string, content string"
    )
    warehouse = Warehouse(spark, root)
    warehouse.load(files_df.selectExpr("*", "xxhash64(content) AS file_id"))
    assert collect_sorted_tuples(warehouse.run_log()) == [
        (1, "loaded", 1, 2, 1, 2),
        (2, "loaded", 1, 2, 1, 3),
        (3, "fact", 1, 2, 1, 3),
        (4, "loaded", 1, 3, 1, 4),
    ]
    assert collect_sorted_tuples(
        warehouse.sales(), "order_id", "customer_id", "customer_name", "city"
    ) == [
        (order_id, customer_id, "Zoë Bär", "Salem")
        for order_id, customer_id in {
            "O1": "C1",
            "O2": "C2",
            "O5": "C1",
            "O6": "Ç1",
        }.items()
    ]


def test_load_with_random_case_and_padding_matches_normalized_input(
    spark, data_root, root
):
    rng = random.Random(1)

    def randomize_case_and_padding(text):
        return rng.choice([text, text.upper(), text.lower()]) + " " * rng.randint(0, 2)

    files = python_tables(str(data_root / "sf0.01"))["delivery_files"]
    warehouse = Warehouse(spark, root)
    warehouse.create_layers("UNICODE_CI_RTRIM")
    warehouse.load(
        frame(
            spark,
            "delivery_files",
            [transform_file_text(file, randomize_case_and_padding) for file in files],
        )
    )

    normalized_files = [
        transform_file_text(file, lambda text: text.lower().rstrip(" "))
        for file in files
    ]
    expected = by_hand.warehouse_restart({"delivery_files": normalized_files})
    assert_same_rows(collect_dicts(warehouse.run_log()), expected)
    assert (
        collect_sorted_tuples(audit_star(warehouse.gold).where("violations > 0")) == []
    )
