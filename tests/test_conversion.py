"""Test that the type conversion fast path never accepts an invalid row. All rows are synthetic."""

from itertools import product

import pytest

from starloom.plans.warehouse.conversion import convert_types
from tests import made_up
from tests.brute_force.warehouse import (
    DATE_COLUMNS,
    NULLABLE_FIELDS,
    ORDER_FIELDS,
    FIELD_PARSERS,
)
from tests.helpers import frame, collect_sorted_tuples

GOLD_ONLY_REQUIRED_FIELDS = (
    "country",
    "city",
    "postal_code",
    "category",
    "sub_category",
    "product_name",
)
DATE_STRINGS = [
    f"{day:{padding}}/{month:{padding}}/{year}"
    for day, month, padding in product(range(33), range(14), ("", "02"))
    for year in (1999, 2000, 2023, 2049, 2050, 2051)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "1;1",
    "é" * 255,
    "é" * 256,
    "1" + " " * 255,
    "0," + "1" * 254,
]
EDGE_CASE_TEXTS += [
    *made_up.VALID_AMOUNTS,
    *made_up.INVALID_AMOUNTS,
    *["9" * size for size in (14, 15, 18, 19)],
]


def is_invalid_row(row, layer):
    parsed_row = row | {name: parse(row[name]) for name, parse in FIELD_PARSERS.items()}
    optional_fields = (
        NULLABLE_FIELDS
        if layer == "gold"
        else NULLABLE_FIELDS + GOLD_ONLY_REQUIRED_FIELDS
    )
    return (
        any(
            parsed_row[name] is None
            for name in ORDER_FIELDS
            if name not in optional_fields
        )
        or any(len(row[name] or "") > 255 for name in ORDER_FIELDS)
        or (
            layer == "gold"
            and any(not 2000 <= parsed_row[name].year <= 2050 for name in DATE_COLUMNS)
        )
    )


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_convert_types_flags_exactly_the_invalid_rows(spark, layer):
    overrides = [
        *product(DATE_COLUMNS, DATE_STRINGS),
        *product(ORDER_FIELDS, EDGE_CASE_TEXTS),
    ]
    rows = [
        made_up.make_order_row(batch_id, 1, "O1") | {name: text}
        for batch_id, (name, text) in enumerate(overrides)
    ]
    invalid_df = convert_types(frame(spark, "order_rows", rows), layer).where(
        "fault IS NOT NULL"
    )
    assert collect_sorted_tuples(invalid_df, "batch_id") == [
        (r["batch_id"],) for r in rows if is_invalid_row(r, layer)
    ]
