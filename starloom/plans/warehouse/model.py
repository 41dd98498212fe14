"""Columns, types, keys and constraints of the warehouse tables."""

import datetime

from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.dates import try_day_first
from starloom.functions.numbers import AMOUNT, try_decimal_comma, try_int
from starloom.operators.constraints import Constraints
from starloom.operators.dimensions import Dimension
from starloom.plans.inputs import ORDER_FIELDS, RETURN_FIELDS

FIELDS_BY_KIND = {"orders": ORDER_FIELDS, "returns": RETURN_FIELDS}

# An order line is one product in one order. The same line may appear in multiple batches.
LINE_KEY = ("order_id", "product_id")
BATCH_LINE_KEY = (*LINE_KEY, "batch_id")
DATE_FIELDS = ("order_date", "ship_date")
MEASURES = ("sales", "quantity", "discount", "profit")

# Parsers and target types for the non-string fields.
PARSERS = {
    "row_id": try_int,
    **dict.fromkeys(DATE_FIELDS, try_day_first),
    **dict.fromkeys(MEASURES, try_decimal_comma),
}
FIELD_TYPES = {
    "row_id": "bigint",
    **dict.fromkeys(DATE_FIELDS, "date"),
    **dict.fromkeys(MEASURES, AMOUNT),
}

# The first and last day of the date dimension.
CALENDAR_START = datetime.date(2000, 1, 1)
CALENDAR_END = datetime.date(2050, 12, 31)


def typed_columns_ddl(*fields: str) -> str:
    return ", ".join(f"{name} {FIELD_TYPES.get(name, 'string')}" for name in fields)


def apply_collation(schema: StructType, collation: str) -> StructType:
    """Return the schema with a Spark collation on its string fields, except those parsed later."""
    return StructType(
        [
            (
                StructField(field.name, StringType(collation))
                if isinstance(field.dataType, StringType) and field.name not in PARSERS
                else field
            )
            for field in schema
        ]
    )


SILVER_SCHEMA = f"batch_id bigint, {typed_columns_ddl(*ORDER_FIELDS)}"
SILVER_CONSTRAINTS = Constraints(
    required=(
        "row_id",
        *LINE_KEY,
        *DATE_FIELDS,
        "customer_id",
        "customer_name",
        *MEASURES,
    ),
    unique=(("row_id",), LINE_KEY),
    limited=ORDER_FIELDS,
)

CITY = Dimension(
    "city",
    natural_key=("city", "postal_code"),
    attributes=("country", "state", "region"),
    optional=("state", "region"),
)
CUSTOMER = Dimension(
    "customer",
    natural_key=("customer_id",),
    attributes=("customer_name", "segment"),
    optional=("segment",),
)
PRODUCT = Dimension(
    "product",
    natural_key=("product_id",),
    attributes=("category", "sub_category", "product_name"),
    settled_by_max=("product_name",),
)
DIMENSIONS = (CITY, CUSTOMER, PRODUCT)

# Fields that are nullable in silver but required by a dimension.
GOLD_REQUIRED_FIELDS = tuple(
    name
    for dimension in DIMENSIONS
    for name in dimension.constraints.required
    if name not in SILVER_CONSTRAINTS.required
)

FOREIGN_KEYS = (
    "product_key",
    "customer_key",
    "city_key",
    "order_date_key",
    "ship_date_key",
)
# product_id is denormalized into the fact table to detect replays without joining the dimension.
FACT_SCHEMA = f"""
    sales_key bigint, batch_id bigint, order_id string, product_id string,
    product_key bigint, customer_key bigint, city_key bigint, order_date_key int, ship_date_key int,
    {typed_columns_ddl("ship_mode", *MEASURES)}
"""
FACT_CONSTRAINTS = Constraints(required=("order_id", *FOREIGN_KEYS), unique=(LINE_KEY,))
