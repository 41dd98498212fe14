"""The date dimension and role-playing date lookups."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_parts

CALENDAR_SCHEMA = "date_key int, date date, day int, month int, year int"


def dim_date(
    spark: SparkSession, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive. Empty if ``start > end``."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    days = days.select(
        date_key("date").alias("date_key"), "date", date_parts("date").alias("part")
    )
    return days.select("date_key", "date", "part.*")


def lookup_date_roles(
    df: DataFrame, calendar: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Add ``<role>_key`` for each date column in ``roles``; null outside the calendar."""
    for role in roles:
        df = df.join(_calendar_for_role(calendar, role), role, "left")
    return df


def resolve_date_roles(
    facts: DataFrame, calendar: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Add the date column for each ``<role>_key``; the inverse of :func:`lookup_date_roles`."""
    for role in roles:
        facts = facts.join(_calendar_for_role(calendar, role), f"{role}_key", "left")
    return facts


def _calendar_for_role(calendar: DataFrame, role: str) -> DataFrame:
    """Alias the calendar for ``role``. At most 366 narrow rows per year, so safe to broadcast."""
    return F.broadcast(
        calendar.selectExpr(f"date AS {role}", f"date_key AS {role}_key")
    )
