"""Sales reports by period and region, built from the cleaned sales lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.numbers import TOTAL, ratio, total
from starloom.operators.calendar import dim_date
from starloom.operators.rollups import rollup_with_distinct
from starloom.plans.warehouse.model import CALENDAR_END, CALENDAR_START
from starloom.plans.warehouse.sales_lines import read_sales_lines
from starloom.storage import stage


def sales_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report sales, profit and margin by year, region and category, with subtotals.

    ``depth`` is a row's number of grouping columns, which distinguishes a null region from a total.
    """
    fields = [
        "order_id",
        "order_date",
        "customer_id",
        "region",
        "category",
        "sales",
        "profit",
    ]
    lines = read_sales_lines(spark, data_dir, root, fields)
    levels = ["order_year", "region", "category"]
    rollup = rollup_with_distinct(
        lines.selectExpr("*", "year(order_date) AS order_year", "1L AS line_count"),
        levels,
        sums=["line_count", "sales", "profit"],
        distinct={"customer_count": "customer_id", "order_count": "order_id"},
    )
    counts = ["line_count", "order_count", "customer_count"]
    amounts = [F.col(name).cast(TOTAL) for name in ("sales", "profit")]
    margin = ratio("profit", "sales").alias("margin")
    return rollup.select("depth", *levels, *counts, *amounts, margin)


def daily_sales_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute gap-filled daily sales per category, with rolling 7-day and year-to-date totals."""
    lines = read_sales_lines(spark, data_dir, root, ["category", "order_date", "sales"])
    daily_sales = stage(
        lines.groupBy("category", "order_date").agg(
            F.count("*").alias("line_count"), total("sales").alias("sales")
        )
    )
    # Cleaned lines fall within the warehouse calendar, bounding this range and the windows below.
    min_date, max_date = daily_sales.agg(
        F.min("order_date"), F.max("order_date")
    ).first()
    date_range = F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
    date_spine = (
        daily_sales.select("category")
        .distinct()
        .withColumn("order_date", F.explode(date_range))
    )
    date_spine = date_spine.join(
        daily_sales, ["category", "order_date"], "left"
    ).withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("line_count", "sales")}
    )
    rolling_window = (
        Window.partitionBy("category").orderBy("order_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(
        "order_date"
    )
    return date_spine.select(
        "category",
        date_key("order_date").alias("date_key"),
        "line_count",
        "sales",
        F.sum("sales").over(rolling_window).cast(TOTAL).alias("sales_7_days"),
        F.sum("sales").over(ytd_window).cast(TOTAL).alias("sales_year_to_date"),
    )


def daily_order_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the lines ordered and shipped on every calendar day in the sales date range."""
    lines = read_sales_lines(spark, data_dir, root, ["order_date", "ship_date"])
    events = lines.selectExpr(
        "stack(2, order_date, 1, ship_date, 0) AS (date, is_order)"
    )
    daily_counts = stage(
        events.groupBy("date").agg(
            F.sum("is_order").alias("lines_ordered"),
            F.expr("sum(1 - is_order) AS lines_shipped"),
        )
    )
    min_date, max_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    calendar = dim_date(spark, min_date or CALENDAR_END, max_date or CALENDAR_START)
    activity = calendar.join(daily_counts, "date", "left").fillna(0)
    return activity.select(*calendar.columns, "lines_ordered", "lines_shipped")


def shipping_delays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the days from order to shipment per month and ship mode.

    Lines are first counted per delay. The calendar range bounds the number of distinct delays, so
    exact percentiles are computed from a small histogram regardless of group size.
    """
    group_keys = ["order_month", "ship_mode"]
    fields = ["order_date", "ship_date", "ship_mode"]
    delays = read_sales_lines(spark, data_dir, root, fields).selectExpr(
        "trunc(order_date, 'month') AS order_month",
        "ship_mode",
        "datediff(ship_date, order_date) AS delay",
        "ship_date > last_day(order_date) AS in_later_month",
    )
    histogram = delays.groupBy(*group_keys, "delay").agg(
        F.count("*").alias("lines"),
        F.count_if("in_later_month").alias("in_later_month"),
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = histogram.withColumns(
        {
            "up_to": F.sum("lines").over(group_window.orderBy("delay")),
            "all_lines": F.sum("lines").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(if(up_to * 100 >= all_lines * {percent}, delay, NULL))")

    return histogram.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        F.expr("sum(if(delay < 0, lines, 0)) AS shipped_before_order"),
        F.sum("in_later_month").alias("shipped_in_later_month"),
        F.expr("sum(delay * lines) / sum(lines) AS mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )
