"""Forecast monthly sales with a linear trend per category and shared multiplicative seasonality.

The same model handles a history of any length. All months are used, with recent ones weighted
most. Trend and seasonality both shrink towards no effect when the data gives them little support.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_number, month_start
from starloom.functions.numbers import TOTAL, total
from starloom.plans.warehouse.sales_lines import read_sales_lines
from starloom.storage import stage

_MONTHS_PER_YEAR = 12
# Age in months at which an observation's weight in the trend fit drops to half.
_HALF_LIFE_MONTHS = 18
# Weight of the prior, as a fraction of a month, that shrinks each seasonal factor towards 1.
_SEASON_PRIOR = 0.1


def forecast_sales(sales_lines: DataFrame, test_months: int = 3) -> DataFrame:
    """Forecast the last ``test_months`` months from the preceding history.

    Returns ``(category, order_month, actual, forecast)``.
    """
    monthly = stage(
        sales_lines.groupBy("category", month_number("order_date").alias("month")).agg(
            total("sales").alias("sales")
        )
    )
    # Safe to collect: at most one row per month of the warehouse calendar.
    totals = dict(monthly.groupBy("month").agg(F.sum("sales").cast("double")).collect())
    last_month = max(totals, default=0)
    first_test_month = last_month - test_months + 1
    first_month = min([*totals, first_test_month])
    history = {
        month: totals.get(month, 0.0) for month in range(first_month, first_test_month)
    }

    month_spine = F.explode(F.sequence(F.lit(first_month), F.lit(last_month))).alias(
        "month"
    )
    grid = monthly.select("category").distinct().select("category", month_spine)
    grid = grid.join(monthly, ["category", "month"], "left").select(
        "category",
        "month",
        F.coalesce("sales", F.lit(0)).cast(TOTAL).alias("actual"),
        F.lit(_compute_seasonal_factors(history))[
            F.col("month") % _MONTHS_PER_YEAR
        ].alias("season"),
        (F.col("month") - first_test_month).alias("time"),
    )
    test_df = _fit_trends(grid).select("*", F.inline("tests"))
    forecast = F.expr(
        "round(greatest((y + slope * (time - t)) * season, 0D), 4) AS forecast"
    )
    return test_df.select(
        "category", month_start("month").alias("order_month"), "actual", forecast
    )


def category_sales_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return forecast and actual sales per category for the latest three months."""
    fields = ["category", "order_date", "sales"]
    return forecast_sales(read_sales_lines(spark, data_dir, root, fields))


def _fit_trends(grid: DataFrame) -> DataFrame:
    """Fit a weighted least squares line per category through mean time ``t`` and mean level ``y``.

    ``slope`` is shrunk by the ratio of explained variance to explained plus noise variance.
    The held-out months are collected in ``tests``.
    """
    time = F.col("time")
    level = F.try_divide("actual", "season")
    weight = F.when(
        (time < 0) & F.isnotnull(level), 1 / (1 + (time / _HALF_LIFE_MONTHS) ** 8)
    )
    moments = {
        "t": time,
        "y": level,
        "tt": time * time,
        "ty": time * level,
        "yy": level * level,
    }
    stats = grid.groupBy("category").agg(
        F.sum(weight).alias("months"),
        *[
            (F.sum(weight * value) / F.sum(weight)).alias(name)
            for name, value in moments.items()
        ],
        F.expr(
            "collect_list(if(time >= 0, struct(month, actual, season, time), NULL)) AS tests"
        ),
    )
    raw_slope = F.expr("if(months > 1, (ty - t * y) / (tt - t * t), 0)")
    explained_variance = raw_slope * F.expr("ty - t * y")
    noise_variance = F.abs(F.expr("yy - y * y") - explained_variance) / F.col("months")
    slope = raw_slope * F.try_divide(
        explained_variance, explained_variance + noise_variance
    )
    return stats.withColumn("slope", F.zeroifnull(slope))


def _compute_seasonal_factors(history: dict[int, float]) -> list[float]:
    """Return the ratio of sales to the centred 12-month moving average, for January to December."""
    sales = [[] for _ in range(_MONTHS_PER_YEAR)]
    expected = [[] for _ in range(_MONTHS_PER_YEAR)]
    for month, amount in history.items():
        if month - 6 in history and month + 6 in history:
            window = [history[month + offset] for offset in range(-6, 7)]
            # Zero-sales months (e.g. before a shop opens) make a window less reliable.
            weight = 0.1 ** window.count(0)
            sales[month % _MONTHS_PER_YEAR].append(weight * amount)
            baseline = (sum(window) - (window[0] + window[-1]) / 2) / _MONTHS_PER_YEAR
            expected[month % _MONTHS_PER_YEAR].append(weight * baseline)
    prior = _SEASON_PRIOR * max(
        (baseline for values in expected for baseline in values), default=0
    )
    return [
        (
            (max(sum(actual), 0.0) + prior) / (sum(baseline) + prior)
            if sum(baseline) > 0
            else 1.0
        )
        for actual, baseline in zip(sales, expected)
    ]
