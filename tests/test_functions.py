from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions import columns, dates, numbers, text
from tests import made_up
from tests.brute_force import formats

TEXTS = [
    *made_up.VALID_AMOUNTS,
    *made_up.INVALID_AMOUNTS,
    *made_up.VALID_DATES,
    *made_up.INVALID_DATES,
    *[
        "",
        None,
        "9" * 18,
        "9" * 19,
        "+-1",
        "1 2",
        "10/10/1582",
        "29/02/1900",
        "31/12/9999",
    ],
    *[
        "2021-03-01T10:00:00",
        "2021-03-01 10:60:00",
        "2021-03-01T",
        "0000-01-01",
        "2021-03-01Z",
    ],
]


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.coalesce(1).select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "by_hand"),
    [
        (numbers.try_int, formats.whole),
        (numbers.try_decimal_comma, formats.decimal),
        (dates.try_day_first, formats.day_first),
        (dates.try_month_first, formats.month_first),
        (dates.try_iso_date, formats.iso_date),
        (dates.try_default_date, formats.default_date),
    ],
)
def test_lenient_parsers_match_reference(spark, function, by_hand):
    assert apply_column_function(spark, function, TEXTS) == [
        by_hand(value) for value in TEXTS
    ]


@pytest.mark.parametrize(
    ("function", "good", "value", "bad"),
    [
        (numbers.parse_int, " -07 ", -7, "7,0"),
        (numbers.parse_decimal_comma, "-1,23455", Decimal("-1.2346"), "1e3"),
        (dates.parse_day_first, "1/3/2017", date(2017, 3, 1), "31/02/2017"),
        (dates.parse_default_datetime, "01/03/2017", datetime(2017, 1, 3), "yesterday"),
        (
            dates.parse_default_datetime,
            "2017-03-01T08:00:00",
            datetime(2017, 3, 1, 8),
            "8",
        ),
    ],
)
def test_strict_parsers_preserve_nulls_and_report_invalid_input(
    spark, function, good, value, bad
):
    assert apply_column_function(spark, function, [good, None]) == [value, None]
    with pytest.raises(PySparkException, match=f"not a .*: {bad}"):
        apply_column_function(spark, function, [bad])


def test_integer_casts_handle_nulls_fractions_and_overflow(spark):
    missing = [None, float("nan")]
    assert apply_column_function(
        spark, numbers.fill_null_int, [22.9, -22.9, *missing], "double"
    ) == [22, -22, 0, 0]
    assert apply_column_function(
        spark, numbers.to_int_nullable, [22.0, *missing], "double"
    ) == [22, None, None]
    assert apply_column_function(
        spark, numbers.to_int_strict, [2**63 - 1], "bigint"
    ) == [2**63 - 1]
    assert apply_column_function(
        spark, numbers.try_exact_int, [2.0**62, 2.0**63], "double"
    ) == [2**62, None]
    with pytest.raises(PySparkException, match="not an integer: 22.9"):
        apply_column_function(spark, numbers.to_int_nullable, [22.9], "double")
    with pytest.raises(PySparkException, match="missing value"):
        apply_column_function(spark, numbers.to_int_strict, [None], "double")


def test_nulls_round_trip_through_strings(spark):
    assert apply_column_function(spark, text.to_text, [-5, None], "bigint") == [
        "-5",
        "<NA>",
    ]
    assert apply_column_function(
        spark, text.restore_nulls, ["-5", "<NA>", "a<NA>"]
    ) == ["-5", None, "a<NA>"]


def test_split_element_treats_separator_as_literal(spark):
    actual = apply_column_function(
        spark, lambda value: text.split_element(value, ".", 1), ["a.b.c", "a.", "abc"]
    )
    assert actual == ["b", "", None]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a")], ["x", "y"]
    )
    assert df.select(columns.fingerprint(["x", "y"])).distinct().count() == 4


def test_label_comes_from_first_matching_condition(spark):
    conditions = {"big": F.col("value") > 9, "positive": F.col("value") > 0}
    for label in (
        columns.first_matching_label(conditions),
        columns.first_matching_label_guarded(conditions, F.lit(True)),
    ):
        labels = apply_column_function(
            spark, lambda _, label=label: label, [10, 1, 0, None], "int"
        )
        assert labels == ["big", "positive", None, None]
