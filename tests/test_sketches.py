"""Compare sketch estimates with exact results on the largest sample and synthetic edge cases."""

import pytest

from starloom.plans.quality import sketches
from starloom.sql_models import model_sql
from tests import made_up
from tests.helpers import run_sql


@pytest.fixture(scope="module", params=["sf0.1", "made-up"])
def data(request, data_root, tmp_path_factory):
    if request.param == "made-up":
        return made_up.write_tables(
            tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=9)
        )
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def orders(data):
    return run_sql(model_sql("converted_orders"), data).to_pandas()


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_distinct_counts(spark, data, orders):
    rows = sketches.approx_column_cardinality(spark, data).collect()
    assert len(rows) == 21
    for name, non_null_count, estimate in rows:
        assert (non_null_count, estimate) == (
            orders[name].count(),
            approx_count(orders[name].nunique()),
        )


def test_quantiles(spark, data, orders):
    rows = sketches.approx_measure_quantiles(spark, data).collect()
    assert len(rows) == orders.batch_id.nunique() * 4 * 5
    for batch_id, measure, percentile, count, estimate in rows:
        values = orders[f"{measure}_value"][orders.batch_id == batch_id].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).mean() * 100 <= percentile + 0.5
        assert (values <= estimate).mean() * 100 >= percentile - 0.5


def test_dominant_keys(spark, data, orders):
    actual = sketches.approx_dominant_keys(spark, data).collect()
    for name in ("customer_id", "product_id", "city"):
        counts = orders[name].value_counts()
        non_null_count = orders[name].count()
        rows = [row for row in actual if row.column_name == name]
        assert {row.key_value for row in rows} >= set(
            counts[counts >= 0.01 * non_null_count].index
        )
        for row in rows:
            assert (
                row.filled == non_null_count
                and counts[row.key_value] >= 0.005 * non_null_count
            )
            assert (
                abs(row.row_estimate - counts[row.key_value]) <= 0.005 * non_null_count
            )


def test_customer_reach_accumulates_from_stored_sketches(spark, data, orders, root):
    orders_df = spark.read.parquet(f"{data}/order_rows.parquet")
    for batch_filter in ("batch_id <= 6", "batch_id >= 6"):
        sketches.CustomerReach(spark, root).add(orders_df.where(batch_filter))
    valid_orders = (
        orders[["batch_id", "region", "customer_id"]].fillna({"region": "-"}).dropna()
    )
    actual = sketches.approx_customer_reach(spark, data, root).fillna("-").collect()
    assert len(actual) == valid_orders.groupby(["batch_id", "region"]).ngroups
    for batch_id, region, row_count, batch_reach, cumulative_reach in actual:
        history = valid_orders[
            (valid_orders.region == region) & (valid_orders.batch_id <= batch_id)
        ]
        batch_customers = history[history.batch_id == batch_id].customer_id
        assert (row_count, batch_reach) == (
            len(batch_customers),
            approx_count(batch_customers.nunique()),
        )
        assert cumulative_reach == approx_count(history.customer_id.nunique())
