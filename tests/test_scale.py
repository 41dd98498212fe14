"""Check that jobs scale on a cluster, using their physical plans and small skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.catalog import all_jobs
from starloom.operators.ranking import keep_top_with_tie_marker
from starloom.plans.inputs import read_bronze
from starloom.plans.warehouse.sales_lines import clean_lines
from starloom.plans.warehouse.silver import exclude_returns
from tests.helpers import frame, physical_plan, collect_sorted_tuples
from tests.made_up import make_order_row, make_return_row

JOBS = all_jobs()


@pytest.fixture
def cluster(spark):
    """Return a session that plans a few kilobytes as a cluster would a few hundred megabytes."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def replicate_row(session, row, count):
    literal_cols = [
        F.lit(value).cast("string").alias(name) for name, value in row.items()
    ]
    replicated_df = session.range(count, numPartitions=6).select("id", *literal_cols)
    return replicated_df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def get_final_plan(df):
    df.collect()
    return physical_plan(df).partition("Initial Plan")[0]


def test_returns_join_splits_skewed_partition(cluster):
    orders_df = cluster.range(60_000, numPartitions=6).selectExpr(
        "id DIV 60000 + 1 AS batch_id",
        "if(id % 9 = 0, string(id), 'hot') AS order_id",
        "id",
    )
    filtered_df = exclude_returns(
        orders_df, frame(cluster, "return_rows", [make_return_row(1, "9")] * 2)
    )
    assert "skew=true" in get_final_plan(filtered_df)
    assert filtered_df.count() == 59_999


def test_cutoffs_join_splits_skewed_partition_and_prunes_raw_columns(cluster, computed):
    orders_df = replicate_row(cluster, make_order_row(1, 1, "O1"), 60_000).withColumns(
        {
            "order_id": F.expr("if(id % 9 = 0, string(id), 'hot')"),
            **dict.fromkeys(["product_id", "product_name"], F.expr("string(id)")),
        }
    )
    returns_df = frame(
        cluster, "return_rows", [make_return_row(2, "hot"), make_return_row(2, "9")]
    )
    cutoffs_df = returns_df.groupBy("order_id").agg(
        F.max("batch_id").alias("cutoff_batch_id")
    )
    assert (
        clean_lines(orders_df, returns_df, ["order_id"], cutoffs_df).count() == 53_334
    )
    plan = get_final_plan(computed[0])
    assert "skew=true" in plan and "product_name" not in plan.partition("Exchange")[0]


def test_ties_are_limited_to_two_rows_before_shuffle(cluster):
    df = cluster.range(30_000, numPartitions=6).selectExpr(
        "id % 2 AS key", "id % 3 AS rank"
    )
    top_df = keep_top_with_tie_marker(df, ["key"], "rank")
    pre_shuffle_plan = get_final_plan(top_df).partition("Exchange")[2]
    assert "row_number(), 2, Partial" in pre_shuffle_plan
    assert collect_sorted_tuples(top_df) == [
        (0, 2, False),
        (0, 2, True),
        (1, 2, False),
        (1, 2, True),
    ]


def test_detects_single_conflicting_row_among_duplicates(cluster):
    orders_df = replicate_row(cluster, make_order_row(1, 1, "O1"), 30_000).withColumns(
        {
            "order_id": F.expr("concat('O', id % 2)"),
            "sales": F.expr("if(id = 4711, '2', '1')"),
        }
    )
    lines_df = clean_lines(orders_df, frame(cluster, "return_rows", []), ["order_id"])
    assert collect_sorted_tuples(lines_df) == [(1, "O0")]


def test_clean_lines_shuffles_full_rows_at_most_twice(cluster, data_root):
    lines_df = clean_lines(*read_bronze(cluster, str(data_root / "sf0.001")))
    lines_df.collect()
    plan = lines_df._sc._jvm.PythonSQLUtils.explainString(
        lines_df._jdf.queryExecution(), "formatted"
    )
    exchange_ids = re.findall(
        r"[- ]Exchange \((\d+)\)", plan.partition("Initial Plan")[0]
    )
    shuffle_inputs = [
        re.search(rf"\({exchange_id}\) Exchange\n(.*)", plan)[1]
        for exchange_id in exchange_ids
    ]
    assert (
        1
        <= sum("profit" in columns or "max#" in columns for columns in shuffle_inputs)
        <= 2
    )
    assert "partial_max" in plan


@pytest.mark.parametrize(
    "job",
    [
        "delivery_file_audit",
        "json_customers_flatten",
        "api_repository_topics",
        "sequence_catalog",
        "invoice_totals_by_region",
        "customer_source_reconciliation",
        "column_profile",
        "order_row_reconciliation",
        "sales_rollup",
        "customer_cohorts",
        "customer_sales_concentration",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, data_root, job
):
    plan = physical_plan(JOBS[job](spark, str(data_root / "sf0.001")))
    # This fallback UDF is allowed because it only receives strings that the JVM parser rejected.
    plan = plan.replace("ArrowEvalPython [parse_refused_json(", "")
    for forbidden_node in (
        "Python",
        "InArrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden_node not in plan


@pytest.mark.parametrize(
    ("job", "scan"),
    [
        (
            "duplicate_order_lines",
            "struct<batch_id:bigint,order_id:string,product_id:string>",
        ),
        ("document_invoices_over_amount", "EqualTo(collection_name,fatture)"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_root, job, scan):
    assert scan in physical_plan(JOBS[job](spark, str(data_root / "sf0.001")))
