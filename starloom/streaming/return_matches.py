"""Match returns to their orders, regardless of which arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.operators.execution import prepare_skewed_join
from starloom.operators.matching import prune_by_key_ranges
from starloom.plans.inputs import read_stream
from starloom.storage import Table, job_root, stage
from starloom.streaming.run import run_available_now

_EVENT_SCHEMA = "order_id string, batch_id bigint, product_id string, is_return boolean"
_MATCH_KEY = ("return_batch_id", "order_id")
_MATCH_SCHEMA = """
    return_batch_id bigint, order_id string, order_batch_id bigint, product_count bigint,
    timing string
"""


def matches_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/return_matches", _MATCH_SCHEMA)


def order_events(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Union orders and returns into one event stream with only the columns needed for matching."""
    ordered = orders.selectExpr(
        "order_id", "batch_id", "product_id", "false AS is_return"
    )
    returned = returns.selectExpr("order_id", "batch_id", "string(NULL)", "true")
    return ordered.union(returned).where("order_id IS NOT NULL")


def match_returns(returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Left join returns to order summaries, producing one row per return batch and order."""
    returns = stage(
        returns.selectExpr("batch_id AS return_batch_id", "order_id").distinct()
    )
    # Stage to decouple the join from the aggregation, so Spark can split a skewed order_id.
    returned_lines = stage(order_lines.join(returns, "order_id", "left_semi"))
    orders = returned_lines.groupBy("order_id").agg(
        F.min("batch_id").alias("order_batch_id"),
        F.count_distinct("product_id").alias("product_count"),
    )
    timing = first_matching_label(
        {
            "unmatched": F.isnull("order_batch_id"),
            "early": F.expr("return_batch_id < order_batch_id"),
            "same_batch": F.expr("return_batch_id = order_batch_id"),
            "late": F.expr("return_batch_id > order_batch_id"),
        }
    )
    matches = returns.join(orders, "order_id", "left")
    return matches.fillna(0, ["product_count"]).withColumn("timing", timing)


def update_matches(root: str, events: DataFrame, micro_batch: int) -> None:
    """Store the events, match new returns, and rematch earlier ones whose order has new lines."""
    spark = events.sparkSession
    history = Table(spark, f"{root}/order_events", _EVENT_SCHEMA, sorted_by="order_id")
    if not history.has_applied(micro_batch):
        history.append(
            history.draft(events, by=F.lit(micro_batch)), load_id=micro_batch
        )
    matches = matches_table(spark, root)
    if matches.has_applied(micro_batch):
        return
    new_events = history.read_parts([micro_batch])
    prior_events = prune_by_key_ranges(
        history.read_parts(range(micro_batch)), new_events, "order_id"
    )
    order_ids = new_events.where("NOT is_return").select("order_id").distinct()
    affected_returns = prior_events.where("is_return").join(
        prepare_skewed_join(order_ids), "order_id", "left_semi"
    )
    updated_matches = match_returns(
        new_events.where("is_return").unionByName(affected_returns),
        new_events.unionByName(prior_events).where("NOT is_return"),
    )
    matches.upsert(
        updated_matches, _MATCH_KEY, by="return_batch_id", load_id=micro_batch
    )


def stream_return_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match a stream of returns to a stream of orders, flagging unmatched returns."""
    root = job_root(spark, "return-stream", root)
    streams = [
        read_stream(spark, data_dir, name) for name in ("order_rows", "return_rows")
    ]
    run_available_now(order_events(*streams), update_matches, root)
    return matches_table(spark, root).read()
