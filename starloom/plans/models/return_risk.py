"""Predict an order's return probability with logistic regression on order-level features."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import try_day_first
from starloom.functions.numbers import try_decimal_comma
from starloom.plans.inputs import read_bronze
from starloom.storage import stage

_CATEGORICAL_FEATURES = ("category", "ship_mode")
_NUMERIC_FEATURES = ("lines", "discount", "delay", "sales")
# A fixed number of hash buckets bounds model and row size regardless of feature cardinality.
_NUM_HASH_FEATURES = 2**14
_REG_PARAM = 0.01


def build_order_features(orders: DataFrame, latest_batch_id: int | None) -> DataFrame:
    """Return one row per order: ``is_test``, non-null numeric features and hashed ``values``."""
    delay = F.datediff(try_day_first("ship_date"), try_day_first("order_date"))
    measures = {name: try_decimal_comma(name) for name in ("discount", "sales")} | {
        "delay": delay
    }
    buckets = [
        F.collect_set(F.pmod(F.hash(F.lit(name), name), F.lit(_NUM_HASH_FEATURES)))
        for name in _CATEGORICAL_FEATURES
    ]
    return orders.groupBy("order_id").agg(
        (F.min("batch_id") == F.lit(latest_batch_id)).alias("is_test"),
        F.log(F.count("*")).alias("lines"),
        *[
            F.zeroifnull(F.avg(_signed_log(value))).alias(name)
            for name, value in measures.items()
        ],
        F.concat(*buckets).alias("values"),
    )


def with_risk_score(orders: DataFrame, training: DataFrame) -> DataFrame:
    """Fit a model on ``training`` and add ``risk``, the probability of ``was_returned``."""
    num_orders, num_returned = training.agg(
        F.count("*"), F.count_if("was_returned")
    ).first()
    if num_returned in (0, num_orders):
        return orders.withColumn("risk", F.lit((num_returned + 1) / (num_orders + 2)))
    stages = [
        HashingTF(
            inputCol="values", outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        training.selectExpr("*", "double(was_returned) AS label")
    )
    risk = F.round(vector_to_array("probability")[1], 8)
    return model.transform(orders).select(*orders.columns, risk.alias("risk"))


def score_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return ``(order_id, was_returned, is_test, risk)`` for each order.

    Orders first seen in the latest batch are held out as a test set.
    """
    latest_batch_id = orders.agg(F.max("batch_id")).first()[0]
    features = build_order_features(
        orders.where("order_id IS NOT NULL"), latest_batch_id
    )
    returned = returns.selectExpr("order_id", "true AS was_returned").distinct()
    labelled = stage(
        features.join(returned, "order_id", "left").fillna({"was_returned": False})
    )
    scored = with_risk_score(labelled, labelled.where("NOT is_test"))
    return scored.select("order_id", "was_returned", "is_test", "risk")


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical orders and returns, and predict each order's return probability."""
    return score_orders(*read_bronze(spark, data_dir))


def _signed_log(value: Column) -> Column:
    """Apply a signed log transform to compress outliers while keeping distinct values distinct."""
    return F.signum(value) * F.log1p(F.abs(value))
