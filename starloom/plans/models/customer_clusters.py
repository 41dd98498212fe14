"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.plans.warehouse.sales_lines import read_sales_lines
from starloom.storage import stage

_RFM_FEATURES = ("recency_days", "order_count", "sales")
# A standard deviation up to this value is floating-point noise from a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def cluster_customers(sales_lines: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return ``(customer_id, recency_days, order_count, sales, cluster_no)`` from sales lines.

    The RFM features are skewed and differ in scale, so they are log-transformed and standardised
    before clustering.
    """
    customers = stage(
        sales_lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
            total("sales").alias("sales"),
        )
    )
    max_order_date = customers.agg(F.max("last_order")).first()[0]
    recency = F.datediff(F.lit(max_order_date).cast("date"), "last_order")
    customers = customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_FEATURES
    )
    if max_order_date is None:
        return customers.withColumn("cluster_no", F.lit(0))

    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES]
    moments = customers.agg(
        *[F.array(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    scaled_features = [
        (x - mean) / stddev if stddev > _ZERO_VARIANCE_TOLERANCE else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The default solver can fail when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=1,
        maxIter=50,
        tol=0.02,
        solver="row",
        predictionCol="cluster_no",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def customer_value_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    fields = ["customer_id", "order_id", "order_date", "sales"]
    return cluster_customers(read_sales_lines(spark, data_dir, root, fields))
