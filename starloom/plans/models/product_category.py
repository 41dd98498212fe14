"""Predict a product's sub-category from its name with a naive Bayes classifier."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.inputs import read_orders
from starloom.storage import stage

_NUM_HASH_FEATURES = 2**16
# Strong smoothing keeps rare tokens, mostly brands, from outweighing the informative ones.
_SMOOTHING_GRID = (1.0, 5.0, 25.0)


def current_products(orders: DataFrame) -> DataFrame:
    """Return the max name and max sub-category from each named product's latest batch."""
    attributes = ["product_name", "sub_category"]
    rows = orders.dropna(subset=["product_id", "product_name"])
    variants = rows.select("product_id", "batch_id", *attributes).distinct()
    latest = [
        F.max(F.struct("batch_id", name))[name].alias(name) for name in attributes
    ]
    return variants.groupBy("product_id").agg(*latest)


def predict_sub_categories(products: DataFrame) -> DataFrame:
    """Add a ``predicted`` sub-category, training on labelled rows where ``is_test`` is false."""
    tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}++"), 0)
    tokenized = products.withColumn("words", F.array_distinct(tokens))
    training = tokenized.where("NOT is_test AND sub_category IS NOT NULL")
    indexer = StringIndexer(inputCol="sub_category", outputCol="label").fit(training)
    if len(indexer.labels) < 2:
        only_label = next(iter(indexer.labels), None)
        return products.withColumn("predicted", F.lit(only_label).cast("string"))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    examples = hashing_tf.transform(indexer.transform(training))
    model = NaiveBayes(smoothing=_tune_smoothing(examples), probabilityCol="").fit(
        examples
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    predictions = decoder.transform(model.transform(hashing_tf.transform(tokenized)))
    return predictions.select(*products.columns, "predicted")


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sub-category from its name, for deliveries where it is missing.

    Products whose id ends in 0 or 5 are held out as a test set.
    """
    products = current_products(read_orders(spark, data_dir))
    is_test = F.right("product_id", F.lit(1)).isin("0", "5")
    return predict_sub_categories(stage(products.withColumn("is_test", is_test)))


def _tune_smoothing(examples: DataFrame) -> float:
    """Return the smoothing value with the best accuracy on an 80/20 train/validation split."""
    is_validation = F.pmod(F.hash("words"), F.lit(5)) == 0
    # A near-zero weight keeps validation rows from affecting the fit but preserves label indices.
    weighted = examples.withColumn("weight", F.when(is_validation, 1e-9).otherwise(1.0))

    def count_correct(smoothing: float) -> int:
        model = NaiveBayes(
            smoothing=smoothing, weightCol="weight", probabilityCol=""
        ).fit(weighted)
        return (
            model.transform(examples.where(is_validation))
            .where("prediction = label")
            .count()
        )

    return max(_SMOOTHING_GRID, key=count_correct)
