"""Naive Bayes classifier that predicts a product's category from its name and other catalog fields."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT
from tillhouse.learning.evaluation import MetricComparison
from tillhouse.operators.picks import first_per_key

_TEST_SPLIT_MODULUS = 5
_HASH_BUCKETS = 2**15
# Most hash buckets are empty, so the default smoothing of 1 would dominate the counts from a small catalog.
_SMOOTHING = 0.1


def assign_splits(products: DataFrame) -> DataFrame:
    """Assign each product except the unknown member to a split: ``train``, ``test`` or ``missing`` (no category)."""
    split = F.when(F.isnull("category"), "missing").when(
        F.col("product_id") % _TEST_SPLIT_MODULUS == 0, "test"
    )
    return products.filter(F.col("product_id") != UNKNOWN_PRODUCT).withColumn(
        "role", split.otherwise("train")
    )


def fit(train_df: DataFrame) -> PipelineModel:
    label_indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(_with_features(train_df))
    )


def classify(model: PipelineModel | None, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` columns. Without a model, they are null and 0 respectively."""
    if model is None:
        return products.selectExpr(
            "*", "string(NULL) AS predicted_category", "0D AS confidence"
        )
    confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 9).alias(
        "confidence"
    )
    return model.transform(_with_features(products)).select(
        *products.columns, "predicted_category", confidence
    )


def judge(predictions: DataFrame, train_df: DataFrame) -> MetricComparison:
    """Compare model accuracy with a baseline that predicts the most frequent training category per product type."""
    class_counts = train_df.groupBy("product_type", "category").count()
    baseline = first_per_key(
        class_counts, ["product_type"], [-F.col("count"), "category"]
    ).toDF("type", "guess", "seen")
    prediction_counts = predictions.groupBy(
        "product_type", "category", "predicted_category"
    ).count()
    accuracy_exprs = [
        f"sum(if({name} = category, count, 0)) / sum(count)"
        for name in ("predicted_category", "guess")
    ]
    joined_df = prediction_counts.join(
        baseline, F.col("product_type").eqNullSafe(F.col("type")), "left"
    )
    return MetricComparison("accuracy", *joined_df.selectExpr(*accuracy_exprs).first())


def _with_features(products: DataFrame) -> DataFrame:
    """Add feature tokens as ``clues``: the words in the product name, plus type, gender and log2 price bucket."""
    name_tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    fields = {
        "type": F.lower("product_type"),
        "gender": F.lower("gender"),
        "price": F.round(F.log2("min_price_original")).cast("string"),
    }
    field_tokens = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), value) for name, value in fields.items()))
    )
    return products.withColumn("clues", F.concat(name_tokens, field_tokens))
