"""Logistic regression models for payment failure and repeat purchase."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from weirlake.functions.money import decode_money
from weirlake.functions.text import label
from weirlake.functions.times import DAY_US, epoch_micros
from weirlake.ml.evaluation import publish_evaluation
from weirlake.operators.joins import join_parent
from weirlake.sources.dataset import open_dataset
from weirlake.storage.files import Folder
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDERS, PAYMENTS

_HOLDOUT_MODULUS = 5
_NUM_HASHED_FEATURES = 1024
_MIN_PROBABILITY = 1e-6


def build_payment_examples(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Label attempts as failed (1) or paid (0), using only features known before the attempt."""
    attempts = payments.where(label("payment_status").isin("failed", "paid"))
    order_totals = orders.select(
        "order_id", decode_money("total_amount").alias("total")
    )
    return (
        join_parent(attempts, order_totals, "order_id", spread_by="payment_id")
        .withColumn("amount", decode_money("amount"))
        .select(
            "payment_id",
            (label("payment_status") == "failed").cast("int").alias("label"),
            label("payment_method").alias("method"),
            _clipped_log1p("amount").alias("log_amount"),
            isnull("amount").cast("double").alias("amount_unknown"),
            isnull("total").cast("double").alias("total_unknown"),
        )
    )


def build_repeat_buyer_examples(orders: DataFrame, cut: str, horizon: str) -> DataFrame:
    """Build buyer features from orders before ``cut``; label 1 if they reorder before ``horizon``."""
    is_prior = col("order_date") < epoch_micros(cut)
    age_days = when(is_prior, (epoch_micros(cut) - col("order_date")) / DAY_US)
    return (
        orders.where(
            isnotnull("customer_id") & (col("order_date") < epoch_micros(horizon))
        )
        .groupBy("customer_id")
        .agg(
            count_if(is_prior).alias("prior_orders"),
            bool_or(~is_prior).cast("int").alias("label"),
            _clipped_log1p(count_if(is_prior)).alias("log_orders"),
            _clipped_log1p(count_if(age_days <= 30)).alias("log_orders_30d"),
            _clipped_log1p(count_if(age_days <= 90)).alias("log_orders_90d"),
            _clipped_log1p(F.min(age_days)).alias("log_recency"),
            _clipped_log1p(least(F.max(age_days), lit(365))).alias("log_tenure"),
            _clipped_log1p(F.sum(when(is_prior, decode_money("total_amount")))).alias(
                "log_spend"
            ),
        )
        .where("prior_orders > 0")
    )


def train_and_score(
    examples: DataFrame, id_column: str, feature_columns: Sequence[str], folder: str
) -> DataFrame:
    """Train on an 80/20 split by id and return the holdout set with the ``probability`` of label 1.

    The model is saved under ``folder`` and reloaded for scoring. The scores are also published,
    along with their log loss and that of a baseline that always predicts the training mean.
    """
    spark = examples.sparkSession
    is_holdout = col(id_column) % _HOLDOUT_MODULUS == 0
    train_df = materialize(
        _add_pseudo_examples(
            examples.where(~is_holdout).select("label", *feature_columns)
        )
    )

    # Feature hashing needs no vocabulary, so it avoids an extra pass and handles unseen values.
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(regParam=0.001, family="binomial")
    models_folder = Folder(spark, f"{folder}/models")
    model_path = models_folder.child(models_folder.new_name("logistic-"))
    estimator.fit(hasher.transform(train_df)).save(model_path)

    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(examples.where(is_holdout))
    )
    probability = vector_to_array("probability")[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    output_columns = examples.drop(*feature_columns).columns
    scored = publish(
        predictions.select(*output_columns, clipped.alias("probability")),
        folder,
        "scores",
    )
    base_rate = train_df.select(avg("label")).scalar()
    metrics = scored.withColumn("base_rate", base_rate).agg(
        count("*").alias("held_out_rows"),
        _log_loss(col("probability")).alias("log_loss"),
        _log_loss(col("base_rate")).alias("baseline_log_loss"),
    )
    publish_evaluation(metrics.withColumn("model_path", lit(model_path)), folder)
    return scored


def payment_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a payment failure classifier and score the holdout attempts."""
    dataset = open_dataset(spark, data_dir)
    examples = build_payment_examples(dataset.silver(PAYMENTS), dataset.silver(ORDERS))
    feature_columns = examples.drop("payment_id", "label").columns
    folder = job_folder(spark, output_dir, "ml/payment_failure")
    scored = train_and_score(examples, "payment_id", feature_columns, folder)
    return scored.selectExpr(
        "payment_id", "label", "probability AS failure_probability"
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: str = "2024-08-01",
    horizon: str = "2024-10-01",
) -> DataFrame:
    """Predict which buyers will order again soon, to target those at risk of churn."""
    examples = build_repeat_buyer_examples(
        open_dataset(spark, data_dir).silver(ORDERS), cut, horizon
    )
    output_columns = ["customer_id", "prior_orders", "label"]
    folder = job_folder(spark, output_dir, "ml/repeat_purchase")
    scored = train_and_score(
        examples, "customer_id", examples.drop(*output_columns).columns, folder
    )
    return scored.selectExpr(*output_columns, "probability AS repeat_probability")


def _add_pseudo_examples(examples: DataFrame) -> DataFrame:
    """Add one null-feature example per class to keep the fit finite on small or one-class data."""
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "int(id) AS label"
    )
    return examples.unionByName(pseudo_examples, allowMissingColumns=True).hint(
        "rebalance"
    )


def _clipped_log1p(value: Column | str) -> Column:
    return log1p(greatest(value, lit(0)))


def _log_loss(probability: Column) -> Column:
    return -avg(log(when(col("label") == 1, probability).otherwise(1 - probability)))
