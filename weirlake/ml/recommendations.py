"""Product recommendations by matrix factorisation.

Implicit ALS (Hu, Koren and Volinsky, 2008) is fitted on all training purchases. A product's score
for a customer is the predicted preference plus the product's popularity, which the regularised
model underestimates.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, expr

from weirlake.functions.times import epoch_micros
from weirlake.gold.customers import filter_attributed_orders
from weirlake.ml.evaluation import publish_evaluation
from weirlake.ml.top_products import top_products
from weirlake.operators.changes import top_per_key
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, count_before
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder, materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDER_ITEMS, ORDERS

_PURCHASE_KEYS = ["customer_id", "product_id"]

_ALS_PARAMS = {"rank": 32, "alpha": 10.0, "regParam": 0.5, "seed": 1}
_PURCHASES_PER_BLOCK = 2_000_000


def get_purchase_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order lines that have a product, a customer and a date."""
    lines = items.where("product_id IS NOT NULL")
    joined = join_parent(
        lines,
        filter_attributed_orders(orders),
        "order_id",
        "inner",
        spread_by="order_item_id",
    )
    return joined.select(*_PURCHASE_KEYS, "order_date")


def rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` (share of customers) and zero-based rank (``place``)."""
    buyer_counts = purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("minus_buyers")
    )
    by_popularity = OrderedGroups.of(
        reusable(buyer_counts), [], ["minus_buyers", "product_id"]
    )
    customer_count = purchases.select(count_distinct("customer_id")).scalar()
    return by_popularity.scan(place=count_before()).rows.select(
        "product_id",
        "place",
        (-col("minus_buyers") / customer_count).alias("popularity"),
    )


def recommend_popular(
    purchases: DataFrame, product_ranks: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` most popular products that each customer has not purchased.

    Every candidate is either in the top ``count`` or at most ``count`` ranks below a purchased
    product. For a customer with n purchased products, only the top n + ``count`` ranks matter.
    """
    purchase_counts = purchases.groupBy("customer_id").agg(F.count("*").alias("size"))
    ranked = join_parent(
        purchases, product_ranks, "product_id", spread_by="customer_id"
    )
    ranked = join_parent(
        ranked, purchase_counts, "customer_id", spread_by="product_id", hot=purchases
    )
    excluded = ranked.where(col("place") < col("size") + count).select(
        "customer_id", "place"
    )
    candidates = (
        excluded.unionByName(purchase_counts.selectExpr("customer_id", "-1L AS place"))
        .selectExpr(
            "customer_id",
            f"posexplode(sequence(place, place + {count})) AS (step, place)",
        )
        .groupBy("customer_id", "place")
        .agg(F.min("step").alias("step"))
        .where("step > 0")
    )
    top_ranks = reusable(
        top_per_key(candidates, ["customer_id"], [asc("place")], count)
    )
    recommendations = join_parent(
        top_ranks, product_ranks, "place", "inner", spread_by="customer_id"
    )
    return recommendations.select(*_PURCHASE_KEYS, "popularity")


def recommend(purchases: DataFrame, product_ranks: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` highest-scoring products that each customer has not purchased."""
    # ALS requires 32-bit ids, so index customers sequentially and products by popularity rank.
    customer_ids = reusable(purchases.select("customer_id").distinct())
    users = materialize(
        OrderedGroups.of(customer_ids, [], ["customer_id"])
        .scan(user=count_before())
        .rows
    )
    ranked = join_parent(
        purchases, product_ranks, "product_id", spread_by="customer_id"
    )
    indexed = join_parent(
        ranked, users, "customer_id", spread_by="product_id", hot=purchases
    )
    ratings = indexed.selectExpr("user", "place", "1F AS rating")
    user_factors, item_factors = _fit_als_factors(
        materialize(ratings.sortWithinPartitions("user", "place"))
    )

    def append_bias(bias_sql: str) -> Column:
        return expr(
            f"array_append(CAST(features AS array<double>), {bias_sql}) AS vector"
        )

    customers = users.join(user_factors, users["user"] == user_factors["id"])
    products = product_ranks.join(
        item_factors, product_ranks["place"] == item_factors["id"]
    )
    return top_products(
        customers.select("customer_id", append_bias("1D")),
        products.select("product_id", append_bias("popularity")),
        purchases,
        count,
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: str = "2024-09-01",
    count: int = 10,
) -> DataFrame:
    """Recommend ten new products per customer and evaluate hits on purchases after the cutoff."""
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "ml/recommendations")
    lines = materialize(
        get_purchase_lines(dataset.silver(ORDER_ITEMS), dataset.silver(ORDERS))
    )
    is_training = col("order_date") < epoch_micros(cut)

    purchases = materialize(lines.where(is_training).select(*_PURCHASE_KEYS).distinct())
    product_ranks = materialize(rank_by_popularity(purchases))
    published = publish(
        recommend(purchases, product_ranks, count), folder, "recommendations"
    )

    with_baseline = published.unionByName(
        recommend_popular(purchases, product_ranks, count), allowMissingColumns=True
    )
    hits = with_baseline.join(
        lines.where(~is_training).select(*_PURCHASE_KEYS).distinct(), _PURCHASE_KEYS
    )
    metrics = hits.selectExpr(
        "count(score) AS hits", "count(popularity) AS baseline_hits"
    )
    publish_evaluation(metrics, folder)
    return published


def _fit_als_factors(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user and item factors, each with ``id`` and ``features`` columns."""
    purchase_count = ratings.count()
    if not purchase_count:
        empty_factors = ratings.selectExpr("user AS id", "array() AS features")
        return empty_factors, empty_factors
    als = ALS(itemCol="place", implicitPrefs=True, **_ALS_PARAMS)
    model = als.setNumBlocks(1 + purchase_count // _PURCHASES_PER_BLOCK).fit(ratings)
    return model.userFactors, model.itemFactors
