"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from weirlake.gold.customers import rfm_metrics
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import materialize
from weirlake.storage.versioned import publish
from weirlake.tables import ORDERS

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_buyers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's RFM metrics, standardised log features (``point``) and ``segment``."""
    rfm = rfm_metrics(orders).withColumn("monetary", greatest("monetary", lit(0)))
    rfm = materialize(rfm)
    log_features = [log1p(name) for name in RFM_COLUMNS]
    buyer_count, means, stddevs = rfm.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = rfm.withColumn("point", array(*scaled_features))
    if buyer_count == 0:
        return points.withColumn("segment", lit(0))

    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_segments, seed=1).fit(vectors)
    return _fill_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, centroid and mean RFM metrics in their original units."""
    centroid = array(*[avg(col("point")[dim]) for dim in range(len(RFM_COLUMNS))])
    return segmented.groupBy("segment").agg(
        count("*").alias("size"),
        centroid.alias("centre"),
        *[avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS],
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    segmented = segment_buyers(open_dataset(spark, data_dir).silver(ORDERS))
    publish(summarise_segments(segmented), output_dir, "ml/segment_profiles")
    return segmented.select("customer_id", *RFM_COLUMNS, "segment")


def _fill_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> DataFrame:
    """Assign points to clusters, reseeding any that k-means left empty with the farthest point."""
    while True:
        assigned = _assign_nearest_centroid(points, centroids)
        nonempty_segments, farthest = assigned.agg(
            collect_set("segment"), F.max(struct("distance", "point"))
        ).first()
        if len(nonempty_segments) == num_segments or farthest.distance == 0:
            return assigned.drop("distance")
        centroids = [
            *(centroids[index] for index in sorted(nonempty_segments)),
            farthest.point,
        ]


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    candidates = []
    for index, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow(point[{dim}] - {coord!r}D, 2)" for dim, coord in enumerate(centroid)
        )
        candidates.append(expr(f"({distance_sql} AS distance, {index} AS segment)"))
    nearest = points.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*points.columns, "nearest.*")
