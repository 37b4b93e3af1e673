"""Duplicate account detection and customer identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from weirlake.functions.text import label
from weirlake.operators.graph import connected_components
from weirlake.operators.joins import join_parent
from weirlake.operators.sizing import reusable
from weirlake.sources.dataset import open_dataset
from weirlake.tables import CUSTOMERS


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return customers with duplicate emails, ignoring case and surrounding spaces."""
    accounts = customers.withColumn("normal_email", label("email")).where(
        "normal_email <> ''"
    )
    shared_emails = accounts.groupBy("normal_email").count().where("count > 1")
    # Duplicates are rare, so filter to those accounts before the more expensive aggregations.
    duplicates = reusable(
        join_parent(
            accounts, shared_emails, "normal_email", "semi", spread_by="customer_id"
        ).select("customer_id", "normal_email", "email", "updated_at")
    )
    email_stats = duplicates.groupBy("normal_email").agg(
        count("*").alias("accounts"),
        max_by("customer_id", struct("updated_at", "customer_id")).alias(
            "newest_customer_id"
        ),
    )
    exact_match_flags = duplicates.groupBy("email").agg(
        (count("*") > 1).alias("exact_duplicate")
    )
    enriched = join_parent(
        duplicates, email_stats, "normal_email", spread_by="customer_id"
    )
    return join_parent(
        enriched, exact_match_flags, "email", spread_by="customer_id"
    ).select(
        "customer_id",
        "normal_email",
        "accounts",
        "exact_duplicate",
        "newest_customer_id",
    )


def build_identity_clusters(customers: DataFrame, change_log: DataFrame) -> DataFrame:
    """Assign each current or historical account to a cluster of accounts linked by shared emails."""
    email_history = reusable(
        customers.unionByName(change_log.select("after.*"))
        .where("customer_id IS NOT NULL")
        .select("customer_id", label("email").alias("email"))
        .distinct()
    )
    # Link each account to the minimum customer ID for its email to avoid generating all pairs.
    emails = email_history.where("email <> ''")
    shared_emails = (
        emails.groupBy("email")
        .agg(F.min("customer_id").alias("least"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = join_parent(
        emails, shared_emails, "email", "inner", spread_by="customer_id"
    )
    components = connected_components(edges.select("customer_id", "least"))

    members = components.toDF("customer_id", "cluster_id")
    clusters = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    assignments = join_parent(
        members, clusters, "cluster_id", spread_by="customer_id"
    ).unionByName(clusters.withColumn("customer_id", col("cluster_id")))
    accounts = email_history.select("customer_id").distinct()
    return accounts.join(assignments, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def dq_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver customers that violate email uniqueness, ignoring case and surrounding spaces."""
    return find_duplicate_emails(open_dataset(spark, data_dir).silver(CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that ever shared an email, directly or transitively, into one identity."""
    dataset = open_dataset(spark, data_dir)
    return build_identity_clusters(
        dataset.before_log(CUSTOMERS), dataset.bronze(CUSTOMERS)
    )
