"""Validation of incoming feed rows against the shop schema constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from opsframe.jobs import job
from opsframe.operators.constraints import (
    Constraint,
    broken,
    count_violations,
    max_length,
    not_null,
)
from opsframe.operators.joins import lookup_join
from opsframe.sources.tables import read_table

CUSTOMER_CONSTRAINTS = (
    not_null("email_not_null", "email"),
    not_null("name_not_null", "customer_name"),
    max_length("email_length", "email", 255),
    max_length("name_length", "customer_name", 255),
)
ORDER_CONSTRAINTS = (
    not_null("sku_not_null", "product_sku"),
    not_null("quantity_not_null", "quantity"),
    not_null("total_not_null", "total_cents"),
    max_length("sku_length", "product_sku", 64),
    Constraint("quantity_positive", "quantity > 0"),
    Constraint("total_not_negative", "total_cents >= 0"),
    not_null("customer_exists", "customer_id"),
)
# Seeding silently skips duplicate emails, so this constraint is only used for reporting.
_EMAIL_UNIQUE = Constraint("email_unique", "seq = first_seq")


def validate_customers(feed_df: DataFrame) -> DataFrame:
    """Return the feed's customer rows, including duplicates, with a `reason` set on invalid rows."""
    return feed_df.filter(col("kind") == "customer").select(
        "seq",
        "email",
        "customer_name",
        coalesce("stated_at", "submitted_at").alias("created_at"),
        broken(CUSTOMER_CONSTRAINTS).alias("reason"),
    )


def validate_orders(feed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the feed's order rows, including duplicates, with `customer_id` and a `reason` set on invalid rows."""
    orders_df = feed_df.filter(col("kind") == "order").select(
        "seq",
        "email",
        "product_sku",
        "quantity",
        col("total_cents").cast("long"),
        coalesce("stated_at", "submitted_at").alias("ordered_at"),
    )
    joined_df = lookup_join(
        orders_df, customers_df.select("email", "customer_id"), ["email"], "left"
    )
    return joined_df.withColumn("reason", broken(ORDER_CONSTRAINTS))


def constraint_report(feed_df: DataFrame) -> DataFrame:
    """Return the number of rows checked, the violation count and the first violating `seq` for each constraint."""
    customers_df = validate_customers(feed_df)
    emails_df = (
        customers_df.filter(isnotnull("email"))
        .groupBy("email")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(when(isnull("reason"), col("seq"))).alias("customer_id"),
        )
    )
    checked_customers_df = lookup_join(
        customers_df.distinct(), emails_df, ["email"], "left"
    )
    checked_orders_df = validate_orders(feed_df, emails_df).distinct()
    return count_violations(
        checked_customers_df, (*CUSTOMER_CONSTRAINTS, _EMAIL_UNIQUE), "seq"
    ).unionByName(count_violations(checked_orders_df, ORDER_CONSTRAINTS, "seq"))


@job
def shop_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each schema constraint would reject, without loading any data."""
    return constraint_report(read_table(spark, data_dir, "shop_feed"))
