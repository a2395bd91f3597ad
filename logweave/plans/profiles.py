"""User profiles over time: every version with the span in which it held, and sales by where users lived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import asof_join
from logweave.operators.tables import latest_by_key
from logweave.plans.logs import orders_without_retries
from logweave.plans.users import V1_FIELDS, V2_FIELDS, decoded_changes, profile_rows
from logweave.session import fresh_path
from logweave.sources.storage import write_and_read

#: what the user schema says where no country is set
NO_COUNTRY = "undefined"


def profile_versions(changes: DataFrame) -> DataFrame:
    """Each profile with ``valid_from`` and ``valid_to``, the time of the user's next change or null.

    ``changes`` are rows of :func:`~logweave.plans.users.profile_rows`; it is read
    twice.  The last of several changes at one time counts.  A deletion ends a
    version and starts none.  The next change is found by an as-of join in reversed
    time, so a user with very many changes is spread over tasks like any others.
    """
    counting = latest_by_key(changes, ["key", "ts"], ["offset", "partition"])
    reversed_time = -F.unix_micros("ts")
    profiles = counting.where(~F.col("deleted")).withColumn("_t", reversed_time)
    # a microsecond later in reversed time, so that no change is its own next one
    following = counting.select("key", (reversed_time + 1).alias("_t"), "partition", "offset", "ts")
    ended = asof_join(profiles, following, "key", "_t", ["partition", "offset"], ["partition", "offset"], ["ts"],
                      prefix="next_")
    return ended.withColumnsRenamed({"ts": "valid_from", "next_ts": "valid_to"}).drop("_t", "next_found", "deleted")


def user_profile_versions(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """All versions of all profiles, written as a table sorted by user, so that readers of one user open little of it."""
    changes = write_and_read(profile_rows(decoded_changes(spark, base), V2_FIELDS), fresh_path(spark, "profile-changes"))
    versions = profile_versions(changes).select(
        "key", "valid_from", "valid_to", "partition", "offset", F.coalesce("email", F.lit("")).alias("email"), *V1_FIELDS)
    by_user = versions.repartitionByRange("key", "valid_from").sortWithinPartitions("key", "valid_from")
    return write_and_read(by_user, table or fresh_path(spark, "user-profile-versions"))


def country_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue by day and country, each order once, in the country where its user lived at the time.

    Users without a profile at that time count as the schema's default country.
    """
    orders = orders_without_retries(spark, base).select(F.col("user_id").alias("key"), "ts", "partition", "offset", "price")
    homes = profile_rows(decoded_changes(spark, base), ["country"])
    placed = asof_join(orders, homes, "key", "ts", ["partition", "offset"], ["offset", "partition"],
                       ["deleted", "country"], prefix="home_")
    country = F.when(F.col("home_found") & ~F.col("home_deleted"), F.col("home_country")).otherwise(NO_COUNTRY)
    return placed.groupBy(F.to_date("ts").alias("day"), country.alias("country")).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"))
