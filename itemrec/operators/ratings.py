"""Per-user rating shapes and user filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ratings_for_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings of the users in ``users.user_id`` (a semi-join, so a user asked
    for many times still yields each rating once)."""
    return ratings.join(users.select("user_id"), "user_id", "left_semi")


def user_profiles(ratings: DataFrame) -> DataFrame:
    """One map per user from item_id to rating; ``ratings`` must already hold
    one row per (user_id, item_id), so no key repeats."""
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    return ratings.groupBy("user_id").agg(F.map_from_entries(entries).alias("ratings"))


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Per-user maps back to (user_id, item_id, rating) rows."""
    return profiles.select("user_id", F.explode("ratings").alias("item_id", "rating")).select(
        "user_id", F.col("item_id").cast("long").alias("item_id"), "rating"
    )
