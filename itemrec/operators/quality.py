"""Data-quality reports over the versioned tables and the model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemrec.functions import is_finite, utc_day
from itemrec.operators.versions import dealt_by
from itemrec.schemas import MODEL_SIZE


def title_conflicts(title_cells: DataFrame) -> DataFrame:
    """Items whose newest title version holds two or more distinct titles."""
    per_version = title_cells.groupBy("item_id", "version").agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )
    newest = per_version.groupBy("item_id").agg(F.max_by("titles", "version").alias("titles"))
    return newest.where(F.size("titles") >= 2).select(
        "item_id", F.size("titles").cast("long").alias("n_titles"), "titles"
    )


def symmetry_gaps(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Links i -> j (i != j) of current lists where j's current list does not
    name i; ``back_list`` tells whether j has a current list at all."""
    links = (
        entries.where(F.col("neighbor_id") != F.col("item_id"))
        .groupBy("item_id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    back = entries.select(F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id"))
    gaps = links.join(back, ["item_id", "neighbor_id"], "left_anti")
    listed = model.select(F.col("item_id").alias("neighbor_id"), F.lit(True).alias("back_list"))
    return gaps.join(listed, "neighbor_id", "left").select(
        "item_id", "neighbor_id", "similarity", F.coalesce("back_list", F.lit(False)).alias("back_list")
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def daily_activity(cells: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items per UTC day of the version,
    leaving out version 0 (an old bulk load with no real time)."""
    return (
        cells.where(F.col("version") != 0)
        .groupBy(utc_day("version").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("item_id").alias("n_items"),
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Cells per rating value; 0.0 and -0.0 group together."""
    return ratings.groupBy((F.col("rating") + F.lit(0.0)).alias("rating")).agg(F.count(F.lit(1)).alias("n"))


def rating_revisions(cells: DataFrame) -> DataFrame:
    """Cells with at least two distinct versions: how many, the first and the
    current rating (the greater rating on a version tie)."""
    usable = cells.where(is_finite("rating"))
    per_version = dealt_by(usable, ["user_id", "item_id"]).groupBy(
        "user_id", "item_id", "version"
    ).agg(F.max("rating").alias("rating"))
    return (
        per_version.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by("rating", "version").alias("first_rating"),
            F.max_by("rating", "version").alias("current_rating"),
        )
        .where(F.col("n_versions") >= 2)
    )


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Rows written more than once with all columns equal (NaN equals NaN in
    grouping)."""
    cols = ["user_id", "item_id", "rating", "version", "ingested_at"]
    return cells.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_cells(cells: DataFrame) -> DataFrame:
    """Rows that landed after a row of a greater version of the same cell.

    Per cell, rows are ordered by version descending; the earliest arrival
    among strictly greater versions is a running minimum over a range frame
    that ends one version above the row's own.
    """
    cols = ["user_id", "item_id", "rating", "version", "ingested_at"]
    newer = (
        Window.partitionBy("user_id", "item_id")
        .orderBy(F.desc("version"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = cells.select(*cols, F.min("ingested_at").over(newer).alias("_newer_at"))
    return flagged.where(F.col("_newer_at") < F.col("ingested_at")).select(*cols).distinct()


def orphan_ratings(ratings: DataFrame, title_cells: DataFrame) -> DataFrame:
    """Rated items with no row in the titles table."""
    return (
        ratings.join(title_cells.select("item_id"), "item_id", "left_anti")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users"))
    )


def untitled_neighbors(entries: DataFrame, title_cells: DataFrame) -> DataFrame:
    """Neighbour ids of current lists with no title, and how many lists name
    each."""
    return (
        entries.join(title_cells.select(F.col("item_id").alias("neighbor_id")), "neighbor_id", "left_anti")
        .groupBy("neighbor_id")
        .agg(F.countDistinct("item_id").alias("n_lists"))
    )


def flag_model_lists(model_cells: DataFrame, model_size: int = MODEL_SIZE) -> DataFrame:
    """Every stored list with the array ``problems``: empty, too_long,
    null_entry, out_of_range, self, repeated_neighbor, unsorted."""
    items = F.col("top_items")
    sims = F.filter(F.transform(items, lambda e: e["similarity"]), lambda s: s.isNotNull())
    ids = F.filter(F.transform(items, lambda e: e["item_id"]), lambda i: i.isNotNull())
    n = F.size(sims)
    rising = F.exists(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda k: (k <= n) & (F.try_element_at(sims, k) > F.try_element_at(sims, k - 1)),
    )
    checks = [
        ("empty", F.size(items) == 0),
        ("too_long", F.size(items) > model_size),
        ("null_entry", F.exists(items, lambda e: e.isNull() | e["item_id"].isNull() | e["similarity"].isNull())),
        ("out_of_range", F.exists(sims, lambda s: F.isnan(s) | (s <= 0) | (s > 1))),
        ("self", F.exists(ids, lambda i: i == F.col("item_id"))),
        ("repeated_neighbor", F.size(F.array_distinct(ids)) < F.size(ids)),
        ("unsorted", rising),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return model_cells.withColumn("problems", found)


def model_list_problems(flagged: DataFrame) -> DataFrame:
    """One row per (item_id, version, problem) of the flagged lists."""
    return flagged.select("item_id", "version", F.explode("problems").alias("problem")).distinct()


def items_without_lists(titles: DataFrame, model_cells: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titled items with no row in the model table, with their rating count."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (
        titles.join(model_cells.select("item_id"), "item_id", "left_anti")
        .join(counts, "item_id", "left")
        .select("item_id", "title", F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"))
    )


def link_support(
    entries: DataFrame, ratings: DataFrame, stage: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """For every distinct link (i, j) of the current lists: how many users rate
    both, and the largest stored similarity.

    Driven by the links: each rating of i meets the (at most list-size)
    links of i, then a semi-join keeps the users who also rated j. The work
    is bounded by list size times ratings, whatever the skew of users.
    ``stage`` stores links and raters first, so that the raters of a popular
    item can be split over tasks.
    """
    stage = stage or (lambda df, name: df)
    links = stage(entries.groupBy("item_id", "neighbor_id").agg(F.max("similarity").alias("similarity")), "links")
    raters = stage(ratings.select("user_id", "item_id"), "raters")
    both = (
        links.select("item_id", "neighbor_id")
        .join(raters, "item_id")
        .join(
            raters.select("user_id", F.col("item_id").alias("neighbor_id")),
            ["user_id", "neighbor_id"],
            "left_semi",
        )
        .groupBy("item_id", "neighbor_id")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    return links.join(both, ["item_id", "neighbor_id"], "left").select(
        "item_id", "neighbor_id", F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common"), "similarity"
    )


def list_changes(model_cells: DataFrame) -> DataFrame:
    """Per item with two or more distinct versions: neighbour ids added in the
    current list against the previous one, and removed."""
    per_version = model_cells.groupBy("item_id", "version").agg(F.max("top_items").alias("top_items"))
    order = Window.partitionBy("item_id").orderBy(F.desc("version"))
    newest_two = per_version.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= 2)
    def ids(c):
        return F.filter(F.transform(c, lambda e: e["item_id"]), lambda i: i.isNotNull())

    pivot = newest_two.groupBy("item_id").agg(
        F.max(F.when(F.col("_n") == 1, F.col("top_items"))).alias("cur"),
        F.max(F.when(F.col("_n") == 2, F.col("top_items"))).alias("prev"),
        F.count(F.lit(1)).alias("_versions"),
    )
    return pivot.where(F.col("_versions") == 2).select(
        "item_id",
        F.sort_array(F.array_distinct(F.array_except(ids(F.col("cur")), ids(F.col("prev"))))).alias("added"),
        F.sort_array(F.array_distinct(F.array_except(ids(F.col("prev")), ids(F.col("cur"))))).alias("removed"),
    )


def pair_fanout(ratings: DataFrame) -> DataFrame:
    """How many co-rated pair rows training forms, and the heaviest user."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    pairs = (F.col("d") * (F.col("d") - 1) / 2).cast("long")
    return per_user.select("user_id", "d", pairs.alias("p")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("d").alias("n_ratings"),
        F.sum("p").alias("n_pair_rows"),
        F.max("p").alias("max_user_pairs"),
        F.min_by("user_id", F.struct(-F.col("p"), F.col("user_id"))).alias("heaviest_user_id"),
    )


def list_drift(stored_entries: DataFrame, fresh_entries: DataFrame) -> DataFrame:
    """Per item with a stored or a fresh list: sizes of both neighbour sets,
    how many neighbours they share, and their Jaccard overlap (1.0 when both
    sets are equal, 0.0 when disjoint or one side is missing)."""
    stored = stored_entries.select("item_id", "neighbor_id").distinct().withColumn("_s", F.lit(1))
    fresh = fresh_entries.select("item_id", "neighbor_id").distinct().withColumn("_f", F.lit(1))
    both = stored.join(fresh, ["item_id", "neighbor_id"], "full")
    per_item = both.groupBy("item_id").agg(
        F.count("_s").alias("n_stored"),
        F.count("_f").alias("n_fresh"),
        F.count(F.when(F.col("_s").isNotNull() & F.col("_f").isNotNull(), 1)).alias("n_common"),
    )
    union = F.col("n_stored") + F.col("n_fresh") - F.col("n_common")
    return per_item.select(
        "item_id", "n_stored", "n_fresh", "n_common", F.round(F.col("n_common") / union, 9).alias("jaccard")
    )


def in_degree(entries: DataFrame) -> DataFrame:
    """Per neighbour id named by a current list: how many lists name it, and
    the mean and largest similarity they give it (hubs of the model)."""
    links = entries.groupBy("item_id", "neighbor_id").agg(F.max("similarity").alias("similarity"))
    return links.groupBy("neighbor_id").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.round(F.avg("similarity"), 9).alias("mean_similarity"),
        F.max("similarity").alias("max_similarity"),
    )
