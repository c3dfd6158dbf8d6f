"""Adjusted cosine similarity between items and the top-M neighbour model.

With x(u,i) = rating(u,i) - mean(u):

    norm(i)  = sqrt(sum over all raters u of i of x(u,i)^2)
    sim(i,j) = sum over common raters of x(u,i) x(u,j) / (norm(i) norm(j))

Items whose norm is below ``NORM_FLOOR`` take no part: their centred
ratings are rounding residue, not signal.

The expensive step is adding up co-rated pairs, a user with d ratings having
d(d-1)/2 of them; ``item_pairs`` does it without a row per pair and user.
Carts, which are small, are joined with themselves by ``co_rating_rows``. It
splits every cart into blocks of at most ``block_rows`` items and joins block
cells (user, lo, hi) with lo <= hi, so no join key carries more than
``block_rows``^2 pairs however large the cart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemrec.functions import round9
from itemrec.operators.item_pairs import TILE_ITEMS, nearest_in_tiles, pair_totals
from itemrec.schemas import MODEL_SIZE
from itemrec.session import stage as store

NORM_FLOOR = 1e-12

# Materialises a DataFrame under a name and returns a reader of it.
Stage = Callable[[DataFrame, str], DataFrame]

# Largest number of one user's items that share a join key when pairs are
# formed; heavier users are split into several blocks.
DEFAULT_BLOCK_ROWS = 256


def user_means(ratings: DataFrame) -> DataFrame:
    """Per user: the mean of all their ratings and how many there are."""
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def centered_with_counts(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, centered, n_ratings): each rating minus the user's
    mean, with the user's number of ratings for blocking.

    The means are joined back rather than computed in a window, so no task
    sorts a user's ratings. A user's rows are at most as many as the items.
    """
    means = user_means(ratings)
    return ratings.join(means, "user_id").select(
        "user_id",
        "item_id",
        (F.col("rating") - F.col("mean_rating")).alias("centered"),
        "n_ratings",
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, centered)."""
    return centered_with_counts(ratings).drop("n_ratings")


def item_norms(centered: DataFrame) -> DataFrame:
    """Per item: the length of its centred ratings over all raters."""
    return centered.groupBy("item_id").agg(
        F.sqrt(F.sum(F.col("centered") * F.col("centered"))).alias("norm"),
        F.count(F.lit(1)).alias("n_raters"),
    )


def co_rating_rows(
    rows: DataFrame, payload: list[str], block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Every pair of items rated by the same user, once per user.

    ``rows`` has ``user_id``, ``item_id``, ``n_ratings`` and the ``payload``
    columns. The result has ``user_id``, ``item_a < item_b`` and each payload
    column twice, suffixed ``_a`` and ``_b`` to follow the items.

    A user with n ratings gets ``nb = ceil(n / block_rows)`` blocks; an item's
    block is a hash of its id. Cell (lo, hi) with lo <= hi pairs block lo with
    block hi, so the left copy of a row in block b goes to cells (b, b..nb-1)
    and the right copy to cells (0..b, b). Light users have one block and no
    copies.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_ratings") / F.lit(block_rows)))
    keyed = rows.select(
        "user_id",
        "item_id",
        *payload,
        blocks.cast("int").alias("_nb"),
    ).withColumn("_blk", F.pmod(F.xxhash64("item_id"), F.col("_nb")).cast("int"))

    left = keyed.select(
        "user_id",
        F.col("item_id").alias("_item_l"),
        *[F.col(p).alias(f"{p}_l") for p in payload],
        F.col("_blk").alias("_lo"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_hi"),
    )
    right = keyed.select(
        "user_id",
        F.col("item_id").alias("_item_r"),
        *[F.col(p).alias(f"{p}_r") for p in payload],
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"),
        F.col("_blk").alias("_hi"),
    )
    # A shuffle join keyed by block cell: the pair fan-out is spread over all
    # tasks by cell, whereas a broadcast would leave it to however few splits
    # the probe side happens to have.
    joined = left.join(right.hint("merge"), ["user_id", "_lo", "_hi"]).where(
        (F.col("_lo") < F.col("_hi")) | (F.col("_item_l") < F.col("_item_r"))
    )
    l_first = F.col("_item_l") < F.col("_item_r")
    cols: list[Column] = [
        F.col("user_id"),
        F.least("_item_l", "_item_r").alias("item_a"),
        F.greatest("_item_l", "_item_r").alias("item_b"),
    ]
    for p in payload:
        cols.append(F.when(l_first, F.col(f"{p}_l")).otherwise(F.col(f"{p}_r")).alias(f"{p}_a"))
        cols.append(F.when(l_first, F.col(f"{p}_r")).otherwise(F.col(f"{p}_l")).alias(f"{p}_b"))
    return joined.select(*cols)


def _stage_for(ratings: DataFrame, stage: Stage | None) -> Stage:
    return stage or (lambda df, name: store(ratings.sparkSession, df, name))


def co_rated_pairs(ratings: DataFrame, tile_items: int = TILE_ITEMS, stage: Stage | None = None) -> DataFrame:
    """(item_a, item_b, dot, n_common) for every pair item_a < item_b with a
    common rater: the dot product of their centred ratings over common
    raters and the number of those raters."""
    stage = _stage_for(ratings, stage)
    rows = stage(centered_with_counts(stage(ratings, "ratings")).withColumn("norm", F.lit(1.0)), "centered")
    return pair_totals(rows, stage, tile_items).withColumnRenamed("total", "dot")


def similarity_inputs(ratings: DataFrame, stage: Stage | None = None) -> DataFrame:
    """(user_id, item_id, centered, n_ratings, norm) for items whose norm
    reaches ``NORM_FLOOR``: everything the pair join needs per rating.

    Spark splits the raters of a popular item over tasks only if neither side
    of the join is an aggregate, so ``stage`` stores both sides first."""
    stage = stage or (lambda df, name: df)
    centered = stage(centered_with_counts(ratings), "centered")
    norms = item_norms(centered).where(F.col("norm") >= F.lit(NORM_FLOOR)).select("item_id", "norm")
    return centered.join(stage(norms, "norms"), "item_id")


def _mark_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` of the users who rated one of the ``items``, with ``wanted``
    telling whether the row's own item is one."""
    marked = rows.join(items.select("item_id", F.lit(True).alias("_in")), "item_id", "left")
    marked = marked.withColumn("wanted", F.coalesce("_in", F.lit(False))).drop("_in")
    return marked.join(marked.where("wanted").select("user_id").distinct(), "user_id", "left_semi")


def _pair_inputs(ratings: DataFrame, stage: Stage, items: DataFrame | None) -> DataFrame:
    """The stored rows that pairs are formed from. The ratings feed the user
    means, the centring and the norms: staged once, they are resolved once."""
    rows = similarity_inputs(stage(ratings, "ratings"), stage)
    return stage(rows if items is None else _mark_items(rows, items), "similarity-inputs")


def half_similarities(
    ratings: DataFrame,
    tile_items: int = TILE_ITEMS,
    stage: Stage | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """(item_a, item_b, similarity) with item_a < item_b, rounded to nine
    decimals, over items whose norm reaches ``NORM_FLOOR``.

    ``stage`` stores the tables that are read more than once; by default they
    go to the scratch folder. With ``items`` (distinct item_id) only pairs
    that hold one of them are returned.
    """
    stage = _stage_for(ratings, stage)
    pairs = pair_totals(_pair_inputs(ratings, stage, items), stage, tile_items)
    if items is not None:
        for side in ("item_a", "item_b"):
            pairs = pairs.join(items.select(F.col("item_id").alias(side), F.lit(True).alias(f"{side}_in")), side, "left")
        pairs = pairs.where("item_a_in or item_b_in")
    return pairs.select("item_a", "item_b", round9("total").alias("similarity"))


def mirror_pairs(half: DataFrame) -> DataFrame:
    """Both directions of each (item_a, item_b, similarity) pair as
    (item_id, neighbor_id, similarity), without re-running the sub-plan."""
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "similarity"),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbor_id"), "similarity"),
    )
    return half.select(F.inline(both))


def adjusted_cosine(
    ratings: DataFrame, tile_items: int = TILE_ITEMS, stage: Stage | None = None
) -> DataFrame:
    """(item_id, neighbor_id, similarity) for every ordered co-rated pair,
    negatives included, no self pairs."""
    return mirror_pairs(half_similarities(ratings, tile_items, stage))


def positive_similarities(neighbors: DataFrame) -> DataFrame:
    """Pairs whose (rounded) similarity is strictly above zero."""
    sim = F.col("similarity")
    return neighbors.where((sim > 0) & ~F.isnan(sim))


def top_m_neighbors(neighbors: DataFrame, model_size: int = MODEL_SIZE) -> DataFrame:
    """The ``model_size`` most similar neighbours of each item with their
    rank; ties go to the larger neighbour id.

    ``row_number() <= m`` lets Spark insert a group limit before the shuffle,
    so each task sends at most m rows per item.
    """
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("neighbor_id"))
    return (
        neighbors.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= model_size)
        .select("item_id", "neighbor_id", "similarity", F.col("rank").cast("int"))
    )


def pack_model(neighbors: DataFrame) -> DataFrame:
    """One row per item: ``top_items`` sorted by similarity, then neighbour id,
    both descending."""
    entries = F.sort_array(F.collect_list(F.struct("similarity", "neighbor_id")), asc=False)
    return neighbors.groupBy("item_id").agg(
        F.transform(
            entries,
            lambda e: F.struct(e["neighbor_id"].alias("item_id"), e["similarity"].alias("similarity")),
        ).alias("top_items")
    )


def cart_similarities(carts: DataFrame, stage: Stage, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(item_id, neighbor_id, similarity) for every two items that share a cart,
    in both directions: the carts with both over the geometric mean of the
    carts with each. ``carts`` has distinct (cart_id, item_id) rows; large
    carts are split into blocks like heavy users."""
    carts = stage(carts.select(F.col("cart_id").alias("user_id"), "item_id"), "carts")
    sizes = stage(carts.groupBy("user_id").agg(F.count("*").alias("n_ratings")), "cart-sizes")
    uses = stage(carts.groupBy("item_id").agg(F.count("*").alias("uses")), "cart-uses")
    rows = stage(carts.join(sizes, "user_id").join(uses, "item_id"), "cart-inputs")
    pairs = co_rating_rows(rows, ["uses"], block_rows).groupBy("item_a", "item_b").agg(
        F.count("*").alias("both"), F.max("uses_a").alias("uses_a"), F.max("uses_b").alias("uses_b")
    )
    similarity = round9(F.col("both") / F.sqrt(F.col("uses_a") * F.col("uses_b")))
    return positive_similarities(mirror_pairs(pairs.select("item_a", "item_b", similarity.alias("similarity"))))


def positive_half(ratings: DataFrame, tile_items: int = TILE_ITEMS, stage: Stage | None = None) -> DataFrame:
    """Positive similarities in both directions, filtered before mirroring."""
    return mirror_pairs(positive_similarities(half_similarities(ratings, tile_items, stage)))


def nearest_neighbors(
    ratings: DataFrame,
    model_size: int = MODEL_SIZE,
    tile_items: int = TILE_ITEMS,
    stage: Stage | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """The ``model_size`` most similar positive neighbours of each item with
    their rank, as ``top_m_neighbors`` picks them from all pairs; only the
    best of each tile leave the task that adds them up. With ``items``
    (distinct item_id) only theirs are returned."""
    stage = _stage_for(ratings, stage)
    neighbors = nearest_in_tiles(_pair_inputs(ratings, stage, items), stage, model_size, tile_items)
    if items is not None:
        neighbors = neighbors.join(items, "item_id", "left_semi")
    return top_m_neighbors(neighbors, model_size)


def train_neighbor_lists(
    ratings: DataFrame,
    model_size: int = MODEL_SIZE,
    tile_items: int = TILE_ITEMS,
    stage: Stage | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """The model: per item with a positive neighbour, its top ``model_size``
    list. ``ratings`` are current (user_id, item_id, rating) cells. With
    ``items`` (distinct item_id) only their lists are built."""
    return pack_model(nearest_neighbors(ratings, model_size, tile_items, stage, items))
