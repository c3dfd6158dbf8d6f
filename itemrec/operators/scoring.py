"""Predicting ratings from the neighbour model.

score(u, i) = sum(sim(i, j) * rating(u, j)) / sum(sim(i, j)) over the K
most similar entries j of i's list that u rated (ties to the larger j).
Scores use raw ratings; an item u rated is still scored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemrec.functions import round9, score_text
from itemrec.operators.all_scores import all_scores
from itemrec.schemas import PREDICTION_NEIGHBORS


def requested_neighbors(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, item_id, neighbor_id, similarity) for exactly the requested
    pairs; a pair asked for twice is worked once."""
    return pairs.select("user_id", "item_id").distinct().join(
        entries.select("item_id", "neighbor_id", "similarity"), "item_id"
    )


def format_scores(df: DataFrame) -> DataFrame:
    """Adds ``score_str``: the score with four decimals, halves up."""
    return df.withColumn("score_str", score_text("score"))


def rated_neighbors(requests: DataFrame, entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user_id, item_id, neighbor_id, similarity, rating): the entries of each
    requested item's list that the user rated, with that rating.

    The ratings join is keyed by (user, neighbour), so a heavy user is spread
    over its items.
    """
    rated = ratings.select("user_id", F.col("item_id").alias("neighbor_id"), "rating")
    return (
        requested_neighbors(entries, requests)
        .join(rated, ["user_id", "neighbor_id"])
        .select("user_id", "item_id", "neighbor_id", "similarity", "rating")
    )


PAIR = ("user_id", "item_id")


def top_k_rated_neighbors(rated: DataFrame, k: int = PREDICTION_NEIGHBORS, keys: Sequence[str] = PAIR) -> DataFrame:
    """The k most similar rated neighbours per (user, item), or other
    ``keys`` that tell predictions apart, with ``rank``."""
    order = Window.partitionBy(*keys).orderBy(
        F.desc("similarity"), F.desc("neighbor_id")
    )
    return rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def weighted_scores(top: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
    """(user_id, item_id, score), or other ``keys`` with the score, as the similarity-weighted mean rating; no
    row when the similarities sum to zero."""
    agg = top.groupBy(*keys).agg(
        F.sum(F.col("similarity") * F.col("rating")).alias("_num"),
        F.sum("similarity").alias("_den"),
    )
    return agg.where(F.col("_den") != 0).select(
        *keys, round9(F.try_divide("_num", "_den")).alias("score")
    )


def attach_titles(df: DataFrame, titles: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Add ``title``; rows whose id has no title drop out. The titles table
    is catalogue-sized, so adaptive execution broadcasts it when it is small."""
    t = titles.select(F.col("item_id").alias(id_col), "title")
    return df.join(t, id_col)


def predict(
    requests: DataFrame,
    entries: DataFrame,
    ratings: DataFrame,
    titles: DataFrame,
    k: int = PREDICTION_NEIGHBORS,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Scores with title for each distinct requested (user_id, item_id).

    Lists of untitled items are dropped before the fan-out to the neighbours,
    and the title is attached once per scored pair at the end. ``stage``
    stores the lists and titles first: joined to stored tables, the requests
    for a popular item can be split over tasks.
    """
    stage = stage or (lambda df, name: df)
    titles = stage(titles, "titles")
    listed = stage(entries.join(titles.select("item_id"), "item_id", "left_semi"), "titled-lists")
    scores = weighted_scores(top_k_rated_neighbors(rated_neighbors(requests, listed, ratings), k))
    return format_scores(attach_titles(scores, titles)).select("user_id", "item_id", "score", "score_str", "title")


def explain_scores(
    requests: DataFrame,
    entries: DataFrame,
    ratings: DataFrame,
    titles: DataFrame,
    k: int = PREDICTION_NEIGHBORS,
) -> DataFrame:
    """The rated neighbours behind each prediction, ranked: (user_id, item_id,
    rank, neighbor_id, similarity, rating)."""
    wanted = requests.select("user_id", "item_id").distinct()
    wanted = wanted.join(titles.select("item_id"), "item_id", "left_semi")
    top = top_k_rated_neighbors(rated_neighbors(wanted, entries, ratings), k)
    scored = weighted_scores(top).select("user_id", "item_id")
    return top.join(scored, ["user_id", "item_id"], "left_semi").select(
        "user_id", "item_id", "rank", "neighbor_id", "similarity", "rating"
    )


def predict_all(entries: DataFrame, ratings: DataFrame, stage: Callable[[DataFrame, str], DataFrame],
                k: int = PREDICTION_NEIGHBORS, best: int | None = None) -> DataFrame:
    """(user_id, item_id, score) for every user and every listed item such
    that the user rated one of its neighbours.

    With ``best``, items the user rated are left out and ``top_n`` of the
    result, up to that number, is that of all scores; few others are returned.
    """
    return all_scores(stage(entries, "lists"), stage(ratings, "ratings"), k, best)
