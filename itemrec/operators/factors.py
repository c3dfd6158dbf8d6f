"""Hidden factors of users and movies by alternating least squares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK, ITERATIONS, PENALTY = 8, 10, 0.3
#: Ratings at the overall mean that each user's and movie's own mean is mixed with.
PRIOR_RATINGS = 5

Stage = Callable[[DataFrame, str], DataFrame]


def number_ids(rows: DataFrame, column: str, stage: Stage) -> DataFrame:
    """(column, number) for each distinct value, numbered from 0 without gaps:
    the factor model takes 32-bit numbers, ids have 64 bits. Values are
    counted by task, so none sees them all."""
    numbered = stage(rows.select(column).distinct().withColumn("_row", F.monotonically_increasing_id()), "ids")
    task = F.shiftright("_row", 33).alias("_task")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = numbered.groupBy(task).agg(F.count("*").alias("n"), F.min("_row").alias("first"))
    tasks = tasks.select("_task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return numbered.withColumn("_task", task).join(tasks, "_task").select(
        column, (F.col("_row") - F.col("first") + F.col("before")).cast("int").alias("number")
    )


def _leaning(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, leaning): how far the values of each key lie from 0 on average,
    drawn to 0 where there are few."""
    return rows.groupBy(key).agg((F.sum(value) / (F.count("*") + PRIOR_RATINGS)).alias(f"{key}_leaning"))


def learn_factors(ratings: DataFrame, stage: Stage, rank: int = RANK, penalty: float = PENALTY, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(user_id, leaning, factors) and (item_id, leaning, factors) learned from
    current (user_id, item_id, rating) cells.

    A rating is the user's leaning plus the movie's, which holds the overall
    mean, plus the product of their factors."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rest = ratings.withColumn("rest", F.col("rating") - mean)
    items = stage(_leaning(rest, "item_id", "rest"), "item-leanings")
    rest = stage(rest.join(items, "item_id").withColumn("rest", F.col("rest") - F.col("item_id_leaning")), "rest")
    users = stage(_leaning(rest, "user_id", "rest"), "user-leanings")
    numbers = {key: stage(number_ids(rest, key, stage), f"{key}-numbers") for key in ("user_id", "item_id")}
    rest = rest.join(users, "user_id").select("user_id", "item_id", (F.col("rest") - F.col("user_id_leaning")).cast("float").alias("rest"))
    for key, known in numbers.items():
        rest = rest.join(known.withColumnRenamed("number", f"{key}_number"), key)
    als = ALS(rank=rank, maxIter=ITERATIONS, regParam=penalty, seed=seed, userCol="user_id_number", itemCol="item_id_number", ratingCol="rest")
    model = als.fit(stage(rest, "factor-inputs"))

    def named(key: str, leanings: DataFrame, factors: DataFrame, add: float) -> DataFrame:
        found = leanings.join(numbers[key], key).join(factors.withColumnRenamed("id", "number"), "number")
        return stage(found.select(key, (F.col(f"{key}_leaning") + add).alias("leaning"), "features"), f"{key}-factors")

    return named("user_id", users, model.userFactors, 0.0), named("item_id", items, model.itemFactors, mean)


def predict_by_factors(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs`` (user_id, item_id, ...) with ``prediction``, for those whose
    user and movie both have factors."""
    products = F.zip_with("features", "item_features", lambda a, b: a.cast("double") * b)
    found = pairs.join(users, "user_id").join(items.toDF("item_id", "item_leaning", "item_features"), "item_id")
    prediction = F.col("leaning") + F.col("item_leaning") + F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return found.select(*pairs.columns, prediction.alias("prediction"))
