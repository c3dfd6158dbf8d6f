from pyspark.sql import DataFrame

RATING_COLS = "user_id long, item_id long, rating double"


def ratings_df(spark, rows) -> DataFrame:
    """(user, item, rating) triples as a current-ratings DataFrame."""
    return spark.createDataFrame([(int(u), int(i), float(r)) for u, i, r in rows], RATING_COLS)


def model_df(spark, lists: dict) -> DataFrame:
    rows = [(int(i), [(int(j), float(s)) for j, s in entries], 1) for i, entries in lists.items()]
    return spark.createDataFrame(
        rows, "item_id long, top_items array<struct<item_id:long,similarity:double>>, version long"
    )


def titles_df(spark, titles: dict) -> DataFrame:
    return spark.createDataFrame([(int(i), t) for i, t in titles.items()], "item_id long, title string")


def as_lists(model: DataFrame) -> dict:
    return {r["item_id"]: [(e["item_id"], e["similarity"]) for e in r["top_items"]] for r in model.collect()}
