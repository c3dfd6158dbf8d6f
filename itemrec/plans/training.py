"""Training jobs: build the neighbour model and store it.

The model is written to a versioned model table; the returned DataFrame
reads the table back, so callers get the committed lists and the training
plan is not run twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemrec import schemas
from itemrec.functions import epoch_millis
from itemrec.operators import similarity as sim
from itemrec.operators.factors import learn_factors, predict_by_factors
from itemrec.operators.model import model_entries
from itemrec.operators.recommend import cart_items, recommend
from itemrec.operators.scoring import predict, rated_neighbors, top_k_rated_neighbors, weighted_scores
from itemrec.operators.versions import compact_ratings, current_model, current_ratings
from itemrec.plans import common
from itemrec.plans.importing import import_rating_lines, import_ratings, import_titles, ratings_import_table
from itemrec.plans.serving import recommend_for_carts
from itemrec.schemas import MODEL_SIZE, PREDICTION_NEIGHBORS
from itemrec.session import new_work_dir
from itemrec.sources.cells import CellTable
from itemrec.sources.tables import read_table

# The version new lists are written at by the upsert and overwrite jobs.
NEW_MODEL_VERSION = 1388448000000


WATERMARK_TAG = "trained-through:"


def arrival(ratings_cells: DataFrame) -> Column:
    """When a cell was written, in ms; cells without that time count from their version."""
    return F.coalesce(epoch_millis(ratings_cells["ingested_at"]), ratings_cells["version"])


def rating_watermark(ratings_cells: DataFrame) -> int:
    """The latest arrival of a cell that a training run sees (a scalar aggregate)."""
    return ratings_cells.agg(F.max(arrival(ratings_cells))).first()[0] or 0


def store_model(spark: SparkSession, lists: DataFrame, version: int, table: CellTable | None = None,
                mode: str = "upsert", trained_through: int | None = None) -> CellTable:
    """Write ``lists`` (item_id, top_items) at ``version``; ``mode`` is
    ``upsert`` (an appended commit: other items keep their lists) or
    ``overwrite`` (an atomic replace of the whole table). ``trained_through``
    records the latest arrival among the ratings they were trained from, so a
    later incremental run knows which cells are new."""
    table = table or CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    rows = lists.select("item_id", "top_items", F.lit(version).cast("long").alias("version"))
    tag = None if trained_through is None else f"{WATERMARK_TAG}{trained_through}"
    if mode == "overwrite":
        table.replace(rows, source=tag)
    elif mode == "upsert":
        table.append(rows, source=tag)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return table


def trained_through(table: CellTable) -> int | None:
    """The rating watermark of the newest training commit, if any."""
    marks = [e["source"] for e in table.log() if (e.get("source") or "").startswith(WATERMARK_TAG)]
    return int(marks[-1][len(WATERMARK_TAG):]) if marks else None


def train_model(spark: SparkSession, tables_dir: str, model_size: int = MODEL_SIZE,
                ratings_table: str | None = None, model_table: str | None = None) -> DataFrame:
    """Train the top-M adjusted cosine model from the current ratings and write
    one list per item to a model table. Ratings are those of the tables folder
    and the model table is a new one, unless the path of a table is given."""
    ratings = common.ratings(spark, tables_dir, ratings_table)
    lists = sim.train_neighbor_lists(ratings, model_size, stage=common.stager(spark))
    table = CellTable(spark, model_table, schemas.MODEL_CELLS) if model_table else None
    table = store_model(spark, lists, common.now_millis(), table)
    return current_model(table.read()).select("item_id", "top_items")


def _seeded_model_table(spark: SparkSession, tables_dir: str) -> CellTable:
    """A model table holding the stored model cells, as the job's target."""
    table = CellTable(spark, new_work_dir(spark, "model"), schemas.MODEL_CELLS)
    table.append(read_table(spark, tables_dir, "model_cells"))
    return table


def upsert_model(spark: SparkSession, tables_dir: str, version: int = NEW_MODEL_VERSION) -> DataFrame:
    """Retrain and merge: retrained items get the new list at ``version``,
    other items keep their stored list. The new lists are appended; the
    stored files are never rewritten."""
    table = _seeded_model_table(spark, tables_dir)
    lists = sim.train_neighbor_lists(common.ratings(spark, tables_dir), stage=common.stager(spark))
    store_model(spark, lists, version, table, "upsert")
    return current_model(table.read())


def overwrite_model(spark: SparkSession, tables_dir: str, version: int = NEW_MODEL_VERSION) -> DataFrame:
    """Retrain and replace the stored model completely, atomically."""
    table = _seeded_model_table(spark, tables_dir)
    lists = sim.train_neighbor_lists(common.ratings(spark, tables_dir), stage=common.stager(spark))
    store_model(spark, lists, version, table, "overwrite")
    return current_model(table.read())


# Each user keeps at most this many of their newest ratings for training.
USER_RATING_CAP = 500


def cap_user_ratings(cells_current: DataFrame, cap: int = USER_RATING_CAP) -> DataFrame:
    """Per user, the ``cap`` ratings with the greatest version, ties to the
    larger item id. The group limit runs before the shuffle, so a user who
    rates everything sends at most ``cap`` rows per task."""
    order = Window.partitionBy("user_id").orderBy(F.desc("version"), F.desc("item_id"))
    return (
        cells_current.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= cap)
        .select("user_id", "item_id", "rating")
    )


def train_model_user_cap(spark: SparkSession, tables_dir: str, cap: int = USER_RATING_CAP) -> DataFrame:
    """Train with each user's ratings capped at their newest ``cap``, to keep
    accounts that rate almost everything from dominating the pairs."""
    current = current_ratings(read_table(spark, tables_dir, "rating_cells"))
    lists = sim.train_neighbor_lists(cap_user_ratings(current, cap), stage=common.stager(spark))
    table = store_model(spark, lists, common.now_millis())
    return current_model(table.read()).select("item_id", "top_items")


# Share of users a quick approximate model is trained on.
SAMPLE_FRACTION = 0.25


def sample_users(ratings: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """All ratings of a pseudo-random share of users. The draw is a hash of
    the user id, so it is the same on every executor and every rerun, and a
    sampled user keeps every rating (their mean stays exact)."""
    draw = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return ratings.where(draw < F.lit(fraction))


def sampled_train_model(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A quick approximate model trained on a sample of users."""
    lists = sim.train_neighbor_lists(
        sample_users(common.ratings(spark, tables_dir), fraction), stage=common.stager(spark)
    )
    table = store_model(spark, lists, common.now_millis())
    return current_model(table.read()).select("item_id", "top_items")


def daily_refresh(spark: SparkSession, tables_dir: str, version: int = NEW_MODEL_VERSION) -> DataFrame:
    """The full import-to-model run: import the new ratings files, retrain
    from all current ratings and upsert the new lists at ``version``."""
    ratings_table = CellTable(spark, new_work_dir(spark, "ratings"), schemas.RATING_CELLS)
    ratings_table.append(read_table(spark, tables_dir, "rating_cells"))
    imported = ratings_import_table(spark)
    import_rating_lines(read_table(spark, tables_dir, "rating_lines"), imported)
    ratings_table.append(
        imported.read().select("user_id", "item_id", "rating", "version", F.lit(None).alias("ingested_at"))
    )
    ratings = current_ratings(ratings_table.read()).select("user_id", "item_id", "rating")
    model_table = _seeded_model_table(spark, tables_dir)
    lists = sim.train_neighbor_lists(ratings, stage=common.stager(spark))
    store_model(spark, lists, version, model_table, "upsert")
    return current_model(model_table.read())


def changed_lists(new_lists: DataFrame, stored: DataFrame, version: int) -> DataFrame:
    """New lists that differ from the stored current list (or have none),
    stamped with ``version``."""
    old = stored.select("item_id", F.col("top_items").alias("_old"))
    return (
        new_lists.join(old, "item_id", "left")
        .where(F.col("_old").isNull() | (F.col("_old") != F.col("top_items")))
        .select("item_id", "top_items", F.lit(version).cast("long").alias("version"))
    )


def touched_items(ratings_cells: DataFrame, ratings: DataFrame, since: int) -> DataFrame:
    """Items whose list can change after cells that arrived at ``since`` or
    later: a new cell moves its user's mean, hence the centred ratings, and so
    the norms of every item that user rates, and every similarity involving
    those items. Returns the items co-rated with such an item."""
    users = ratings_cells.where(arrival(ratings_cells) >= F.lit(since)).select("user_id").distinct()
    moved = ratings.join(users, "user_id", "left_semi").select("item_id").distinct()
    raters = ratings.join(moved, "item_id", "left_semi").select("user_id").distinct()
    return ratings.join(raters, "user_id", "left_semi").select("item_id").distinct()


def refresh_model(spark: SparkSession, cells: DataFrame, table: CellTable, version: int) -> CellTable:
    """Bring the model ``table`` up to date with the rating ``cells``.

    Only the lists that cells new to the model can reach are trained. New are
    cells that arrived since the last training, however old their version; a
    table without a record of one counts from its oldest current list, and
    items without a list are trained too. Lists that differ from the stored
    current list are appended, at ``version``, with the new watermark.
    """
    stored = current_model(table.read())
    mark = trained_through(table)
    newest = rating_watermark(cells)
    ratings = common.stage(spark, current_ratings(cells).select("user_id", "item_id", "rating"), "ratings")
    if mark is None:
        oldest = stored.agg(F.min("version")).first()[0] or 0
        unlisted = ratings.select("item_id").distinct().join(stored, "item_id", "left_anti")
        items = touched_items(cells, ratings, oldest).union(unlisted).distinct()
    else:
        items = touched_items(cells, ratings, mark)
    lists = sim.train_neighbor_lists(ratings, stage=common.stager(spark), items=common.stage(spark, items, "touched"))
    table.append(changed_lists(lists, stored, version), source=f"{WATERMARK_TAG}{newest}")
    return table


def incremental_retrain(spark: SparkSession, tables_dir: str, version: int = NEW_MODEL_VERSION) -> DataFrame:
    """Refresh the stored model from the cells written since it was trained,
    appending only the lists that change."""
    table = _seeded_model_table(spark, tables_dir)
    refresh_model(spark, read_table(spark, tables_dir, "rating_cells"), table, version)
    return current_model(table.read())


# Ratings written before this version train the model; the cells whose
# current version is at or after it are held out and predicted.
HOLDOUT_CUTOFF = 1370044800000


def holdout_error(train: DataFrame, test: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """n_test, n_predicted, rmse and mae of predicting ``test`` ratings from
    the ``train`` ratings with the model ``lists``."""
    requests = test.select("user_id", "item_id")
    preds = weighted_scores(top_k_rated_neighbors(rated_neighbors(requests, model_entries(lists), train), k))
    err = test.join(preds, ["user_id", "item_id"], "left").select(
        (F.col("rating") - F.col("score")).alias("e")
    )
    return err.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("e").alias("n_predicted"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
    )


def holdout_evaluation(spark: SparkSession, tables_dir: str, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    """Train on ratings written before ``cutoff`` and measure the error of
    predicting the current ratings written after it."""
    cells = read_table(spark, tables_dir, "rating_cells")
    train = current_ratings(cells.where(F.col("version") < F.lit(cutoff))).select("user_id", "item_id", "rating")
    train = common.stage(spark, train, "holdout-train")
    test = current_ratings(cells).where(F.col("version") >= F.lit(cutoff)).select("user_id", "item_id", "rating")
    lists = common.stage(spark, sim.train_neighbor_lists(train, stage=common.stager(spark)), "holdout-model")
    return holdout_error(train, test, lists, PREDICTION_NEIGHBORS)


def predict_from_factors(spark: SparkSession, tables_dir: str, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    """(user_id, item_id, rating, prediction): factors of users and movies
    learned from the ratings written before ``cutoff`` predict those written
    after it, to judge the neighbour model against the usual alternative.
    The factors stay in stored tables."""
    cells = read_table(spark, tables_dir, "rating_cells")
    train = current_ratings(cells.where(F.col("version") < F.lit(cutoff))).select("user_id", "item_id", "rating")
    users, items = learn_factors(common.stage(spark, train, "factor-ratings"), common.stager(spark))
    test = current_ratings(cells).where(F.col("version") >= F.lit(cutoff)).select("user_id", "item_id", "rating")
    return predict_by_factors(test, users, items)


def train_and_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a fresh model and predict every requested rating with it."""
    ratings = common.stage(spark, common.ratings(spark, tables_dir), "ratings")
    lists = sim.train_neighbor_lists(ratings, stage=common.stager(spark))
    table = store_model(spark, lists, common.now_millis(), mode="overwrite")
    return predict(read_table(spark, tables_dir, "score_requests"), model_entries(table.read()),
                   ratings, common.titles(spark, tables_dir), stage=common.stager(spark))


def train_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a fresh model and recommend movies for every cart with it."""
    lists = sim.train_neighbor_lists(common.ratings(spark, tables_dir), stage=common.stager(spark))
    table = store_model(spark, lists, common.now_millis(), mode="overwrite")
    carts = cart_items(read_table(spark, tables_dir, "cart_lines"))
    return recommend(carts, model_entries(table.read()), common.stage(spark, common.titles(spark, tables_dir), "titles"))


def train_model_from_carts(spark: SparkSession, tables_dir: str, model_size: int = MODEL_SIZE,
                           model_table: str | None = None) -> DataFrame:
    """Train neighbour lists from what lies in the same cart, whatever the
    ratings, and write them to a model table of their own, which the cart
    recommender can read (``recommend_for_carts(model_table=...)``)."""
    carts = cart_items(read_table(spark, tables_dir, "cart_lines"))
    lists = sim.pack_model(sim.top_m_neighbors(sim.cart_similarities(carts, common.stager(spark)), model_size))
    table = CellTable(spark, model_table or new_work_dir(spark, "cart-model"), schemas.MODEL_CELLS)
    store_model(spark, lists, common.now_millis(), table, "overwrite")
    return current_model(table.read()).select("item_id", "top_items")


def rebuild_from_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the ratings, titles and model tables from the delivered files
    alone and recommend movies for every cart from them.

    The tables lie in ``ratings``, ``titles`` and ``model`` below ``output``
    and stay for later runs; each import reports the files it rejected beside
    its table."""
    output = output or new_work_dir(spark, "rebuilt")
    ratings, titles, model = (f"{output}/{name}" for name in ("ratings", "titles", "model"))
    import_ratings(spark, tables_dir, ratings)
    import_titles(spark, tables_dir, titles)
    train_model(spark, tables_dir, ratings_table=ratings, model_table=model)
    return recommend_for_carts(spark, tables_dir, model_table=model, titles_table=titles)


def compact_rating_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the ratings table keeping only each cell's current row (the
    greatest version, the greater rating on a tie, then the earliest
    arrival); written beside the old files and swapped in atomically."""
    table = CellTable(spark, new_work_dir(spark, "ratings"), schemas.RATING_CELLS)
    table.append(read_table(spark, tables_dir, "rating_cells"))
    table.replace(compact_ratings(table.read()))
    return table.read()


def compact_model_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the model table keeping only each movie's current list."""
    table = _seeded_model_table(spark, tables_dir)
    table.replace(current_model(table.read()))
    return table.read()
