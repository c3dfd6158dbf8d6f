"""Jobs that read the versioned tables and the steps of training.

Each of these is a building block other jobs use; as jobs they let a team
inspect the intermediate tables (centred ratings, norms, pair statistics)
over the whole data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemrec.operators import model as model_ops
from itemrec.operators import ratings as rating_ops
from itemrec.operators import similarity as sim
from itemrec.operators import versions
from itemrec.plans import common
from itemrec.schemas import MODEL_SIZE
from itemrec.sources.tables import read_table

# The version time at which ``ratings_as_of`` reads the ratings.
AS_OF_VERSION = 1370044800000


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rating and version of every (user, movie) cell."""
    return versions.current_ratings(read_table(spark, tables_dir, "rating_cells"))


def current_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one current title, and its version, per movie."""
    return versions.current_titles(read_table(spark, tables_dir, "title_cells"))


def current_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current neighbour list, as stored, and its version per movie."""
    return common.model(spark, tables_dir)


def model_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of each current list, with its 1-based position."""
    return model_ops.model_triples(common.model(spark, tables_dir))


def ratings_as_of(spark: SparkSession, tables_dir: str, as_of_version: int = AS_OF_VERSION) -> DataFrame:
    """The ratings as they stood at a version time, to reproduce a past run."""
    cells = read_table(spark, tables_dir, "rating_cells")
    return versions.ratings_as_of(cells, as_of_version)


def ratings_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings of every user who appears in the score requests. The
    user filter runs on the raw cells, before versions are resolved."""
    users = read_table(spark, tables_dir, "score_requests").select("user_id")
    cells = rating_ops.ratings_for_users(read_table(spark, tables_dir, "rating_cells"), users)
    return versions.current_ratings(cells).select("user_id", "item_id", "rating")


def model_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lists of every movie that sits in some shopping cart."""
    items = read_table(spark, tables_dir, "cart_lines").select("item_id")
    return model_ops.model_for_items(common.model(spark, tables_dir), items).select(
        "item_id", "top_items"
    )


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's map from movie id to current rating."""
    return rating_ops.user_profiles(common.ratings(spark, tables_dir))


def explode_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user profiles, built from the ratings, turned back into rows."""
    return rating_ops.explode_profiles(user_profiles(spark, tables_dir))


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean current rating and number of ratings."""
    return sim.user_means(common.ratings(spark, tables_dir))


def centered_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current rating minus its user's mean."""
    return sim.center_ratings(common.ratings(spark, tables_dir))


def item_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's length of centred ratings over all raters."""
    return sim.item_norms(sim.center_ratings(common.ratings(spark, tables_dir)))


def co_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie pairs with a common rater: dot product and common-rater count."""
    return sim.co_rated_pairs(common.ratings(spark, tables_dir))


def adjusted_cosine_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every co-rated pair in both directions."""
    return sim.adjusted_cosine(common.ratings(spark, tables_dir))


def positive_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rated pairs with a similarity above zero, both directions."""
    return sim.positive_half(common.ratings(spark, tables_dir))


def top_m_neighbors(spark: SparkSession, tables_dir: str, model_size: int = MODEL_SIZE) -> DataFrame:
    """Each movie's most similar positive neighbours as ranked rows."""
    return sim.nearest_neighbors(common.ratings(spark, tables_dir), model_size)


