"""Reporting jobs over the stored tables: what a data team checks before
and after training and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.operators import quality as q
from itemrec.operators import similarity as sim
from itemrec.operators.model import model_entries
from itemrec.plans import common
from itemrec.session import new_work_dir
from itemrec.sources.tables import read_table


def title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose newest title version holds two or more different titles."""
    return q.title_conflicts(read_table(spark, tables_dir, "title_cells"))


def model_symmetry_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links that run one way only."""
    model = common.model(spark, tables_dir)
    return q.symmetry_gaps(model_entries(model), model)


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's rating count, mean, lowest and highest."""
    return q.item_rating_stats(common.ratings(spark, tables_dir))


def daily_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating writes per UTC day of their version."""
    return q.daily_activity(read_table(spark, tables_dir, "rating_cells"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings counted by value."""
    return q.rating_histogram(common.ratings(spark, tables_dir))


def rating_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rated cells with their number of versions, first and current value."""
    return q.rating_revisions(read_table(spark, tables_dir, "rating_cells"))


def duplicate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows written more than once with identical content."""
    return q.duplicate_cells(read_table(spark, tables_dir, "rating_cells"))


def late_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating writes that landed after a newer version of the same cell."""
    return q.late_cells(read_table(spark, tables_dir, "rating_cells"))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies without a title, which serving silently drops."""
    return q.orphan_ratings(common.ratings(spark, tables_dir), read_table(spark, tables_dir, "title_cells"))


def untitled_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours in the stored model that have no title."""
    return q.untitled_neighbors(common.entries(spark, tables_dir), read_table(spark, tables_dir, "title_cells"))


def validate_model_lists(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every stored list checked for broken shapes; rows with a problem are
    written to a quarantine folder."""
    flagged = q.flag_model_lists(read_table(spark, tables_dir, "model_cells"))
    flagged.where(F.size("problems") > 0).drop("problems").write.parquet(
        quarantine or new_work_dir(spark, "model-quarantine")
    )
    return q.model_list_problems(flagged)


def items_without_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled movies with no stored neighbour list: cold items."""
    return q.items_without_lists(
        common.titles(spark, tables_dir), read_table(spark, tables_dir, "model_cells"),
        common.ratings(spark, tables_dir),
    )


def model_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who currently rate both movies of every stored link."""
    return q.link_support(common.entries(spark, tables_dir), common.ratings(spark, tables_dir), common.stager(spark))


def model_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours added and removed between each movie's last two lists."""
    return q.list_changes(read_table(spark, tables_dir, "model_cells"))


def pair_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair rows training must form, and the user contributing most."""
    return q.pair_fanout(common.ratings(spark, tables_dir))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a retrain would move each movie's list: the stored current
    list against a freshly trained one, by shared neighbours."""
    fresh = common.stage(
        spark, sim.train_neighbor_lists(common.ratings(spark, tables_dir), stage=common.stager(spark)), "fresh"
    )
    return q.list_drift(common.entries(spark, tables_dir), model_entries(fresh))


def neighbor_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current lists name each movie: the hubs that crowd
    recommendations."""
    return q.in_degree(common.entries(spark, tables_dir))
