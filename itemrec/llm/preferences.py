"""Preference pairs rendered for training: one prompt, two completions.

The turns that a chosen and a rejected conversation share from the start are
the prompt and are rendered once. What follows on either side is a
completion, in which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrec.session import stage


def render_turn(role: Column, text: Column) -> Column:
    """A turn as it stands in a training text; nulls are rendered as empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Rows (pair_id, part, turn, rendered, trained) that, in the order of
    ``turn``, spell the prompt and both completions of each pair.

    ``turns`` has a row (pair_id, chosen, turn, role, text) for every turn of
    either conversation, ``chosen`` telling which. ``part`` is "prompt",
    "chosen" or "rejected"; ``trained`` marks completed assistant turns.
    Conversations stay one row per turn, so their length is not limited.
    Exact repeats of a row count once; several rows of one turn must agree as
    a whole to belong to the prompt. Conversations that are equal throughout
    give a prompt alone, those without a common start completions alone.
    Rows without pair_id or turn can't be placed and are left out."""
    turns = turns.select("pair_id", F.coalesce("chosen", F.lit(False)).alias("chosen"), "turn", "role", "text")
    turns = stage(turns.sparkSession, turns.where("pair_id is not null and turn is not null").distinct(), "turns")
    # Equal turns cancel out in a sum of hashes, signed by side.
    balance = F.sum(F.when(F.col("chosen"), 1).otherwise(-1) * F.xxhash64("role", "text", F.col("role").isNull(), F.col("text").isNull()).cast("decimal(20,0)"))
    splits = turns.groupBy("pair_id", "turn").agg(balance.alias("balance")).groupBy("pair_id").agg(F.min(F.when(F.col("balance") != 0, F.col("turn"))).alias("split"))
    placed = turns.join(stage(turns.sparkSession, splits, "splits"), "pair_id")
    in_prompt = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    part = F.when(in_prompt, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    return placed.where(F.col("chosen") | ~in_prompt).select(
        "pair_id",
        part.alias("part"),
        "turn",
        render_turn(F.col("role"), F.col("text")).alias("rendered"),
        (~in_prompt & F.col("role").eqNullSafe("assistant")).alias("trained"),
    )
