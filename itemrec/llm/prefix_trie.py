"""The prefix tree of conversations: where they start alike and where they part.

Equal conversations collapse into one weighted sequence, so a conversation
repeated a million times is walked once. Sequences that are a proper prefix
of another one are told apart by an anti-join; the rest are the leaves, and
every node of the tree is a prefix of one. A prefix is named by 128 bits made
of the hashes of its turns, so texts are read once and never compared again.
Long conversations are walked in blocks of turns on several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemrec.session import stage

#: Turns of one conversation that are walked in one piece.
BLOCK_TURNS = 1 << 16

SEQUENCES = "a long, b long, n_convs long, conv_id long, ends_sha256 string"


def place_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, place, role, text) with the place of each turn from 1, in
    order of ``turn``, null first, then role and text. Null roles and texts
    become empty; rows without conv_id are left out.

    The rows are sorted over all tasks together, so that no task needs a whole
    conversation; a place is a row's number less that of the first row."""
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    order = ["conv_id", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    # Numbers run on within a task and jump between tasks.
    rows = stage(turns.sparkSession, rows.withColumn("row", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    parts = rows.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(parts, ["conv_id", "task"]).select(
        "conv_id", (F.col("row") - F.col("first") + F.col("before") + 1).alias("place"), "role", "text"
    )


def running(rows: DataFrame, order: Column, block_turns: int, **totals: Callable[[str], Column]) -> DataFrame:
    """``rows`` with each column named in ``totals`` replaced by its running
    total along its conversation, by ``order``, a whole number. Blocks of a
    long conversation are totalled apart and then shifted by what is before."""
    rows = rows.withColumn("_order", order).withColumn("_block", F.floor(F.col("_order") / block_turns))
    along = Window.partitionBy("conv_id", "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(*(total(name).alias(name) for name, total in totals.items()))
    before = blocks.select("conv_id", "_block", *(total(name).over(earlier).alias(f"_{name}") for name, total in totals.items()))
    rows = rows.withColumns({name: total(name).over(along) for name, total in totals.items()}).join(before, ["conv_id", "_block"])
    joined = {
        name: F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(
            F.col(name).bitwiseXOR(F.col(f"_{name}")) if total is F.bit_xor else F.col(name) + F.col(f"_{name}")
        )
        for name, total in totals.items()
    }
    return rows.withColumns(joined).drop("_order", "_block", *(f"_{name}" for name in totals))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal (a, b); conv_ids come in order. A run may
    go on over many batches and is never held whole."""
    key, first, n, digest = None, 0, 0, hashlib.sha256()
    done: list[tuple] = []
    for batch in batches:
        a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
        edges = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)] if len(a) else [0]
        for start, end in zip(edges[:-1], edges[1:]):
            if key != (here := (int(a[start]), int(b[start]))):
                if key is not None:
                    done.append((*key, n, first, digest.hexdigest()))
                key, first, n, digest = here, int(ids[start]), 0, hashlib.sha256()
            digest.update((("," if n else "") + ",".join(map(str, ids[start:end].tolist()))).encode())
            n += end - start
        if done:
            yield _sequence_rows(done)
            done = []
    if key is not None:
        yield _sequence_rows([(*key, n, first, digest.hexdigest())])


def _sequence_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, n, first, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (a, b, n, first)), pa.array(digests)], names=["a", "b", "n_convs", "conv_id", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the prefix tree of conversations.

    ``turns`` has a row (conv_id, turn, role, text) for each turn, ordered as
    in ``place_turns``; other columns are ignored, and rows without conv_id
    are left out. Repeated rows are turns of their own. ``conversations``
    (conv_id) may name further conversations, which have no turns.

    A node is a distinct sequence of first turns; the root has none. Returns
    for each: conv_id (the smallest of the conversations that start so),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes below, itself included), saved_tokens (words that need
    not be read again if shared turns are read once, here and below) and
    ends_sha256 (a digest of the ids of the conversations that end here, in
    numerical order, joined by commas). No conversations give no rows."""
    spark = turns.sparkSession
    turn_key = [F.xxhash64(F.lit(salt), "place", "role", "text") for salt in (1, 2)]
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    read = place_turns(turns).select("conv_id", "place", turn_key[0].alias("own_a"), turn_key[1].alias("own_b"), words.alias("words"))
    read = stage(spark, read, "read-turns").withColumns({"a": F.col("own_a"), "b": F.col("own_b")})
    walked = stage(spark, running(read, F.col("place"), block_turns, a=F.bit_xor, b=F.bit_xor), "walked")

    ends = walked.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "place").alias("end"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.join(named, "conv_id", "full")
    root = F.lit(0).cast("long")
    ends = ends.select("conv_id", F.coalesce("end.a", root).alias("a"), F.coalesce("end.b", root).alias("b"))
    collapsed = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_collapse, SEQUENCES)
    sequences = stage(spark, collapsed, "sequences")

    # Each sequence is walked once, along its smallest conversation; its first row is the root.
    walks = walked.join(sequences.select("conv_id", "n_convs"), "conv_id").select(
        "conv_id", "n_convs", "place", "words", "a", "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
    )
    none = F.lit(None).cast("long")
    roots = sequences.select("conv_id", "n_convs", root, root, root, root, none, none)
    walks = stage(spark, walks.union(roots), "walks")
    prefixes = walks.where("parent_a is not null").select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).distinct()
    leaves = stage(spark, sequences.join(prefixes, ["a", "b"], "left_anti").select("conv_id", F.lit(1).alias("leaf")), "leaves")
    walks = stage(spark, walks.join(leaves, "conv_id", "left"), "weighted-walks")

    nodes = walks.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("place").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.max("words").alias("words"),
        F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("owner"),
    )
    nodes = stage(spark, nodes, "nodes")
    # A node's saving counts on the walk of one leaf below it; above it, the sums of those walks add up.
    savings = nodes.select(F.col("owner").alias("conv_id"), F.col("depth").alias("place"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    on_walks = walks.where("leaf = 1").select("conv_id", "place", "a", "b").join(savings, ["conv_id", "place"], "left").fillna(0, ["saved"])
    saved = running(on_walks, -F.col("place"), block_turns, saved=F.sum).groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens"))

    children = nodes.where("parent_a is not null").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(saved, ["a", "b"]).join(children, ["a", "b"], "left").join(sequences.select("a", "b", "ends_sha256"), ["a", "b"], "left")
    return whole.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", root).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
