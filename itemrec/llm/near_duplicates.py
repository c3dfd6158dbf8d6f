"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct shingles, runs of five words unless
another number is asked for. Equal sets form a
class, and one sketch stands for the class. A sketch holds, for each of 125
hash functions, the smallest exponentially distributed value over the set,
truncated to a power of 1.001; sketches of parts merge by taking the larger
register. Classes that agree on a band of five registers meet in a bucket.
In a bucket, members are compared with a few pivots at a time and only while
they are in different components, so a large group of copies costs a number
of comparisons in proportion to its size, and no bucket is cut short. After
the first pivots, members that are still apart meet by their rarest shingles
instead, which similar sets must share; that rules out most pairs just under
the threshold without comparing them. A comparison first estimates the similarity from both sketches by likelihood
and then counts the shared shingles of the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemrec.llm.joins import sent
from itemrec.llm.text_arrays import find_words, hash_words, mix, sum_rows, text_blocks
from itemrec.session import stage

BAND_ROWS, BANDS = 5, 25
REGISTERS = BAND_ROWS * BANDS
REGISTER_BASE, RATE, LARGEST = 1.001, 20.0, (1 << 16) - 1
#: Estimates have a standard error of at most 0.045, so a pair this far below the threshold is none.
ESTIMATE_SLACK = 0.2
#: Pivots of a bucket after each round; the factor bounds both rounds and idle comparisons.
PIVOT_GROWTH = 64

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * 2 + 1

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A text with fewer words than a shingle is its own only shingle, a text
    without words has none."""
    for block in text_blocks(column):
        words = find_words(block)
        hashes = hash_words(block, words)
        runs = _join_runs(hashes, shingle_words)
        for first, last in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
            if last - first >= shingle_words:
                yield np.unique(runs[first : last - shingle_words + 1])
            else:
                yield _join_runs(hashes[first:last], last - first)


def _join_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    runs = hashes
    for ahead in range(1, length):
        runs = runs[:-1] * np.uint64(3) + hashes[ahead:]
    return mix(runs)


def sketch_registers(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of each set; set ``i`` begins at ``starts[i]`` and is not empty."""
    smallest = np.empty((len(starts), REGISTERS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        smallest[:, i] = np.minimum.reduceat(shingles * factor, starts)
    uniform = (smallest.astype(np.float64) + 1) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(REGISTER_BASE)), 0, LARGEST).astype(np.uint16)


def _sketch_batches(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for first in range(0, len(ids), 512):
                sets = list(shingle_sets(column.slice(first, 512), shingle_words))
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                rows = np.concatenate([[0], np.cumsum(sizes)])
                joined = np.concatenate(sets)
                registers = [None] * len(sets)
                bands = [[] for _ in sets]
                if len(full):
                    sketched = sketch_registers(joined, rows[full])
                    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                    for i in range(BAND_ROWS):
                        keys = mix(keys * np.uint64(1 << 16) + sketched[:, i::BAND_ROWS])
                    for at, one, key in zip(full.tolist(), sketched, keys.view(np.int64)):
                        registers[at], bands[at] = one.tobytes(), key
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(first, 512),
                        pa.array(sizes, pa.int64()),
                        pa.array(sum_rows(mix(joined).view(np.int64), rows)),
                        pa.array(sum_rows(mix(joined ^ np.uint64(1)).view(np.int64), rows)),
                        pa.array(registers, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )

    return sketch


def joint_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity most likely to give the registers ``a`` and
    ``b`` (a row for each pair) of sets with ``n_a`` and ``n_b`` elements."""
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - larger - smaller
    u = n_a / (n_a + n_b)
    v = 1 - u
    step = (REGISTER_BASE - 1) / REGISTER_BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * step) / np.log(REGISTER_BASE), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return larger * np.log(more) + smaller * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def _likely_batches(min_similarity: float):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            n_a, n_b = (batch.column(c).to_numpy().astype(np.float64) for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(joint_similarity(a, b, n_a, n_b) >= min_similarity))

    return likely


def _linked_batches(min_percent: int, shingle_words: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                # Rows of one pivot follow each other after the join, so its text is hashed once.
                runs = part.column("text_a").dictionary_encode()
                left = list(shingle_sets(runs.dictionary, shingle_words))
                keep = []
                for at, right in zip(runs.indices.to_pylist(), shingle_sets(part.column("text_b"), shingle_words)):
                    shared = len(np.intersect1d(left[at], right, assume_unique=True))
                    keep.append(100 * shared >= min_percent * (len(left[at]) + len(right) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return linked


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b), where the
    component is its smallest node.

    Alternates two steps that hang neighbours onto the smallest node near
    them, first the larger neighbours and then the smaller, until the links
    are stars. Each round is a written table, so a lost executor repeats one
    round at most."""
    edges = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        wide = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = wide.join(least, "a").selectExpr("inline(array(struct(a, least as b), struct(b as a, least as b)))")
        edges = stage(spark, narrow.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that hangs onto a smaller one (a onto b) hangs onto
    no other and holds none itself."""
    ends = edges.selectExpr("inline(array(struct(a as node, 1L as hangs, 0 as holds), struct(b as node, 0L as hangs, 1 as holds)))")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or hangs = 1 and holds = 1").count() == 0


def _confirmed_links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough. Sketches
    and texts are shuffled only where a pair needs them."""
    spark = pairs.sparkSession

    def joined(pairs: DataFrame, wide: DataFrame) -> DataFrame:
        """The pairs with the columns of ``wide`` for b, and then for a."""
        names = wide.columns[1:]
        wanted = stage(spark, pairs.select("a").distinct(), "pivots")
        left = wide.toDF("a", *(f"{name}_a" for name in names)).join(sent(wanted), "a", "left_semi")
        return wide.toDF("b", *(f"{name}_b" for name in names)).join(sent(pairs), "b").join(left, "a")

    likely = joined(stage(spark, pairs, "pairs"), sketches).select("a", "b", "n_a", "registers_a", "n_b", "registers_b")
    likely = stage(spark, likely.mapInArrow(_likely_batches(min_percent / 100 - ESTIMATE_SLACK), "a long, b long"), "likely")
    return joined(likely, texts).select("a", "b", "text_a", "text_b").mapInArrow(_linked_batches(min_percent, shingle_words), "a long, b long")


def _shingle_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first in range(0, len(ids), 512):
                sets = list(shingle_sets(batch.column(1).slice(first, 512), shingle_words))
                sizes = np.array([len(s) for s in sets])
                names = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                columns = [np.repeat(ids[first : first + 512], sizes), np.repeat(sizes, sizes), np.repeat(names, sizes), np.concatenate(sets).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["node", "n_shingles", "text_set", "bucket"])

    return rows


def rare_shingle_members(texts: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Rows (bucket, node, n_shingles, room, place): the rarest shingles of
    each of the ``texts`` (doc_id, text), as buckets where similar texts meet.

    All texts order their shingles alike, by the number of texts that have
    them. From the first shingle on that two sets share, at most ``room`` of
    each are left to share, so shingles whose room is too small for the
    threshold are no buckets. Every similar pair meets in its first one."""
    sets = texts.mapInArrow(_shingle_rows(shingle_words), "node long, n_shingles long, text_set long, bucket long").distinct()
    sets = stage(texts.sparkSession, sets, "shingles")
    shared = sets.groupBy("bucket").agg(F.count("*").alias("n_texts")).where("n_texts > 1")
    one_text = Window.partitionBy("node", "text_set")
    # Shingles that no other text has are rarer than all of these, so the room is what is left of these.
    room = F.row_number().over(one_text.orderBy(F.desc("n_texts"), F.desc("bucket")))
    rare = sets.join(shared, "bucket").withColumn("room", room).where(100 * F.col("room") >= min_percent * F.col("n_shingles"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("node", "text_set"))
    return rare.select("bucket", "node", "n_shingles", F.col("room").cast("long").alias("room"), place.alias("place"))


def _still_apart(members: DataFrame, components: DataFrame, done: int) -> DataFrame:
    """The members after the first ``done`` pivots, with their component, of
    buckets where more than one component is left."""
    current = (
        members.where(F.col("place") > done)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    split = current.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    return stage(members.sparkSession, current.join(split, "bucket"), "open")


def near_duplicates(docs: DataFrame, min_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``min_percent``
    hundredths or more between their sets of shingles of ``shingle_words``.

    Takes (doc_id, text) and ignores other columns. Returns a row for each
    input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (doc_id = component_id). Texts without words, or
    null, have an empty set and stand alone. Repeated rows get the same
    answer. Rows that share a doc_id but not the text are each grouped by
    their own text. A row without doc_id is in no group and has a null
    component_id and kept."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage(spark, docs.mapInArrow(_sketch_batches(shingle_words), SKETCH_SCHEMA), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = stage(
        spark,
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("node"), F.first("registers").alias("registers"), F.first("bands").alias("bands")),
        "classes",
    )
    placed = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = stage(spark, placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "buckets")
    order = Window.partitionBy("bucket").orderBy("node", "n_shingles")
    members = placed.join(sent(shared), "bucket").withColumn("room", F.col("n_shingles")).withColumn("place", F.row_number().over(order))
    members = stage(spark, members, "members")
    met = sent(stage(spark, members.select(F.col("node").alias("doc_id")).distinct(), "met"))
    texts = stage(spark, docs.join(met, "doc_id"), "texts")
    met_sketches = classes.join(met.withColumnRenamed("doc_id", "node"), "node").select("node", F.col("n_shingles").alias("n"), "registers")
    met_sketches = stage(spark, met_sketches, "met-sketches")

    open_members = members.withColumn("component", F.col("node"))
    components = None
    done, until = 0, 1
    while True:
        pivots = open_members.where((F.col("place") > done) & (F.col("place") <= until)).select(
            "bucket", *(F.col(name).alias(f"{name}_a") for name in ("node", "n_shingles", "room", "place", "component"))
        )
        can_link = (100 + min_percent) * F.least("room", "room_a") >= min_percent * (F.col("n_shingles") + F.col("n_shingles_a"))
        pairs = (
            open_members.join(pivots, "bucket")
            .where((F.col("place") > F.col("place_a")) & (F.col("component") != F.col("component_a")) & can_link)
            .select(F.col("node_a").alias("a"), F.col("node").alias("b"))
            .distinct()
        )
        found = _confirmed_links(pairs, met_sketches, texts, min_percent, shingle_words)
        # Earlier components are stars, so their links stand for all that were found before.
        links = found if components is None else found.union(components.select("node", "component"))
        components = connected_components(spark, links)
        first, done, until = done == 0 and until == 1, until, until * PIVOT_GROWTH
        open_members = _still_apart(members, components, done)
        if first and not open_members.isEmpty():
            apart = stage(spark, open_members.select(F.col("node").alias("doc_id")).distinct(), "apart")
            members = stage(spark, rare_shingle_members(texts.join(sent(apart), "doc_id"), min_percent, shingle_words), "members")
            done, until = 0, PIVOT_GROWTH
            open_members = _still_apart(members, components, done)
        if open_members.isEmpty():
            break

    named = classes.join(components, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    named = stage(spark, named, "components")
    return (
        sketches.select("doc_id", *key)
        .join(named, key, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame, min_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document of each group, that with the
    smallest doc_id. Of rows that repeat a doc_id and text one stays; rows
    without doc_id all stay."""
    groups = stage(docs.sparkSession, near_duplicates(docs, min_percent, shingle_words).select("doc_id", "kept"), "groups")
    out = sent(groups.where("not kept").select("doc_id"))
    repeated = stage(docs.sparkSession, groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    left = docs.join(out, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return left
    repeated = sent(repeated)
    single = left.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.union(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
