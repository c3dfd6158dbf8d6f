"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's shingles. Documents link if their fingerprints differ in
few bits. Fingerprints that do so are equal in at least one of as many parts
as the radius plus one, so they meet in the group of that part. Groups are
sorted by how many bits are set and cut into tiles. Pairs of tiles are
compared whole, by exclusive-or and bit counts, except those whose counts of
set bits lie further apart than the radius. A large group is many pairs of
tiles, each of bounded size, on as many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemrec.llm.near_duplicates import connected_components
from itemrec.session import stage

SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints in a tile, which one task holds twice at most, and those compared in one step.
TILE, BLOCK = 1 << 15, 1 << 10
#: Longer texts are read in parts of about this many bytes.
PART_BYTES = 1 << 20

_SMALL_LETTERS = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SPACE = re.compile(rb"[ \t-\r]")
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``shingle_words`` words, repeats included, a part
    of the text at a time. Fewer words are one shingle, no words none."""
    words: list[bytes] = []
    start, short = 0, True
    while start < len(text):
        cut = _SPACE.search(text, start + PART_BYTES)
        end = cut.start() if cut else len(text)
        words += text[start:end].translate(_SMALL_LETTERS).split()
        start = end
        if len(words) >= shingle_words:
            runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            yield np.fromiter(map(_hash, runs), np.uint64)
            words = words[len(words) - shingle_words + 1 :]
            short = False
    if short and words:
        yield np.array([_hash(b" ".join(words))], np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, 0 if it has no words."""
    set_bits, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        set_bits += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fingerprint), the fingerprint as a signed number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.empty(batch.num_rows, np.uint64)
            for at, text in enumerate(batch.column("text").cast(pa.large_binary())):
                prints[at] = fingerprint(text.as_py() or b"", shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, fingerprint long")


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in a, in b) of fingerprints within the radius, block by block.
    Both are in order of their set bits, and blocks too far apart are skipped."""
    ones_a, ones_b = np.bitwise_count(a).astype(np.int64), np.bitwise_count(b).astype(np.int64)
    for i in range(0, len(a), BLOCK):
        for j in range(i if a is b else 0, len(b), BLOCK):
            some_a, some_b = ones_a[i : i + BLOCK], ones_b[j : j + BLOCK]
            if some_b[0] - some_a[-1] <= radius and some_a[0] - some_b[-1] <= radius:
                near = np.bitwise_count(a[i : i + BLOCK, None] ^ b[None, j : j + BLOCK]) <= radius
                at_a, at_b = np.nonzero(near)
                yield at_a + i, at_b + j


def _smallest_reachable(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` with links a-b added: equal for all places that links join."""
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label != label[label]).any():
            label = label[label]
    return label


def _linked(radius: int):
    """Compares the two tiles of each pair, whose rows follow each other. The
    links returned join what the tile pair's links join, but are fewer than
    its fingerprints, also where all are near each other."""

    def compare(side: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = int((side == 0).sum())
        shift = split if split < len(prints) else 0
        a, label = prints[:split], np.arange(len(prints))
        for at_a, at_b in _near(a, prints[split:] if shift else a, radius):
            label = _smallest_reachable(label, at_a, at_b + shift)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return nodes[moved], nodes[label[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
            side, prints, nodes = (rows.column(name).to_numpy() for name in ("side", "fingerprint", "node"))
            prints = prints.view(np.uint64)
            found = [compare(side[i:j], prints[i:j], nodes[i:j]) for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]
            a, b = (np.concatenate([part[i] for part in found] or [np.empty(0, np.int64)]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        def starts(rows: pa.Table) -> np.ndarray:
            keys = np.column_stack([rows.column(name).to_numpy() for name in ("bucket", "tile_a", "tile_b")])
            return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1])

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting).combine_chunks()
            edges = starts(rows)
            # The last pair may go on in the next batch.
            if len(edges) > 1:
                yield links(rows, edges)
            waiting = rows.slice(edges[-1]).to_batches()
        if waiting:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            yield links(rows, np.array([0, len(rows)]))

    return run


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in ``radius`` bits
    or fewer; following them reaches every node that such links join.

    ``prints`` (node, fingerprint) is a stored table with distinct rows."""
    spark = prints.sparkSession
    width = 64 // (radius + 1)
    parts = [
        F.shiftrightunsigned("fingerprint", width * i).bitwiseAND((1 << width) - 1).bitwiseOR(i << width) for i in range(radius + 1)
    ]
    placed = prints.select("node", "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*parts)).alias("bucket"))
    # Each bucket has at most 65 rows here.
    by_ones = Window.partitionBy("bucket").orderBy("ones")
    counts = placed.groupBy("bucket", "ones").agg(F.count("*").alias("n")).select(
        "*", (F.sum("n").over(by_ones) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("bucket")).alias("members")
    )
    place = F.col("before") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    tiled = placed.join(counts.where("members > 1"), ["bucket", "ones"]).select(
        "bucket", "node", "fingerprint", "ones", F.floor(place / tile).alias("tile")
    )
    tiled = stage(spark, tiled, "tiles")
    tiles = tiled.groupBy("bucket", "tile").agg(F.min("ones").alias("least"), F.max("ones").alias("most"))
    later = tiles.select("bucket", F.col("tile").alias("tile_b"), F.col("least").alias("least_b"))
    pairs = tiles.withColumnRenamed("tile", "tile_a").join(later, "bucket").where(
        (F.col("tile_a") <= F.col("tile_b")) & (F.col("least_b") - F.col("most") <= radius)
    )
    pairs = stage(spark, pairs.select("bucket", "tile_a", "tile_b"), "tile-pairs")
    columns = ["bucket", "tile_a", "tile_b", "side", "ones", "fingerprint", "node"]
    first = tiled.join(pairs.withColumn("tile", F.col("tile_a")), ["bucket", "tile"]).withColumn("side", F.lit(0))
    second = tiled.join(pairs.where("tile_a < tile_b").withColumn("tile", F.col("tile_b")), ["bucket", "tile"]).withColumn("side", F.lit(1))
    rows = first.select(columns).union(second.select(columns))
    return rows.repartition("bucket", "tile_a", "tile_b").sortWithinPartitions(*columns).mapInArrow(_linked(radius), "a long, b long")


def simhash_groups(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS, tile: int = TILE) -> DataFrame:
    """Groups of documents joined by fingerprints that differ in ``radius``
    bits or fewer.

    Takes (doc_id, text) and ignores other columns. Returns a row for each
    input row: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id that links reach. A text without words, or null, has
    fingerprint 0 and is grouped like any other. Repeated rows get the same
    answer. A row without doc_id keeps its fingerprint, but is in no group
    and has a null component_id."""
    spark = docs.sparkSession
    prints = stage(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # A document may come with two texts; numbering by document would merge them.
    nodes = stage(spark, nodes.withColumn("doc_id", F.col("node")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = near_fingerprints(nodes.select("node", "fingerprint"), radius, tile)
    components = connected_components(spark, links)
    members = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stage(spark, members.select("fingerprint", "doc_id", "component"), "members")
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stage(spark, members.join(first, "component").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents with near fingerprints."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
