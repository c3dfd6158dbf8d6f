"""Packing tokenised documents into training sequences of fixed length.

Pieces are dealt into groups of bounded size, and each group is packed by
bin completion: the largest piece left opens a sequence, the fillings of the
rest that no other filling dominates are tried from the least waste on, and
a branch ends when its waste rules out a better packing than the best one
known. Best-fit decreasing gives the first solution.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemrec.session import stage

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed together. Each group wastes less than one sequence more than the whole would.
GROUP_PIECES = 1 << 16
#: Fillings of a sequence that are put in order of waste before they are tried.
FILLINGS = 6
#: Fillings tried in all, besides a multiple of the sequences needed.
SEARCH_STEPS, SEARCH_FACTOR = 20_000, 4
#: Distinct words whose ids a Python worker keeps.
CACHED_WORDS = 1_000_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SMALL_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\n", bytes(range(97, 123)) + b" ")


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space and case.

    Such a tokenizer treats what stands between spaces on its own, so the
    ids of a text are those of its words in a row, and each distinct word is
    encoded once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        plain, other = [], []
        for word in words:
            text = word.decode()
            (plain if text.isalpha() else other).append((word, text))
        for first in range(0, len(plain), 64):
            some = plain[first : first + 64]
            ids = self._encode([" ".join(text for _, text in some)])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self.known.update((word, part.tobytes()) for (word, _), part in zip(some, np.split(ids, ends)))
            else:
                other += some
        for (word, _), ids in zip(other, self._encode([text for _, text in other])):
            self.known[word] = ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [text.encode().translate(_SMALL_LETTERS).split(b" ") for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {b"": b""}
            new = set().union(*split) - self.known.keys()
        # A comma or full stop behind letters is a token of its own.
        parted = {word for word in new if word[-1:] in b".," and word[:-1].decode().isalpha()}
        stems = {word[:-1] for word in parted} | {word[-1:] for word in parted}
        self._learn(list((new - parted) | (stems - self.known.keys())))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in parted)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids): the ids of each text and an
    end id, whole if they fit a sequence and else cut into full pieces with
    a shorter last one. A null text is empty and leaves the end id alone.
    Every input row is kept, repeated ones and those without doc_id too."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows = []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        some = ids[at : at + 4 * max_tokens]
                        rows.append((doc_id, piece, at // 4, len(some) // 4, some))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of lengths: each length, largest first, goes where least room is left."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(room, (length, -1))
        if at == len(room):
            bins.append([length])
            left = capacity - length, len(bins) - 1
        else:
            free, number = room.pop(at)
            bins[number].append(length)
            left = free - length, number
        if left[0]:
            insort(room, left)
    return bins


class Stock:
    """Lengths still to be packed, with their counts."""

    def __init__(self, lengths: list[int]):
        self.counts: dict[int, int] = defaultdict(int)
        for length in lengths:
            self.counts[length] += 1
        self.sizes = sorted(self.counts)

    def take(self, lengths: list[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.sizes[bisect_left(self.sizes, length)]

    def give_back(self, lengths: list[int]) -> None:
        for length in lengths:
            if not self.counts[length]:
                insort(self.sizes, length)
            self.counts[length] += 1

    def has_within(self, low: int, high: int, used: dict[int, int]) -> bool:
        """Whether a length above ``low`` and up to ``high`` is left besides those ``used``."""
        at = bisect_right(self.sizes, high) - 1
        while at >= 0 and self.sizes[at] > low:
            if self.counts[self.sizes[at]] > used.get(self.sizes[at], 0):
                return True
            at -= 1
        return False


def undominated_fillings(stock: Stock, capacity: int) -> Iterator[list[int] | None]:
    """Sets of lengths for the bin of the largest one left, one after another,
    beginning with the largest lengths that fit.

    A set is left out if another length still fits, or fits in place of a
    smaller member: a packing that uses the fuller set is no worse. None
    stands for a set left out, so that a caller can bound the search."""
    largest = stock.sizes[-1]
    used = {largest: 1}

    def fill(room: int, below: int) -> Iterator[list[int] | None]:
        full = True
        for at in range(min(below, bisect_right(stock.sizes, room)) - 1, -1, -1):
            length = stock.sizes[at]
            before = used.get(length, 0)
            for times in range(min(stock.counts[length] - before, room // length), 0, -1):
                full = False
                used[length] = before + times
                yield from fill(room - times * length, at)
            used[length] = before
        if full:
            members = [length for length, times in used.items() if times]
            dominated = stock.has_within(0, room, used) or any(stock.has_within(length, length + room, used) for length in members)
            yield None if dominated else [length for length in members for _ in range(used[length])]

    yield from fill(capacity - largest, len(stock.sizes))


def _fullest_first(fillings: Iterator[list[int] | None]) -> Iterator[list[int] | None]:
    """The same fillings, the first few of them from the least waste on."""
    yield from sorted(islice(fillings, FILLINGS), key=lambda filling: -sum(filling or [0]))
    yield from fillings


def bin_completion(lengths: list[int], capacity: int, steps: int | None = None) -> list[list[int]]:
    """Bins of lengths, as few as the search finds.

    Best-fit gives the first packing. Each bin then takes the largest length
    left and one of the undominated fillings around it, and a branch ends
    when its waste rules out a packing with fewer bins than the best one. A
    search that ends by itself has found the fewest; one that takes more than
    ``steps`` fillings returns the best packing so far."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = math.ceil(total / capacity)
    if len(best) == fewest:
        return best
    left = SEARCH_STEPS + SEARCH_FACTOR * len(best) if steps is None else steps
    stock, bins, waste = Stock(lengths), [], 0
    choices = [_fullest_first(undominated_fillings(stock, capacity))]
    while choices and left and len(best) > fewest:
        filling = next(choices[-1], False)
        if filling is None:
            left -= 1
            continue
        if filling:
            left -= 1
            stock.take(filling)
            bins.append(filling)
            waste += capacity - sum(filling)
            if stock.sizes and len(bins) + 1 < len(best) and waste <= (len(best) - 1) * capacity - total:
                choices.append(_fullest_first(undominated_fillings(stock, capacity)))
                continue
            if not stock.sizes and len(bins) < len(best):
                best = list(bins)
        else:
            choices.pop()
        if bins:
            stock.give_back(bins[-1])
            waste -= capacity - sum(bins.pop())
    return best


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset: where each of them lies.

    ``pieces`` is a stored table with a ``length`` of 1 to ``capacity`` in
    each row; its other columns are carried along. Sequences have no gaps."""
    groups = math.ceil(pieces.count() / group_pieces) or 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        waiting = defaultdict(list)
        for at, length in enumerate(rows["length"].tolist()):
            waiting[length].append(at)
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        for number, filling in enumerate(bin_completion(rows["length"].tolist(), capacity)):
            used = 0
            for length in filling:
                at = waiting[length].pop()
                sequence[at], offset[at] = key[0] << 32 | number, used
                used += length
        return rows.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with
    a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return pack_pieces(stage(docs.sparkSession, pieces, "pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file)
