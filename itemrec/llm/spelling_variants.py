"""Spelling variants: words that differ in one letter from a commoner word.

Every word is a path through a tree of prefixes and, read backwards, through
a tree of suffixes. A node's number is a hash of its path, so each task
numbers nodes alone and all agree. Leaving out a letter, or parting the word
between two letters, leaves a pair of numbers: the node before and the node
behind. Two words differ by one replaced letter exactly if they share a pair
with a letter left out, and by one inserted letter exactly if such a pair of
the longer word is where the shorter one can be parted. So two joins on pairs
of numbers find all near words, and no word is compared with the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemrec.session import stage

#: Letters of words: ASCII and the letter block of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
MIN_CHARS, MIN_COUNT = 5, 3
#: A word is a variant if a near word is at least so many times as common.
COMMONER = 2
#: Longer texts are read in parts of about this many characters; distinct words that a task counts at once.
PART_CHARS, COUNTED_WORDS = 1 << 20, 1 << 19

_BETWEEN = re.compile(f"[^{LETTERS}]")
_SMALL_LETTERS = {upper: upper + 32 for upper in range(65, 91)}


def text_parts(text: str) -> Iterator[str]:
    """The text in parts, with A-Z in lower case, cut only between words."""
    start = 0
    while start < len(text):
        cut = _BETWEEN.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end].translate(_SMALL_LETTERS)
        start = end


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): how often each longest run of letters occurs, for words
    of at least ``min_chars`` letters and ``min_count`` occurrences in all
    texts together. A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= min_chars}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for part in text_parts(text.as_py() or ""):
                    counts.update(RUN.findall(part))
                    if len(counts) > COUNTED_WORDS:
                        yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _node_pairs(from_place: int, behind: int) -> Column:
    """Per place from ``from_place`` to the word's length, the numbers of the
    nodes before it and ``behind`` letters after it."""

    def pair(place: Column) -> Column:
        return F.struct(
            F.xxhash64(F.substring("word", F.lit(1), place - from_place)).alias("prefix_node"),
            F.xxhash64(F.substring("word", place - from_place + behind + 1, F.length("word"))).alias("suffix_node"),
            # Leaving out either of two equal neighbours is the same; the first one counts.
            ((place == 1) | (F.substring("word", place, F.lit(1)) != F.substring("word", place - 1, F.lit(1)))).alias("run_start"),
        )

    return F.inline(F.transform(F.sequence(F.lit(from_place), F.length("word")), pair))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, near, near_n) for every two of the ``words`` (word, n)
    that differ by exactly one inserted, deleted or replaced letter, in both
    directions. ``words`` is a stored table with distinct words."""
    nodes = ["prefix_node", "suffix_node"]
    left_out = words.select("word", "n", _node_pairs(1, 1))
    parted = words.select("word", "n", _node_pairs(0, 0)).drop("run_start")
    # A stored table of words looks small enough to broadcast, but each word has as many rows here as letters.
    other = left_out.withColumnsRenamed({"word": "near", "n": "near_n"}).hint("merge")
    columns = ["word", "n", "near", "near_n"]
    replaced = left_out.join(other, nodes).where("word <> near").select(columns)
    inserted = parted.join(other.where("run_start").hint("merge"), nodes).select(columns)
    deleted = inserted.select("near", "near_n", "word", "n")
    # Equal numbers are checked on the words themselves.
    return replaced.union(inserted).union(deleted).where(F.levenshtein("word", "near") == 1)


def follow_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where ``forms`` (word, form) lead in the end. Each
    round doubles the distance covered, and as every form is commoner than
    its word, chains are short."""
    spark = forms.sparkSession
    paths = stage(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(spark, paths.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if longer.where("further is not null").isEmpty():
            return paths
        paths = longer.select("word", "root")


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of the ``text`` column, each with the commoner word it is a
    variant of.

    Returns word, form (its near word with the most occurrences, ties to the
    smaller in code-point order, if it is at least twice as common; else
    null), root (where following forms ends; the word itself without a form),
    n, n_near (near words) and form_n. Only A-Z are lower-cased. Null and
    empty texts add nothing, repeated rows count each time, other columns are
    ignored, and a table without words gives no rows."""
    spark = docs.sparkSession
    words = stage(spark, count_words(docs, min_chars, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= COMMONER * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    forms = stage(spark, forms, "forms")
    return forms.join(follow_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

