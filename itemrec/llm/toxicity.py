"""Toxic text by class-conditional Kneser-Ney models of spelling.

Each class, toxic and ordinary, has a model of how words go on after up to
six bytes, counted over all its labelled documents that are not held out.
Both back off to one distribution, made of continuation counts over all
documents, labelled or not, so a rare expression is judged by its seen beginning and
an unknown one weighs nothing. Inflected and compound forms are recognised
by the part they share. A document is scored by how much better the toxic
model explains it per word, over the whole text and in its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.llm.joins import sent
from itemrec.llm.labels import is_held_out, known_labels, training_labels
from itemrec.llm.text_arrays import find_words, hash_words, sum_rows, text_blocks
from itemrec.session import stage

#: Documents of each class, out of a fifth of all, by which the two measures are weighed.
CLASS_DOCUMENTS = 5000
#: Words of a passage, and the log-likelihood ratio from which on a word counts there.
PASSAGE_WORDS, EVIDENCE = 32, 5.0
GRAM_BYTES = 7
#: Distinct grams that a task holds before it hands on their counts.
HELD_GRAMS = 1_000_000
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
_LOWER[0] = 1
#: ASCII characters other than letters and digits stand between words.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Spelling(NamedTuple):
    """What a gram adds to the log-likelihood ratio of its word: by the whole
    gram where that was seen, else by its context."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every word, and a space for its end, with the bytes of
    the word before it, up to seven in all and packed into a number; the
    word begins with a space. Second, where the grams of each word begin."""
    sizes = ends - starts + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    text = np.full(first[-1], 32, np.int64)
    inner = at < np.repeat(sizes - 1, sizes)
    text[inner] = _LOWER[data[(np.repeat(starts, sizes) + at)[inner]]]
    grams = text.copy()
    for back in range(1, GRAM_BYTES):
        earlier = np.full(len(text), 32, np.int64)
        earlier[back:] = text[:-back] if len(text) > back else earlier[back:]
        earlier = np.where(at >= back, earlier, np.where(at == back - 1, 32, 0))
        grams |= earlier << (8 * back)
    return grams, first


def _without_first(grams: np.ndarray) -> np.ndarray:
    size = sum((grams >= 1 << 8 * i).astype(np.int64) for i in range(1, GRAM_BYTES))
    return grams & ((np.int64(1) << 8 * size) - 1)


def _group(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return [distinct, *(np.bincount(at, value, len(distinct)) for value in values)]


def backoff_chances(grams: np.ndarray) -> np.ndarray:
    """The chance of each gram's last byte after the rest of the gram, from
    the number of different bytes that stand before it (Kneser-Ney)."""
    shorter = _without_first(grams)
    distinct, at, types = np.unique(shorter, return_inverse=True, return_counts=True)
    context, inside = np.unique(distinct >> 8, return_inverse=True)
    total = np.bincount(inside, types)
    followers = np.bincount(inside)
    discount = 0.75
    if (distinct < 256).all():
        below = np.full(len(distinct), 1 / 256)
    else:
        below = np.where(distinct < 256, 1 / 256, backoff_chances(distinct))
    chance = (types - discount) / total[inside] + discount * followers[inside] / total[inside] * below
    return chance[at]


def fit_spelling(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> Spelling:
    """``grams`` are distinct; the others count them in each class. Grams
    that no class has only shape the shared distribution: their ratio is that
    of their context, so they are left out of the result."""
    labelled = ordinary + toxic > 0
    shared = backoff_chances(grams)[labelled]
    grams, ordinary, toxic = grams[labelled], ordinary[labelled], toxic[labelled]
    contexts, at = np.unique(grams >> 8, return_inverse=True)
    seen, unseen = [], []
    for counts in (ordinary, toxic):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total, followers = np.bincount(at, counts), np.bincount(at, counts > 0)
        left = np.where(total > 0, discount * followers / np.maximum(total, 1), 1.0)
        seen.append(np.maximum(counts - discount, 0) / np.maximum(total, 1)[at] + left[at] * shared)
        unseen.append(left)
    return Spelling(grams, np.log(seen[1] / seen[0]), contexts, np.log(unseen[1] / unseen[0]))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def measure_texts(column: pa.Array, spelling: Spelling) -> np.ndarray:
    """For each text the mean log-likelihood ratio of its words, and the same
    of its worst passage for words with clear evidence alone, so that many
    odd but harmless words don't add up. Texts without words have 0 in both."""
    measures = []
    for block in text_blocks(column, 4 << 20):
        words = find_words(block, _SEPARATORS)
        if not len(words.starts):
            measures.append(np.zeros((len(block.offsets) - 1, 2)))
            continue
        _, some, kind = np.unique(hash_words(block, words), return_index=True, return_inverse=True)
        grams, first = word_grams(block.data, words.starts[some], words.ends[some])
        known, ratio = _look_up(spelling.grams, spelling.gram_ratio, grams)
        rest = np.flatnonzero(~known)
        context, by_context = _look_up(spelling.contexts, spelling.context_ratio, grams[rest] >> 8)
        ratio[rest] = np.where(context, by_context, 0)
        ratio = np.add.reduceat(ratio, first[:-1])[kind]
        counts = np.diff(words.rows)
        mean = sum_rows(ratio, words.rows) / np.maximum(counts, 1)
        sums = np.concatenate([[0], np.cumsum(np.maximum(ratio - EVIDENCE, 0))])
        row_end = np.repeat(words.rows[1:], counts)
        passage = sums[np.minimum(np.arange(len(ratio)) + PASSAGE_WORDS, row_end)] - sums[:-1]
        worst = np.zeros(len(counts))
        worst[counts > 0] = np.maximum.reduceat(passage, words.rows[:-1][counts > 0]) / PASSAGE_WORDS
        measures.append(np.column_stack([mean, worst]))
    return np.concatenate(measures) if measures else np.zeros((0, 2))


def fit_weights(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on the two measures, both classes weighing the same."""
    x = np.column_stack([measures, np.ones(len(measures))])
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights = np.zeros(3)
    ridge = np.diag([1e-4, 1e-4, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (toxic - p)) - ridge @ weights
        weights += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


#: What a document's grams count for; those of unlabelled documents, kind 0, only have to be known.
KINDS = ["ordinary", "toxic", "weighed_ordinary", "weighed_toxic"]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []

    def merged() -> list[np.ndarray]:
        return _group(*(np.concatenate(column) for column in zip(*held)))

    def rows(distinct: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(distinct), *(pa.array(n.astype(np.int64)) for n in counts)], names=["gram", *KINDS])

    for batch in batches:
        kinds = batch.column("kind").to_numpy()
        row = 0
        for block in text_blocks(batch.column("text"), 4 << 20):
            words = find_words(block, _SEPARATORS)
            _, some, word = np.unique(hash_words(block, words), return_index=True, return_inverse=True)
            grams, first = word_grams(block.data, words.starts[some], words.ends[some])
            n = len(block.offsets) - 1
            kind = np.repeat(kinds[row : row + n], np.diff(words.rows))
            times = np.bincount(word * 5 + kind, minlength=5 * len(some)).reshape(-1, 5)
            held.append(_group(grams, *np.repeat(times[:, 1:], np.diff(first), axis=0).T))
            row += n
            if sum(len(part[0]) for part in held) > 2 * HELD_GRAMS:
                held = [merged()]
                if len(held[0][0]) > HELD_GRAMS:
                    yield rows(*held.pop())
    if held:
        yield rows(*merged())


def count_grams(texts: DataFrame, known: DataFrame, weighed: DataFrame) -> pa.Table:
    """Every gram of ``texts``, in order, with its counts in the documents of
    each KIND: ``known`` (doc_id, label) has the labels, and ``weighed`` the
    part of them by which measures are weighed."""
    kinds = known.join(F.broadcast(weighed.select("doc_id", F.lit(2).alias("more"))), "doc_id", "left").select(
        "doc_id", (1 + F.col("label") + F.coalesce("more", F.lit(0))).alias("kind")
    )
    kinds = sent(stage(texts.sparkSession, kinds, "kinds"))
    labelled = texts.join(kinds, "doc_id", "left").select("text", F.coalesce("kind", F.lit(0)).alias("kind"))
    grams = labelled.mapInArrow(_count_grams, ", ".join(["gram long", *(f"{kind} long" for kind in KINDS)]))
    return grams.groupBy("gram").agg(*(F.sum(kind).alias(kind) for kind in KINDS)).toArrow().sort_by("gram")


def toxicity_scores(docs: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` (doc_id, toxic) says which documents to learn from: all that
    are not held out. At most ``class_documents`` of each class weigh the two
    measures, which for that are taken without these documents' own counts. Texts without
    words score like a text that neither model prefers. If a class has no
    labelled text, nothing can be learnt and every score is 0.5. A row
    without doc_id is scored too and counts as not held out."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Bounded by class_documents, so small enough to send to every task.
    to_weigh = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(5)), F.lit(5)) == 0
    weighed = training_labels(labels.where(to_weigh), "toxic", class_documents)
    counts = count_grams(texts, known_labels(labels, "toxic"), weighed)
    grams, ordinary, toxic, weighed_ordinary, weighed_toxic = (column.to_numpy() for column in counts.columns)
    model = None
    if (ordinary + weighed_ordinary).any() and (toxic + weighed_toxic).any():
        others = spark.sparkContext.broadcast(fit_spelling(grams, ordinary, toxic))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mean, worst = measure_texts(batch.column("text"), others.value).T
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(mean), pa.array(worst)], names=["label", "mean", "worst"])

        measured = texts.join(F.broadcast(weighed), "doc_id").select("text", "label").mapInArrow(measure, "label int, mean double, worst double").toPandas()
        weights = fit_weights(measured[["mean", "worst"]].to_numpy(), measured["label"].to_numpy())
        spelling = fit_spelling(grams, ordinary + weighed_ordinary, toxic + weighed_toxic)
        model = spark.sparkContext.broadcast(spelling), weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model:
                logit = measure_texts(batch.column("text"), model[0].value) @ model[1][:2] + model[1][2]
                scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
