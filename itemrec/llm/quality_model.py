"""Text quality by an additive model of single features and pairs of them.

Every feature is cut into bins, and the model is one table of weights over
the bins of each feature and of a few pairs. Boosting fills the tables: it
goes round the features again and again and each time adds a shallow tree,
fitted to what the others leave unexplained. A score is a sum of looked-up
weights, so each feature's part in it can be read from its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.llm.labels import is_held_out, training_labels
from itemrec.llm.text_arrays import find_words, hash_words, sum_rows, text_blocks

#: Documents of each label to learn from.
CLASS_DOCUMENTS = 10_000
BINS, PAIRS, CYCLES, PAIR_CYCLES, STEP = 24, 6, 120, 40, 0.15
THRESHOLD = 0.5

FEATURES = [
    "log_words", "word_bytes", "capitals", "digits", "stops", "symbols", "non_ascii",
    "line_words", "repeated_next", "distinct_words", "distinct_pairs", "letterless_words",
]

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES < 91)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def measure_texts(column: pa.Array) -> np.ndarray:
    """A row of FEATURES for each text; texts without words have 0 in all."""
    rows = []
    for block in text_blocks(column):
        words = find_words(block)
        hashes = hash_words(block, words)
        n = np.diff(words.rows)
        some, size = np.maximum(n, 1), np.maximum(np.diff(block.offsets), 1)

        def share(kind: np.ndarray) -> np.ndarray:
            return sum_rows(kind[block.data], block.offsets) / size

        row_start = np.zeros(len(hashes) + 1, bool)
        row_start[words.rows] = True
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & ~row_start[1:-1]
        following = np.append(hashes[1:], 0).astype(np.uint64)
        pairs = hashes * np.uint64(3) + following
        ranges = list(zip(words.rows[:-1].tolist(), words.rows[1:].tolist()))
        letters = np.concatenate([[0], np.cumsum(_LETTER[block.data] | _DIGIT[block.data])])
        rows.append(
            np.column_stack([
                np.log1p(n),
                sum_rows(words.ends - words.starts, words.rows) / some,
                share(_CAPITAL), share(_DIGIT), share(_STOP), share(_SYMBOL), share(_BYTES >= 128),
                n / (1 + sum_rows(block.data == 10, block.offsets)),
                sum_rows(again, words.rows) / some,
                np.array([len(np.unique(hashes[a:b])) for a, b in ranges]) / some,
                np.array([len(np.unique(pairs[a : b - 1])) for a, b in ranges]) / np.maximum(n - 1, 1),
                sum_rows(letters[words.ends] == letters[words.starts], words.rows) / some,
            ]) * (n > 0)[:, None]
        )
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


class AdditiveModel(NamedTuple):
    """``tables[i]`` holds the weights over the bins of ``terms[i]``, which
    names one feature or two."""

    cuts: list[np.ndarray]
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]
    start: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, x, "right") for cut, x in zip(self.cuts, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.start + sum(table[tuple(bins[:, f] for f in term)] for term, table in zip(self.terms, self.tables))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values over the bins of one feature: the best cut, and the best cut
    of either side."""

    def cut(low: int, high: int) -> int:
        s, w = np.cumsum(slope[low:high]), np.cumsum(weight[low:high])
        gain = s**2 / (w + 1) + (s[-1] - s) ** 2 / (w[-1] - w + 1)
        return low + 1 + int(np.argmax(gain[:-1])) if high - low > 1 else high

    middle = cut(0, len(slope))
    edges = sorted({0, cut(0, middle), middle, cut(middle, len(slope)) if middle < len(slope) else middle, len(slope)})
    return np.concatenate([np.full(b - a, _leaf(slope[a:b].sum(), weight[a:b].sum())) for a, b in zip(edges, edges[1:])])


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values over the bins of two features, by one cut of each, and the gain."""
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
    gain = np.zeros(slope.shape)
    quarters = []
    for x in (s, w):
        a = x[1:, 1:]
        quarters.append((a, x[1:, -1:] - a, x[-1:, 1:] - a, x[-1, -1] - x[1:, -1:] - x[-1:, 1:] + a))
    for part, size in zip(*quarters):
        gain += part**2 / (size + 1)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    tree = np.empty(slope.shape)
    sides = [(slice(None, i + 1), slice(None, j + 1)), (slice(None, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(None, j + 1)), (slice(i + 1, None), slice(j + 1, None))]
    for side in sides:
        tree[side] = _leaf(slope[side].sum(), weight[side].sum())
    return tree, float(gain[i, j] - s[-1, -1] ** 2 / (w[-1, -1] + 1))


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boosts the tables of all features, then those of the pairs that
    explain most of the rest. Both labels weigh the same in total."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T]
    model = AdditiveModel(cuts, [(f,) for f in range(len(cuts))], [np.zeros(len(cut) + 1) for cut in cuts], 0.0)
    bins = model.bins(features)
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    total = np.zeros(len(labels))

    def gradient(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        shape = [len(cuts[f]) + 1 for f in term]
        at = np.ravel_multi_index([bins[:, f] for f in term], shape)
        sums = (np.bincount(at, x, np.prod(shape)).reshape(shape) for x in (share * (labels - chance), share * chance * (1 - chance)))
        return tuple(sums)

    for _ in range(CYCLES):
        for term, table in zip(model.terms, model.tables):
            tree = STEP * shallow_tree(*gradient(term))
            table += tree
            total += tree[bins[:, term[0]]]
    gains = {pair: pair_tree(*gradient(pair))[1] for pair in combinations(range(len(cuts)), 2)}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    tables = [np.zeros([len(cuts[f]) + 1 for f in pair]) for pair in pairs]
    for _ in range(PAIR_CYCLES):
        for pair, table in zip(pairs, tables):
            tree = STEP * pair_tree(*gradient(pair))[0]
            table += tree
            total += tree[tuple(bins[:, f] for f in pair)]
    return model._replace(terms=model.terms + pairs, tables=model.tables + tables)


def fit_quality_model(docs: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> AdditiveModel | None:
    """Learns from at most ``class_documents`` labelled texts of each label,
    none of them held out; None if a label has no text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [pa.array(x) for x in measure_texts(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *features], names=["label", *FEATURES])

    # Bounded by class_documents, so small enough for every task and the driver.
    drawn = docs.select("doc_id", "text").join(F.broadcast(training_labels(labels, "quality", class_documents)), "doc_id")
    schema = ", ".join(["label int", *(f"{name} double" for name in FEATURES)])
    sample = drawn.select("label", "text").mapInArrow(measure, schema).toPandas().sort_values(["label", *FEATURES])
    if sample["label"].nunique() < 2:
        return None
    return fit_additive_model(sample[FEATURES].to_numpy(), sample["label"].to_numpy())


def _scores(model: AdditiveModel | None, column: pa.Array) -> np.ndarray:
    return model.score(measure_texts(column)) if model else np.full(len(column), 0.5)


def quality_scores(docs: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` (doc_id, quality) says what to learn. Null and empty texts
    have 0 in every feature and are scored by that. If a label has no text,
    nothing can be learnt and every score is 0.5. A row without doc_id is
    scored too and counts as not held out."""
    model = fit_quality_model(docs, labels, class_documents)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, examples: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.5, with their columns.

    The model learns from the labelled texts of ``examples``. Those should
    not be filtered by quality before, or few poor ones are left to learn
    from."""
    model = fit_quality_model(examples, labels, class_documents)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text")) >= THRESHOLD))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good training text."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
