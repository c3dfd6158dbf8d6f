"""Quality rules for documents, as a cascade of Spark expressions.

A document is kept if it breaks no rule, whatever the order, so the order
only decides how much work a rejected document costs. It is measured: each
rule runs over a small sample, and the rule that rejects most per second
comes first. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.session import stage

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_DOCUMENTS = 400
#: A text of 2 GB, Spark's limit, has fewer than 2**30 words.
PLACE_BITS = 30

#: Rejecting conditions over the measures below; a null one rejects nothing.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words + 10",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
    "shouting": "2 * n_exclamations > n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")
BASE_RULES = ("few_words", "repeated_words")


def _without(text: Column, chars: str, instead: str = "") -> Column:
    """Plain replacements search bytes, several times faster than a pattern."""
    return reduce(lambda column, char: F.replace(column, F.lit(char), F.lit(instead)), chars, text)


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in a three-word window found twice or more.

    Sorting numbers made of a window's hash and place brings equal windows
    together cheaply. The few that share the leading bits with a neighbour are
    sorted again by their whole hash. Each repeated window, in text order,
    then adds the words that the one before left out."""

    def same_hash(i: Column, window: Column) -> Column:
        return F.get("_windows", i)["hash"].eqNullSafe(window["hash"])

    def window_hash(i: Column) -> Column:
        return F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))

    numbered = F.transform("_words", lambda _, i: F.shiftleft(window_hash(i), PLACE_BITS).bitwiseOR(i))
    place = F.lit((1 << PLACE_BITS) - 1)
    likely = F.filter(
        "_numbered",
        lambda n, i: (F.get("_numbered", i + 1).bitwiseXOR(n) <= place) | (F.get("_numbered", i - 1).bitwiseXOR(n) <= place),
    )
    places = F.filter(F.transform(likely, lambda n: n.bitwiseAND(place).cast("int")), lambda at: at < F.size("_words") - 2)
    windows = F.transform(places, lambda at: F.struct(window_hash(at).alias("hash"), at.alias("at")))
    repeated = F.filter("_windows", lambda w, i: same_hash(i + 1, w) | same_hash(i - 1, w))
    added = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3))))
    return (
        docs.withColumn("_numbered", F.sort_array(numbered))
        .withColumn("_windows", F.sort_array(windows))
        .withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["at"])))
        .withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n))
        .drop("_numbered", "_windows", "_repeated")
    )


def measure_documents(docs: DataFrame, measures: set[str] | None = None) -> DataFrame:
    """``docs`` with the counts that the rules use, or only those named.

    A null text has no words, lines or symbols. Columns of ``docs`` with the
    name of a measure are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = {
        "word_chars": F.length(F.replace("_spaced", F.lit(" "), F.lit(""))),
        "n_symbols": F.length(text) - F.length(_without(text, SYMBOLS)),
        "n_exclamations": F.length(text) - F.length(_without(text, "!")),
        "n_words": F.size("_words"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    wanted = measures or set(MEASURES)
    docs = docs.withColumns({"_spaced": _without(text, WHITE_SPACE[1:], " "), "_lines": lines})
    docs = docs.withColumn("_words", F.array_remove(F.split("_spaced", " "), ""))
    docs = docs.withColumns({name: count.cast("long") for name, count in counts.items() if name in wanted})
    if "n_repeat_words" in wanted:
        docs = _with_repeated_words(docs)
    return docs.drop("_spaced", "_lines", "_words")


def _measures_of(condition: str) -> set[str]:
    return {name for name in MEASURES if name in condition.split()}


def order_rules(docs: DataFrame, rules: dict[str, str] = RULES, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names, first the one that rejects most documents per second of
    its own work. Whichever documents Spark returns first serve as sample."""
    sample = stage(docs.sparkSession, docs.select("text").limit(sample_documents), "sample")
    value = {}
    for name, condition in rules.items():
        rejected = measure_documents(sample, _measures_of(condition)).agg(F.count_if(F.expr(condition)))
        took = []
        for _ in range(2):  # the first run also compiles
            start = time.perf_counter()
            n = rejected.first()[0]
            took.append(time.perf_counter() - start)
        value[name] = n / min(took)
    return sorted(rules, key=value.get, reverse=True)


def passing_documents(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The rows of ``docs`` (text, ...) that break no rule, with all their
    columns, whatever their names. Each rule sees only what the cheaper ones
    before it left. A null or empty text has no words and is dropped by the
    base rules; repeated rows are judged alike."""
    columns = docs.columns
    # Names of their own keep the given columns apart from the measures.
    docs = docs.toDF(*(name if name == "text" else f"_given_{i}" for i, name in enumerate(columns)))
    given = docs.columns
    for name in order_rules(docs, rules):
        # Spark would write the measures out inside a filter that it can push
        # below them, and count words again for every word. It moves no filter
        # past a row number that the filter uses.
        measured = measure_documents(docs, _measures_of(rules[name])).withColumn("_row", F.monotonically_increasing_id())
        docs = measured.where((F.col("_row") >= 0) & ~F.coalesce(F.expr(rules[name]), F.lit(False))).select(*given)
    return docs.toDF(*columns)


def judge_documents(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Rows (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept), one for each row of ``docs``. A null
    or empty text has 0 in every count and fails the base rules."""
    cascade = [~F.coalesce(F.expr(rules[name]), F.lit(False)) for name in order_rules(docs, rules) if name not in BASE_RULES]
    # Stored, so that no filter on the result moves below the counts.
    measured = stage(docs.sparkSession, measure_documents(docs.select("doc_id", "text")).drop("text"), "measures")
    base_failed = reduce(Column.__or__, [F.expr(rules[name]) for name in BASE_RULES])
    return measured.withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        reduce(Column.__and__, cascade, ~F.col("base_failed")).alias("kept"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
