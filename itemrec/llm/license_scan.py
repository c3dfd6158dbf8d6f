"""License notices in texts by diagonal voting, in Spark's own functions.

Every pair of neighbouring words of every text is joined to the places where
license templates have the same pair. Pairs of one quotation lie on one
diagonal: place in the text less place in the template. Votes are summed by
diagonal; near diagonals are merged, which bridges added and missing words;
and a merged span counts if it covers enough of the template in its order and
is not much longer. Of notices that begin at one word the best match counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from itemrec.session import stage

#: Names of licenses as they are written out; every place counts, if complete.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
#: Sentences from well-known license notices; these may be quoted inexactly.
NOTICES = {
    "agpl": "gnu affero general public license",
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by": "licensed under a creative commons attribution",
    "gpl": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "gnu lesser general public license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl": "subject to the terms of the mozilla public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Licenses that go on where the plain attribution license ends, in both spellings.
ATTRIBUTION = [
    (f"cc-by-{code}", f"{NOTICES['cc-by']} {terms}")
    for code, written in {
        "nc": ["noncommercial", "non commercial"],
        "nc-nd": ["noncommercial noderivatives", "non commercial no derivatives"],
        "nc-sa": ["noncommercial sharealike", "non commercial share alike"],
        "nd": ["noderivatives", "no derivatives"],
        "sa": ["sharealike", "share alike"],
    }.items()
    for terms in written
]
#: Pairs of these alone are everywhere and say nothing.
COMMON_WORDS = "a and any are for in is it of or that the this to use with you".split()
#: Words that may be added or missing between parts of a notice, and the share of its pairs that must be found.
DRIFT, COVERAGE = 3, 0.8
#: Words of a quoted notice for each word of the template, at most.
STRETCH = 1.5

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pair_hash(word: Column, next_word: Column) -> Column:
    return F.xxhash64(word, next_word)


def template_pairs(spark: SparkSession) -> DataFrame:
    """Rows (pair, template, at): where each template has which word pair.
    A row with a null template answers the mark at the end of each text."""
    rows = []
    for exact, templates in ((True, PHRASES.items()), (False, [*NOTICES.items(), *ATTRIBUTION])):
        for number, (label, text) in enumerate(templates):
            words = text.split()
            pairs = [i for i in range(len(words) - 1) if exact or not {words[i], words[i + 1]} <= set(COMMON_WORDS)]
            template = F.struct(F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(len(pairs)).alias("pairs"), F.lit(len(words)).alias("words"), F.lit(number).alias("number"))
            rows += [F.struct(_pair_hash(F.lit(words[i]), F.lit(words[i + 1])).alias("pair"), template.alias("template"), F.lit(i).alias("at")) for i in pairs]
    empty = F.lit(None)
    end = F.struct(F.lit(0).cast("long").alias("pair"), empty.cast("struct<label:string,exact:boolean,pairs:int,words:int,number:int>").alias("template"), F.lit(0).alias("at"))
    return spark.range(1).select(F.inline(F.array(end, *rows)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score), one for each row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the first and last word at which one begins, null if
    there is none. ``labels`` adds the licenses whose notices were found, and
    ``score`` is the largest share of a template that was. A null text is
    empty. Rows that share a doc_id share their places."""
    spark = docs.sparkSession
    words = docs.select("doc_id", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "").alias("words"))
    pairs = F.transform("words", lambda word, i: _pair_hash(word, F.get("words", i + 1)))
    marked = words.select("doc_id", F.posexplode(F.concat(pairs, F.array(F.lit(0).cast("long")))).alias("place", "pair"))
    # The templates are constants of this module, so their size is fixed.
    found = stage(spark, marked.join(F.broadcast(template_pairs(spark)), "pair").select("doc_id", "place", "template", "at"), "votes")

    votes = (
        found.where("template is not null")
        .distinct()
        .groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("covered"))
    )
    exact = votes.where("template.exact and size(covered) = template.pairs").select(
        "doc_id", "template.label", F.col("diagonal").alias("start"), F.lit(1.0).alias("share")
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    covered = F.transform("covered", lambda at: F.struct(at.alias("at"), (at + F.col("diagonal")).alias("place")))
    quoted = F.filter("quoted", lambda q, i: F.coalesce(F.get("quoted", i - 1)["place"] < q["place"], F.lit(True)))
    length = F.array_max(F.transform("quoted", lambda q: q["place"])) - F.array_min(F.transform("quoted", lambda q: q["place"])) + 2
    best = Window.partitionBy("doc_id", "start").orderBy(F.desc("n_found"), F.desc("share"), "template.number")
    notices = (
        votes.where("not template.exact")
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("doc_id", "template", "span")
        .agg(F.array_sort(F.flatten(F.collect_list(covered))).alias("quoted"), F.min("diagonal").alias("start"))
        .withColumn("n_found", F.size(F.array_distinct(F.transform(quoted, lambda q: q["at"]))))
        .withColumn("share", F.col("n_found") / F.col("template.pairs"))
        .where((F.col("share") >= COVERAGE) & (length <= STRETCH * F.col("template.words")))
        .withColumn("rank", F.row_number().over(best))
        .where("rank = 1")
        .select("doc_id", "template.label", F.lit(None).cast("int").alias("start"), "share")
    )

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    verdicts = exact.union(notices).groupBy("doc_id").agg(
        F.count("start").alias("n_base"),
        F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        joined(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    ends = found.where("template is null").select("doc_id", F.col("place").cast("long").alias("n_words"))
    return (
        ends.join(verdicts.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
        .drop("_doc_id")
        .na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
