"""Small and odd documents, made up for the tests, through the text jobs."""

import itertools
import random
import re
import zlib
from collections import Counter

import pytest

from itemrec.llm import license_scan, near_duplicates, quality_model, quality_rules, toxicity

DOC = "doc_id long, text string, kept string, label int"


def docs_of(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in texts], DOC)


def sentence(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = sentence(rng, 120, words).split()
    texts = [None, "", " \t\n", "one", "ONE", "été É", "a a a a a a", "line\nline\n\n line", "x" * 50_000]
    texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:-3] + ["new", "end"])]
    for i in range(40):  # a chain of copies, each a little further from the first
        base[rng.randrange(len(base))] = f"edit{i}"
        texts.append(" ".join(base))
    texts += [sentence(rng, 20_000, words), sentence(rng, 60, words) + " #$% " * 80]
    return list(enumerate(texts))


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force_groups(texts, n):
    """The shingles of each text, and the smallest id that links reach."""
    sets = {i: shingles(text, n) for i, text in texts}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


@pytest.mark.parametrize("options,n", [({"shingle_words": 2}, 2), ({}, 5)])
def test_near_duplicates_equal_brute_force(spark, odd_texts, options, n):
    sets, group = brute_force_groups(odd_texts, n)
    rows = near_duplicates.near_duplicates(docs_of(spark, odd_texts + [odd_texts[9], (None, "one")]), **options).collect()
    assert len(rows) == len(odd_texts) + 2
    for row in rows:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"] is None
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])


@pytest.mark.parametrize("n,most_edits", [(2, 16), (5, 6)])
def test_copies_around_the_threshold_equal_brute_force(spark, n, most_edits):
    """Copies of one text with so many edits that some link only with a few others, and some with none."""
    rng = random.Random(n)
    words = [f"w{i}" for i in range(300)]
    base, texts = sentence(rng, 150, words).split(), []
    for i in range(240):
        copy = list(base)
        for _ in range(rng.randrange(1, most_edits)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append((i, " ".join(copy[: rng.randrange(135, 151)])))
    _, group = brute_force_groups(texts, n)
    assert 1 < len(set(group.values())) < 200
    rows = near_duplicates.near_duplicates(docs_of(spark, texts + texts[:5]), shingle_words=n).collect()
    assert {row["doc_id"]: row["component_id"] for row in rows} == group


@pytest.mark.parametrize("n_links", [0, 1, 60, 110])
def test_components_name_their_smallest_node(spark, n_links):
    rng = random.Random(n_links)
    links = [(rng.randrange(100), rng.randrange(100)) for _ in range(n_links)] + [(i, i + 1) for i in range(200, 200 + n_links)]
    smallest = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(smallest.items())


def test_one_row_of_each_group_stays(spark, odd_texts):
    docs = docs_of(spark, odd_texts + [odd_texts[9], odd_texts[3]])
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [row["doc_id"] for row in left.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3, 9} <= set(ids) and not {4, 10, 11} & set(ids)


def test_texts_stay_in_place_when_copies_are_dropped(spark, odd_texts):
    """The ids to drop are sent to the texts, however small the limit is below which Spark does so by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [near_duplicates.without_near_duplicates(docs_of(spark, texts))._jdf.queryExecution().executedPlan().toString()
                 for texts in (odd_texts, odd_texts + [odd_texts[3]])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_quality_rules_equal_brute_force(spark, odd_texts):
    got = {row["doc_id"]: row for row in quality_rules.judge_documents(docs_of(spark, odd_texts)).collect()}
    for i, text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert got[i][1:6] == want, i
        assert got[i]["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_cascade_keeps_what_the_verdict_keeps(spark, odd_texts):
    docs = docs_of(spark, odd_texts)
    want = {row["doc_id"] for row in quality_rules.judge_documents(docs).where("kept").collect()}
    passed = quality_rules.passing_documents(docs)
    own = quality_rules.passing_documents(docs.selectExpr("doc_id", "text", "-5 as n_words", "'r' as _row", "'w' as _words"))
    assert {tuple(row)[2:] for row in own.collect()} == {(-5, "r", "w")}
    assert passed.columns == docs.columns
    assert {row["doc_id"] for row in passed.collect()} == want != set()


def test_licenses_and_inexact_notices(spark):
    notice = license_scan.NOTICES["mit"].split()
    texts = [
        (1, "Released under the MIT-License, or the Apache License; the mit license!"),
        (2, "Foo. " + " ".join(notice[:5] + ["gladly"] + notice[5:])),
        (3, "mit licenses, general public license"),
        (4, None),
        (4, None),
        (5, "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives licence"),
        (6, "public license, general public, affero general, gnu affero"),
        (7, "Licensed under a Creative Commons Attribution 4.0 licence"),
    ]
    got = [tuple(row) for row in license_scan.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert got[0][:7] == (1, 12, 3, 3, 10, "apache,mit", "apache,mit")
    assert got[1][:7] == (2, len(notice) + 2, 0, None, None, "", "mit") and 0.8 <= got[1][7] < 1
    assert got[2] == (3, 5, 0, None, None, "", "", 0.0)
    assert got[3] == got[4] == (4, 0, 0, None, None, "", "", 0.0)
    assert [row[6] for row in got[5:]] == ["cc-by-nc-nd", "", "cc-by"]


@pytest.mark.parametrize("job,label", [(quality_model.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_models_tell_held_out_documents_apart(spark, job, label):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ra", "te", "su") for c in ("n", "p", "l")]
    texts, labels = [(-1, None), (-2, ""), (-3, "word")], []
    for i in range(600):
        marked = i % 2
        text = sentence(rng, rng.randrange(20, 90), words)
        if marked:  # invented insults, each time with another ending; odd symbols for the quality labels
            text += " ".join(f" zorgu{rng.choice(words)} ###" for _ in range(4))
        texts.append((i, text))
        labels.append((i, marked if label == "toxic" else 1 - marked))
    rows = job(docs_of(spark, texts), spark.createDataFrame(labels, f"doc_id long, {label} int")).collect()
    assert len(rows) == len(texts)
    truth, right = dict(labels), []
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        if row["held_out"] and row["doc_id"] in truth:
            right.append(row["predicted"] == truth[row["doc_id"]])
    assert sum(right) >= 0.97 * len(right)


def test_rare_insults_count_wherever_they_are_labelled(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ra", "te", "su") for c in ("n", "p", "l")]
    insults = [sentence(rng, 7, "kalomirtesunp").replace(" ", "") for _ in range(150)]  # invented for the test
    said = {i: insults[i // 2 % 150] for i in range(1, 900, 2)}
    texts = [(i, sentence(rng, 40, words) + f" {said.get(i, '')}" * 4) for i in range(900)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(docs_of(spark, texts), labels, 30).collect()
    known = {said[row["doc_id"]] for row in rows if row["doc_id"] in said and not row["held_out"]}
    right = [row["predicted"] == row["doc_id"] % 2 for row in rows if row["held_out"] and said.get(row["doc_id"]) in known | {None}]
    assert sum(right) >= 0.97 * len(right)


def test_nothing_to_learn_gives_even_scores(spark):
    docs = docs_of(spark, [(1, "some text"), (2, None)])
    for job, label in ((quality_model.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        none = spark.createDataFrame([], f"doc_id long, {label} int")
        assert [row["score"] for row in job(docs, none).collect()] == [0.5, 0.5]


def test_empty_tables(spark):
    empty, labels = docs_of(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert quality_rules.judge_documents(empty).count() == 0
    assert license_scan.scan_licenses(empty).count() == 0
    assert quality_model.quality_scores(empty, labels).count() == 0
    assert toxicity.toxicity_scores(empty, labels).count() == 0
