"""SimHash groups, spelling variants and the conversation tree against
brute-force versions. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from itemrec.llm import prefix_trie, simhash, spelling_variants
from itemrec.session import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = {upper: upper + 32 for upper in range(65, 91)}


def expected_fingerprint(text):
    words = WORD.findall((text or "").translate(SMALL))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [4, simhash.TILE])
def test_simhash_groups_equal_brute_force(spark, tile):
    rng = random.Random(2)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", "  \t", "one", "ONE two", "É\x1cé x y", "word " * 5000]
    for _ in range(60):  # near copies, each a little further from the first
        base[rng.randrange(len(base))] = f"edit{rng.randrange(99)}"
        texts.append(" ".join(base))
    rows = [(i + 3, text, "clash") for i, text in enumerate(texts)] + [(1, texts[20], "copy"), (1, texts[20], "copy"), (None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs, tile=tile).collect()]

    group = {i: i for i, _, _ in rows if i is not None}
    prints = [(i, expected_fingerprint(text)) for i, text, _ in rows]
    for _ in rows:
        for i, a in prints:
            for j, b in prints:
                if None not in (i, j) and (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    want = [(i, f"{p:016x}", group.get(i)) for i, p in prints]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({g for _, _, g in got}) < len(rows)


def test_fingerprints_of_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PART_BYTES", 50)
    assert simhash.fingerprint(text.encode()) == whole == expected_fingerprint(text)


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["colour", "color", "aaaab", "aaab", "aaaaab", "straße", "strasse", "übung", "ubung", "planet", "plant", "plants", "planets", "Grüße", "grübe"]
    words = [w for stem in stems for w in [stem] * rng.randrange(1, 40)]
    words += ["".join(rng.choice("ab") for _ in range(rng.randrange(4, 8))) for _ in range(900)]
    rng.shuffle(words)
    texts = [None, "", "123 ..."] + [", ".join(words[i : i + 50]).upper() if i % 100 else "-".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    got = {r["word"]: tuple(r) for r in spelling_variants.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}

    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(SMALL)))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    forms, n_near = {}, {}
    for word, n in known.items():
        others = [other for other in known if near(word, other)]
        best = min(others, key=lambda other: (-known[other], other), default=None)
        forms[word] = best if best and known[best] >= 2 * n else None
        n_near[word] = len(others)
    assert any(forms.values()) and len(got) == len(known)
    for word, n in known.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word] == (word, forms[word], root, n, n_near[word], known.get(forms[word]))


def expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("block_turns", [2, prefix_trie.BLOCK_TURNS])
def test_prefix_trie_equals_brute_force(spark, block_turns):
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["one two", "three", None])) for conv in range(2, 60) for turn in range(rng.randrange(1, 7))]
    rows += [(60, None, "user", "first, without number"), (60, 1, "b", "x"), (60, 1, "a", "y"), (60, 1, "a", "y"), (None, 0, "user", "left out")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("words", F.lit("clash"))
    named = spark.createDataFrame([(1,), (60,), (60,), (None,)], "conv_id long")
    conversations = {1: ()}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations[conv] = (*conversations.get(conv, ()), (role or "", text or ""))
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, named, block_turns).collect()]
    assert sorted(got, key=repr) == sorted(expected_nodes(conversations), key=repr)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert simhash.simhash_groups(docs).count() == 0
    assert spelling_variants.spelling_variants(docs).count() == 0
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_nodes_of_words_are_not_broadcast(spark):
    words = stage(spark, spark.createDataFrame([("garden", 9), ("gardn", 3)], "word string, n long"), "words")
    near = spelling_variants.near_words(words)
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
    assert {r[0] for r in near.collect()} == {"garden", "gardn"}
