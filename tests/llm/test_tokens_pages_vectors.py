"""Tokens, packing, pages, preferences and vectors, on rows made up for the tests."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemrec.llm import byte_bpe, html_extraction, nearest_neighbors, packing, preferences

TEXTS = [None, "", "Hello, world! it's 42.5 Été 你好", "a " * 9000, "tab\there\n\nnew  line ", "<|endoftext|> x", "İstanbul é", "no,space.between,words!!,", "q" * 9000]


def test_byte_tokens_round_trip_whole_texts(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    long = ("Some words, then more.\n\n  And 12 über " * 9000)[:-3]
    docs = spark.createDataFrame(list(enumerate([*TEXTS, long])), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_file), rank_file).collect()}
    whole = byte_bpe.load_encoding(rank_file)
    for i, text in enumerate([*TEXTS, long]):
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
        assert rows[i]["ids"] == whole.encode_ordinary(text or "")


def test_token_digests_of_long_white_space(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # The last text is more than the split pattern can search in one piece.
    texts = [None, "", "a" + " " * 200_000 + "b c", " \n" * 50_000, "x\n" * 60_000 + " y", "a" + " " * 2_000_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = byte_bpe.load_encoding(rank_file)
    for row in byte_bpe.digest_tokens(docs, rank_file).collect():
        text = texts[row["doc_id"]] or ""
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        ids = whole.encode_ordinary(text) if len(text) < 1_000_000 else [*whole.encode_ordinary("a"), *[220] * 1_999_999, *whole.encode_ordinary(" b")]
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([*enumerate(TEXTS), (1, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs, file).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted({tuple(r[1:5]) for r in rows if r["doc_id"] == i})
        cuts = range(0, len(ids), 4096)
        assert own == [(n, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for n, at in enumerate(cuts)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


def fewest_bins(lengths, capacity):
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[at]:
                place(at + 1, rooms[:i] + [room - lengths[at]] + rooms[i + 1 :])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_small_stocks_are_packed_into_the_fewest_bins():
    rng = random.Random(4)
    for _ in range(300):
        lengths = sorted((rng.randrange(1, 70) for _ in range(rng.randrange(0, 9))), reverse=True)
        assert len(packing.bin_completion(lengths, 100)) == fewest_bins(lengths, 100)
    assert len(packing.bin_completion([14, 13, 53, 23, 11, 26, 14, 44], 100)) == 2
    assert [10, 4, 3, 3] in packing.undominated_fillings(packing.Stock([10, 5, 4, 3, 3]), 20)


def test_bins_are_full_and_few():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 60) for _ in range(rng.randrange(0, 40))]
        bins = packing.bin_completion(lengths, 100)
        assert sorted(x for b in bins for x in b) == sorted(lengths)
        assert all(sum(b) <= 100 for b in bins) and len(bins) <= len(packing.best_fit(lengths, 100))
    assert len(packing.bin_completion([6, 5, 5, 4, 4, 3, 3] * 4, 10)) == math.ceil(4 * 30 / 10)


PAGE = (
    '<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><div id="main-menu"><a href="/">Home</a></div>'
    "<p>Site of the day</p><h1>Title {n}</h1><p>First   &amp; <b>bold</b>{n}<br>text<p>Second {n}&nbsp;end</p>"
    '<script>var a = "<p>no</p>";</script><!-- <p>no</p> --><div class="comments"><p>Nice {n}</p></div><footer>(c)</footer></body></html>'
)


def test_pages_lose_template_and_asides(spark):
    pages = [(n, f"http://a.example/{n}", PAGE.format(n=n)) for n in range(6)]
    pages += [(7, None, None), (8, "http://b.example", ""), (9, "http://c.example", "<article><p>Un<i>clos</i>ed <nav>x</nav> &lt;tail"), (9, "http://c.example", "plain < text")]
    rows = html_extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    texts = {r["page_id"]: r["text"] for r in rows if r["page_id"] < 9}
    for n in range(6):
        assert texts[n] == f"Title {n}\n\nFirst & bold{n} text\n\nSecond {n} end"
    assert texts[7] == texts[8] == ""
    assert sorted(r["text"] for r in rows if r["page_id"] == 9) == ["Unclosed\n\n<tail", "plain < text"]


def test_the_article_is_found_without_telling_tags_or_names():
    prose = "some words of the text " * 12
    pages = [
        f"<html><body><div><ul><li><a href='/{n}'>to page {n}</a></li></ul></div><div>Buy {n} now</div>"
        f"<div><h1>Title {n}</h1><p>{prose}{n}</p><p>Share this page with friends</p></div><div>(c) {n}</div></body></html>"
        for n in range(6)
    ]
    assert html_extraction.extract_batch(pages) == [f"Title {n}\n\n{prose}{n}" for n in range(6)]
    # A single page has no template to compare with, but the same slot.
    assert html_extraction.extract_batch(pages[:1]) == [f"Title 0\n\n{prose}0\n\nShare this page with friends"]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<main><div class="elementor-widget-container">{}</div></main>',
        '<div class="page with-sidebar">{}</div>',
        '<div class="sidebar">{}</div>',
        '<article><header class="entry-header">{}</header></article>',
        '<main><div class="social-policy">{}</div></main>',
        "<div>" * 3000 + "{}",
    ],
)
def test_no_name_drops_most_of_a_page(wrapper):
    text = "<h1>Head</h1><p>" + "text " * 50 + "</p>"
    page = f'<body><nav>Menu</nav><div class="cookie-notice">We use cookies</div>{wrapper.format(text)}</body>'
    assert html_extraction.extract_batch([page]) == ["Head\n\n" + ("text " * 50).strip()]


def test_a_long_notice_on_all_pages_is_template():
    notice = "All texts on this site are given as they are, without a promise that they are right or fit for any use. " * 3
    article = "Report {n} tells what the people of town {n} did in the year {n}."
    pages = [f"<html><body><div>{notice}</div><h1>Town {n}</h1><p>{article.format(n=n)}</p></body></html>" for n in range(6)]
    # Copies with another date don't turn their article into template.
    copies = [f"<html><body><p>Read on day {n}</p><p>{article.format(n=0)}</p></body></html>" for n in range(6)]
    assert html_extraction.extract_batch(pages) == [f"Town {n}\n\n{article.format(n=n)}" for n in range(6)]
    assert all(article.format(n=0) in text for text in html_extraction.extract_batch(copies))


def test_preference_pairs_share_one_prompt(spark):
    shared = [(0, "system", None), (1, "user", "Hi")]
    turns = [(1, chosen, *turn) for chosen in (True, False) for turn in shared]
    turns += [(1, True, 2, "assistant", "good"), (1, True, 2, "assistant", "good"), (1, False, 2, "assistant", "bad"), (1, False, 3, "user", "no")]
    turns += [(2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (None, True, 0, "user", "x")]
    rows = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string"))
    got = [(r["pair_id"], r["part"], r["turn"], r["trained"]) for r in rows.orderBy("pair_id", "turn", "part").collect()]
    assert got == [
        (1, "prompt", 0, False), (1, "prompt", 1, False), (1, "chosen", 2, True), (1, "rejected", 2, True), (1, "rejected", 3, False),
        (2, "prompt", 0, False),
    ]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 6)) * rng.uniform(0.1, 3, (900, 1))
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1060, [float("nan")] * 6), (None, [1.0] * 6), (1080, [1.0, 2.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbors.nearest_neighbors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got.keys() == set(range(0, 900, 20))
    for q in got:
        score = np.zeros(900)
        for i in range(6):
            score += vectors[:, i] * vectors[q, i]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:20]
        assert got[q] == [(i, score[i]) for i in best]
