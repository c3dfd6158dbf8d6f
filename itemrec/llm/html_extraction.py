"""Main text of web pages by deducing the template that pages of a host share.

Pages of a host are compared in batches. Their tokens are element starts and
whole text nodes, each with its place in the page. Tokens that occur equally
often on every page of the batch form an equivalence class; a class is valid
if its tokens come in one order on all pages. The class that every page has
is the frame of the template, and valid classes that always fall into one
gap of the frame are nested in it. Text that belongs to the template is
boilerplate. What is left fills its slots.

Where a page marks its article, the slots inside hold the main text. Elsewhere
the pages themselves tell: starting from the whole page, the slot that holds
most of the running text of all pages is entered, as long as no headline is
left behind. So the article is found without telling tags or class names.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemrec.session import stage

BATCH_PAGES = 128
#: Different pages that a batch needs before repeated text counts as template.
LEAST_PAGES = 4
#: Elements nested deeper count as their parent, which keeps paths short.
DEEPEST = 100
#: Words a text needs to tell articles apart; dates and counters differ between copies, too.
TELLING_WORDS = 8

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a text rather than the article, and those that never hold the article.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table figure figcaption hr".split())
ASIDE_TAGS = set("nav footer aside form button select dialog menu head".split())
#: Words that say the same in a class, id or role, alone or with words that say nothing.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay dialog sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs toolbar search "
    "header masthead footer contentinfo copyright comment comments commentlist respond disqus reply replies share sharing social "
    "related recommended newsletter subscribe subscription signup login pagination pager widget".split()
)
PLAIN_WORDS = set("area bar block bottom box button buttons container content footer group inner left links list main outer primary right secondary section site top wrap wrapper".split())
ARTICLE = {"article", "main"}


class Node(NamedTuple):
    """A text node, or the start of an element if ``text`` is None. ``place``
    is its path with the number of each element among its like."""

    path: str
    place: str
    block: int
    aside: bool
    article: bool
    link: bool
    marks: tuple[int, ...]
    text: str | None


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role names an aside. ``sidebar`` and
    ``site-sidebar`` do; ``with-sidebar`` says something about another element."""
    for found in _NAMES.findall(attributes):
        for name in " ".join(found).split():
            words = {word.lower() for word in _WORDS.findall(name)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
                return True
    return False


def _nodes(page: str) -> Iterator[Node]:
    open_tags: list[tuple[str, Node, Counter]] = [("", Node("", "", 0, False, False, False, (), None), Counter())]
    at, block, link = 0, 0, False
    for markup in _MARKUP.finditer(page):
        here = open_tags[-1][1]
        if markup.start() > at:
            yield here._replace(block=block, link=link, text=page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag == "br":
            yield here._replace(block=block, link=link, text=" ")
        if tag == "a":
            link = not markup[2]
        if not tag or tag in INLINE:
            continue
        block += 1
        if markup[2]:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), None)
            if depth:
                del open_tags[depth:]
            continue
        if tag in ("p", "li") and open_tags[-1][0] == tag:
            open_tags.pop()
        _, parent, alike = open_tags[-1]
        alike[tag] += 1
        inside = parent.article or tag in ARTICLE or 'role="main"' in markup[4]
        named = markup[4] and tag not in ARTICLE and tag not in ("html", "body") and _names_aside(markup[4])
        shallow = len(open_tags) <= DEEPEST
        here = Node(
            f"{parent.path}/{tag}" if shallow else parent.path,
            f"{parent.place}/{tag}.{alike[tag]}" if shallow else parent.place,
            block,
            parent.aside or tag in ASIDE_TAGS or tag == "header" and not parent.article,
            inside, link, (*parent.marks, block) if named and shallow else parent.marks, None,
        )
        yield here
        if tag not in VOID:
            open_tags.append((tag, here, Counter()))
    if at < len(page):
        yield open_tags[-1][1]._replace(block=block, link=link, text=page[at:])


def read_nodes(page: str) -> list[Node]:
    """Element starts and text nodes in page order. Unclosed and stray tags
    are tolerated; an end tag closes what was opened inside its element.

    An element that is named like an aside is one only if it holds less than
    half of the page's words: a wrapper may have any name."""
    nodes = list(_nodes(page))
    held: Counter = Counter()
    for node in nodes:
        if node.text and not node.aside:
            words = len(node.text.split())
            held.update(dict.fromkeys((0, *node.marks), words))
    small = {mark for mark, words in held.items() if mark and 2 * words < held[0]}
    return [node._replace(aside=True) if not small.isdisjoint(node.marks) else node for node in nodes]


def deduce_template(pages: list[list[tuple[str, str | None]]]) -> set[tuple[str, str]]:
    """The text tokens (path, text) that belong to the pages' template."""
    places: dict[tuple, dict[int, list[int]]] = defaultdict(dict)
    for number, tokens in enumerate(pages):
        for place, token in enumerate(tokens):
            places[token].setdefault(number, []).append(place)
    classes = defaultdict(list)
    for token, where in places.items():
        if 2 * len(where) > len(pages):
            classes[tuple((page, len(at)) for page, at in where.items())].append(token)

    def in_order(tokens: list[tuple]) -> bool:
        orders = {tuple(sorted(range(len(tokens)), key=lambda i: places[tokens[i]][page][0])) for page in places[tokens[0]]}
        return len(orders) == 1

    valid = {vector: tokens for vector, tokens in classes.items() if in_order(tokens)}
    frame = valid.pop(tuple((page, 1) for page in range(len(pages))), [])
    edges = [sorted(places[token][page][0] for token in frame) for page in range(len(pages))]

    def gap(page: int, place: int) -> int:
        return sum(edge < place for edge in edges[page])

    template = set(frame)
    for tokens in valid.values():
        if len({gap(page, place) for token in tokens for page, at in places[token].items() for place in at}) == 1:
            template.update(tokens)
    return {token for token in template if token[1] is not None}


class Slots:
    """How much running text of all pages each element of their template holds."""

    def __init__(self, pages: list[list[Node]], template: set[tuple[str, str]]):
        self.template = template
        self.words: Counter = Counter()
        self.link_words: Counter = Counter()
        spread = Counter(place for nodes in pages for place in {node.place for node in nodes})
        for nodes in pages:
            for node in self._own_texts(nodes):
                words, place = len(node.text.split()), node.place
                while place:
                    if 2 * spread[place] > len(pages):
                        (self.link_words if node.link else self.words)[place] += words
                    place = place.rpartition("/")[0]

    def _own_texts(self, nodes: list[Node]) -> list[Node]:
        return [n for n in nodes if n.text and not n.aside and not n.text.isspace() and (n.path, n.text) not in self.template]

    def article(self, nodes: list[Node]) -> str:
        """The place of the element that holds the page's article."""
        headline = next((node.place for node in self._own_texts(nodes) if node.path.endswith("/h1")), None)
        children = defaultdict(set)
        for node in nodes:
            if node.text is None and not node.aside and node.path.rpartition("/")[2] not in TEXT_TAGS:
                children[node.place.rpartition("/")[0]].add(node.place)
        here = ""
        while inner := children[here]:
            best = max(inner, key=lambda place: (self.words[place], place))
            beside = sum(self.words[place] for place in inner) if not here else self.words[here]
            if 2 * self.words[best] <= beside or headline and headline.startswith(f"{here}/") and not headline.startswith(f"{best}/"):
                break
            here = best
        return here

    def is_menu(self, place: str) -> bool:
        return self.link_words[place] > self.words[place]


def main_text(nodes: list[Node], slots: Slots) -> str:
    """The page's slots joined: each block with single spaces, blocks apart
    by an empty line."""
    if any(node.article and not node.aside for node in nodes):
        inside = [node for node in nodes if node.article]
    else:
        article = slots.article(nodes)
        depth = article.count("/") + 2
        inside = [n for n in nodes if f"{n.place}/".startswith(f"{article}/") and not slots.is_menu("/".join(n.place.split("/")[:depth]))]
    blocks: dict[int, list[Node]] = defaultdict(list)
    for node in inside:
        if node.text is not None and not node.aside:
            blocks[node.block].append(node)
    # A block with any text of its own is a slot, and is kept whole.
    own = (block for block in blocks.values() if any(n.text.strip() and (n.path, n.text) not in slots.template for n in block))
    texts = (" ".join(html.unescape("".join(node.text for node in block)).split()) for block in own)
    return "\n\n".join(filter(None, texts))


def different_pages(pages: list[list[Node]]) -> list[list[Node]]:
    """One page for each article. Copies of a page say nothing about the
    template, nor do pages that share their article: those whose longest text
    is the same, apart from text that most pages have, such as a notice."""
    single: dict[tuple[str, ...], list[Node]] = {}
    for nodes in pages:
        single.setdefault(tuple(node.text for node in nodes if node.text and not node.aside), nodes)
    spread = Counter(text for texts in single for text in set(texts))
    different: dict[str, list[Node]] = {}
    for texts, nodes in single.items():
        own = max((text for text in texts if 2 * spread[text] <= len(single)), key=len, default="")
        telling = own if len(own.split()) >= TELLING_WORDS else max(texts, key=len, default="")
        different.setdefault(telling, nodes)
    return list(different.values())


def extract_batch(pages: list[str]) -> list[str]:
    """Main texts of some pages of one host."""
    read = [read_nodes(page) for page in pages]
    different = different_pages(read)
    tokens = [[(node.path, node.text) for node in nodes if node.text != " "] for nodes in different]
    slots = Slots(different, deduce_template(tokens) if len(different) >= LEAST_PAGES else set())
    return [main_text(nodes, slots) for nodes in read]


def extract_main_text(pages: DataFrame, batch_pages: int = BATCH_PAGES) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one for each row of ``pages``
    (page_id, url, html), with the page's whole main text.

    A null or empty page has an empty text. Pages without a url are compared
    with each other. Large hosts are split over many batches of about
    ``batch_pages`` pages, each with its own template. Text counts as repeated
    only among four different pages or more, so a smaller host keeps all text
    of the slot that holds the article."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = stage(pages.sparkSession, pages.groupBy("host").agg(F.ceil(F.count("*") / batch_pages).alias("batches")), "hosts")
    dealt = pages.join(sizes, "host").withColumn("batch", F.pmod(F.xxhash64("page_id", "url"), "batches"))

    def extract(rows: pd.DataFrame) -> pd.DataFrame:
        texts = extract_batch([page or "" for page in rows["html"]])
        return rows[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return dealt.groupBy("host", "batch").applyInPandas(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
