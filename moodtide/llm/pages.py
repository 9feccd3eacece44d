"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.tables import saved, small

#: Comments, elements whose content is no markup, declarations, and tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|object|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open element of the same group.
CLOSES = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: A heading that all pages share belongs to the text below it; a site's own name stands in h1.
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
#: Levels of a page's tree that are aligned; elements below belong to their ancestor's slot.
DEPTH = 60
ASIDE_TAGS = frozenset("nav footer aside form button dialog head menu".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar|aside|widget\w*"
    r"|cookies?|consent|notices?|gdpr|alert|popup|modal|newsletter|subscribe|signup|login|comments?|disqus|replies|share|sharing|social"
    r"|related|recommended|complementary|navigation|contentinfo|search)(?:$|[\s_-])",
    re.I,
)


@dataclass
class Node:
    """An element: its name with class, id and role, its children and its own pieces of text."""

    tag: str
    names: str = ""
    children: list[Node] = field(default_factory=list)
    parent: Node | None = None


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The element tree of a page and its pieces of text in order, each with its element.

    Missing end tags are supplied and stray ones ignored; a tag that the page
    breaks off is no text. Line breaks and the borders of blocks appear as
    pieces that hold one line end.
    """
    root = at = Node("page")
    texts: list[tuple[Node, str]] = []
    place, opened = 0, Counter()
    for m in MARKUP.finditer(f"{page}>"):
        if m.start() > place:
            texts.append((at, page[place : m.start()]))
        place, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((at, "\n"))
        if m[2]:
            up: Node | None = at if opened[tag] else None
            while up and up.tag != tag and not (tag in INLINE and up.tag not in INLINE):
                up = up.parent
            while up and up.tag == tag and at is not up.parent:
                opened[at.tag] -= 1
                at = at.parent
            continue
        if tag in PARAGRAPH_ENDS or tag in CLOSES:
            up = at
            while up and (up.tag in INLINE or up.tag == "p" or tag in CLOSES and CLOSES.get(up.tag) == CLOSES[tag]):
                opened[up.tag] -= 1
                at, up = up.parent or at, up.parent
        names = " ".join(x.strip("\"'") for x in NAMES.findall(m[4] or ""))
        node = Node(tag, names, parent=at)
        at.children.append(node)
        if tag not in VOID:
            opened[tag] += 1
            at = node
    if place < len(page):
        texts.append((at, page[place:]))
    return root, texts


def shape(node: Node, levels: int = DEPTH) -> tuple:
    """A tree as (name, shapes of children); equal neighbours and inline elements fold into one slot."""
    folded: list[tuple] = []
    largest = 0
    for child in node.children if levels else ():
        if child.tag in INLINE or child.tag in VOID:
            continue
        s = shape(child, levels - 1)
        if not folded or folded[-1][0] != s[0]:
            folded.append(s)
            largest = 0
            continue
        largest = largest or len(repr(folded[-1]))
        size = len(repr(s))
        if size > largest:
            folded[-1], largest = s, size
    return (f"{node.tag}.{node.names}" if node.names else node.tag, tuple(folded))


def _size(s: tuple) -> int:
    return 1 + sum(map(_size, s[1]))


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[tuple[int, ...], tuple[int, ...]]]]:
    """Simple tree matching: the most nodes of two shapes that pair up in order, roots first.

    Returns their number and the pairs as paths of child positions.
    """
    if a[0] != b[0]:
        return 0, []
    if a == b:
        return _size(a), [(p, p) for p in _paths(a)]
    # Equal children at both ends pair up with each other.
    left, most = 0, min(len(a[1]), len(b[1]))
    while left < most and a[1][left] == b[1][left]:
        left += 1
    right = 0
    while right < most - left and a[1][-1 - right] == b[1][-1 - right]:
        right += 1
    ends = [(i, i) for i in range(left)] + [(len(a[1]) - i, len(b[1]) - i) for i in range(1, right + 1)]
    pairs = [((), ())] + [((i, *p), (j, *p)) for i, j in ends for p in _paths(a[1][i])]
    equal = len(pairs)
    rows, columns = len(a[1]) - left - right, len(b[1]) - left - right
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    inner = {}
    for i in range(1, rows + 1):
        for j in range(1, columns + 1):
            inner[i, j] = match_trees(a[1][left + i - 1], b[1][left + j - 1])
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + inner[i, j][0])
    i, j = rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            pairs += [((left + i - 1, *p), (left + j - 1, *q)) for p, q in inner[i, j][1]]
            i, j = i - 1, j - 1
    return equal + best[rows][columns], pairs


def _paths(s: tuple, at: tuple[int, ...] = ()) -> Iterator[tuple[int, ...]]:
    yield at
    for i, child in enumerate(s[1]):
        yield from _paths(child, (*at, i))


@lru_cache(maxsize=4096)
def _slots(page_shape: str, host_shape: str) -> dict[tuple[int, ...], str]:
    """Slot of the host's tree for every path of a page's shape that aligns with it."""
    _, pairs = match_trees(_read(page_shape), _read(host_shape))
    return {p: "/".join(map(str, q)) for p, q in pairs}


def _write(s: tuple) -> str:
    return s[0].translate({40: None, 41: None, 44: 32}) + ("(" + ",".join(map(_write, s[1])) + ")" if s[1] else "")


def _read(text: str) -> tuple:
    stack: list[list] = [["", []]]
    for piece in re.findall(r"[^(),]+|[()]", text):
        if piece == "(":
            stack.append(stack[-1][1][-1])
        elif piece == ")":
            stack.pop()
        else:
            stack[-1][1].append([piece, []])
    done = lambda n: (n[0], tuple(map(done, n[1])))
    return done(stack[0][1][0]) if stack[0][1] else ("", ())


def _page_slots(root: Node, page_shape: tuple) -> dict[int, tuple[int, ...]]:
    """The path in its page's shape of every element, by identity; inline elements share their parent's."""
    paths: dict[int, tuple[int, ...]] = {}
    todo = [(root, page_shape, ())]
    while todo:
        node, s, path = todo.pop()
        paths[id(node)] = path
        at, last = -1, None
        for child in node.children:
            if child.tag in INLINE or child.tag in VOID or len(path) == DEPTH:
                todo.append((child, s, path))
                continue
            name = f"{child.tag}.{child.names}" if child.names else child.tag
            at, last = at + (name != last), name
            todo.append((child, s[1][at] if at < len(s[1]) else (name, ()), (*path, at)))
    return paths


def _tidy(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())


def _is_aside(node: Node, in_article: bool) -> bool:
    # Inside an article a header holds its title.
    names = node.names.lower().replace("header", "") if in_article else node.names
    return node.tag in ASIDE_TAGS or (node.tag == "header" and not in_article) or bool(names and ASIDE_NAMES.search(names))


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or "articlebody" in node.names.lower()


def _frame(root: Node, texts: list[tuple[Node, str]]) -> set[int]:
    """Identities of the elements that are never set aside: the page's frame and what contains its article.

    The article is the marked element with the most text; one inside it takes
    its place if it holds more than half of that text. A page's frame are
    its body and whatever holds all of its text, like a form around everything.
    """
    sizes: Counter = Counter()
    for node, text in texts:
        sizes[id(node)] += len(text.strip())
    order, todo = [], [root]
    while todo:
        order.append(todo.pop())
        todo += order[-1].children
    inside = Counter({id(node): 1 for node in order})
    for node in reversed(order[1:]):
        sizes[id(node.parent)] += sizes[id(node)]
        inside[id(node.parent)] += inside[id(node)]
    place = {id(node): i for i, node in enumerate(order)}
    frame = {id(root)}
    for node in order:
        if node.tag in ("html", "body", "main", "article") or node.tag not in ASIDE_TAGS - {"form"} and sizes[id(node)] == sizes[id(root)]:
            frame.add(id(node))
    best: Node | None = None
    for node in sorted(filter(_is_article, order), key=lambda n: -sizes[id(n)]):
        if best and 2 * sizes[id(node)] <= sizes[id(best)]:
            break
        if not best or 0 < place[id(node)] - place[id(best)] < inside[id(best)]:
            best = node
    while best:
        frame.add(id(best))
        best = best.parent
    return frame


def _places(root: Node, texts: list[tuple[Node, str]]) -> tuple[dict[int, tuple[bool, bool]], bool]:
    """For every element, by identity, whether it lies in an article and is set aside; and whether the page marks an article."""
    frame = _frame(root, texts)
    state = {id(root): (False, False)}
    todo, marked = [root], False
    while todo:
        node = todo.pop()
        article, aside = state[id(node)]
        for child in node.children:
            inside = article or _is_article(child)
            state[id(child)] = (inside, aside or id(child) not in frame and _is_aside(child, inside))
            marked |= inside and not state[id(child)][1]
            todo.append(child)
    return state, marked


def slot_texts(page: str, host_shape: str) -> tuple[dict[str, str], str]:
    """The text that a page has in each slot of its host's tree, and all text that may be its article."""
    root, texts = parse(page)
    own = shape(root)
    paths, slots = _page_slots(root, own), _slots(_write(own), host_shape or "page")
    state, marked = _places(root, texts)
    found: dict[str, list[str]] = {}
    story = []
    for node, text in texts:
        slot = slots.get(paths[id(node)])
        if slot is not None:
            found.setdefault(slot, []).append(text)
        article, aside = state[id(node)]
        if not aside and (article or not marked):
            story.append(text)
    return {slot: t for slot, pieces in found.items() if (t := _tidy(pieces))}, _tidy(story)


def main_text(page: str, host_shape: str, constant: frozenset[str]) -> str:
    """The text of a page's varying slots that lie in its article.

    Slots in ``constant`` are the host's template. Menus, forms, notices and
    the like are known by tag and name, for they may vary by page. Where a page
    marks its article, only slots inside it count. Without such a mark, links
    that make up most of a slot don't count. Subheadings that all pages share
    stay where the text that follows them does.
    """
    root, texts = parse(page)
    own = shape(root)
    paths, slots = _page_slots(root, own), _slots(_write(own), host_shape or "page")
    state, marked = _places(root, texts)
    linked: Counter = Counter()
    for node, text in texts:
        size = len(text.strip())
        linked[paths[id(node)]] += size if node.tag == "a" else -size
    out: list[str] = []
    heading: list[str] = []
    for node, text in texts:
        article, aside = state[id(node)]
        path = paths[id(node)]
        content = not aside and (article if marked else linked[path] <= 0)
        if text == "\n" or content and not text.strip():
            (heading or out).append(text)
        elif content and slots.get(path) not in constant:
            out += [*heading, text]
            heading = []
        elif content and _in_subheading(node):
            heading.append(text)
        elif text.strip():
            heading = []
    return _tidy(out)


def _in_subheading(node: Node) -> bool:
    while node.tag in INLINE and node.parent:
        node = node.parent
    return node.tag in SUBHEADINGS


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def extract_pages(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """The main text of every page, from rows of ``page_id``, ``url`` and ``html``.

    Pages of a host are aligned with the host's most common tree by simple tree
    matching. A slot whose text is the same on all of at least ``min_pages``
    different pages is template; the others are content, as
    :func:`main_text` says. Pages with the same article count as one, so copies
    of an article don't make it a template. Returns ``page_id``, ``url``, ``text`` and
    ``n_chars``. Null pages have empty texts; pages with null urls form one
    host; repeated rows stay.
    """
    rows = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))).alias("host"),
    )

    def shapes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"host": f.host, "shape": [_write(shape(parse(x)[0])) for x in f.html]})

    counted = rows.select("host", "html").mapInPandas(shapes, "host string, shape string").groupBy("host", "shape").count()
    first = Window.partitionBy("host").orderBy(F.desc("count"), "shape")
    trees = saved(counted.withColumn("n", F.row_number().over(first)).where("n = 1").select("host", "shape"), "page-trees")

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            read = [(h, *slot_texts(x, s)) for h, x, s in zip(f.host, f.html, f["shape"])]
            got = [(h, slot, _digest(t), _digest(story)) for h, found, story in read for slot, t in found.items()]
            yield pd.DataFrame(got, columns=["host", "slot", "text", "story"])

    texts = rows.select("host", "html").join(small(trees), "host").mapInPandas(hashes, "host string, slot string, text long, story long")
    stories = texts.groupBy("host", "slot", "story").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    slots = stories.groupBy("host", "slot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.count("*").alias("n"))
    constant = (
        slots.where((F.col("low") == F.col("high")) & (F.col("n") >= min_pages))
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("slot")).alias("constant"))
    )
    none = F.array().cast("array<string>")
    wrappers = saved(trees.join(constant, "host", "left").withColumn("constant", F.coalesce("constant", none)), "page-wrappers")

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            text = [main_text(x, s, frozenset(c)) for x, s, c in zip(f.html, f["shape"], f.constant)]
            yield pd.DataFrame({"page_id": f.page_id, "url": f.url, "text": text})

    return (
        rows.join(small(wrappers), "host")
        .drop("host")
        .mapInPandas(extracted, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )

