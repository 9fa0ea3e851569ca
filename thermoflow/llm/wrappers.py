"""Main text of web pages, found by aligning the pages of a host into one template."""

from __future__ import annotations

import html as references
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermoflow.session import read_table

from .common import stored, unused, utf8

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"\d")
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
#: Elements that never hold article text.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "template", "svg", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that mark a part as something other than the article.
_MARKS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu nav navbar navigation "
             "newsletter notice notices pagination popup promo promotion related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that go with them in one name, such as "ad-box".
_BOXES = set("area bar block box container list main primary section site slot unit wrap wrapper".split())
#: Elements that hold the article whatever their names say, which often describe the page: "has-sidebar", "comments-open".
_WHOLE = {"html", "body", "main", "article"}
_CLOSES_ITSELF = {"li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody"}
#: Elements that are part of the text of the block that holds them.
_FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption".split())
#: Elements nested deeper than this are read as children of the one at this depth.
_DEEPEST = 64
_SAMPLED = 64
#: A slot is judged once it was filled so often; it is constant if fewer than this share of its texts differ.
_ENOUGH, _VARIED = 20, 0.1


class Node:
    """A block element; in a template, the slot of all elements aligned with it.

    `texts` holds the smallest hashes of distinct texts in it, `fills` those of distinct pairs of a
    text and the main text of its page. Pages with equal main texts thus fill a slot once.
    """

    __slots__ = ("key", "aside", "runs", "fills", "texts", "children")

    def __init__(self, key: str, aside: bool = False):
        self.key, self.aside, self.runs, self.fills, self.texts, self.children = key, aside, [], (), (), []

    def judged(self) -> bool | None:
        """True if the host's main texts repeat the same few texts here, False if they vary, None if too few are known."""
        filled = _distinct(self.fills)
        return _distinct(self.texts) < _VARIED * filled if filled >= _ENOUGH else None


def parse(page: str) -> Node:
    """The page's block elements with their runs of text, numbered in page order.

    Unclosed elements end where their parent does or, as browsers have it, where the next of their kind begins.
    """
    root = Node("")
    open_, names = [root], [""]
    run, order, at, last = [], 0, 0, page.rfind(">")
    unclosed = Counter()

    def flush():
        nonlocal order
        text = " ".join(references.unescape("".join(run)).split())
        run.clear()
        if text:
            open_[-1].runs.append((order, text))
            order += 1

    def close(name: str, within: tuple[str, ...] = ()):
        if not unclosed[name]:
            return
        for i in range(len(names) - 1, 0, -1):
            if names[i] == name:
                unclosed.subtract(names[i:])
                del names[i:], open_[i:]
                return
            if names[i] in within:
                return

    while at <= last and (token := _TOKEN.search(page, at)):
        if token.start() > at:
            run.append(page[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not token[1]:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _INLINE:
            if name == "br":
                run.append(" ")
        elif token[1]:
            flush()
            close(name)
        else:
            flush()
            close("p", ("td", "th", "button"))
            if name in _CLOSES_ITSELF:
                close(name, ("ul", "ol", "dl", "table"))
            key, aside = _kind(name, token[3])
            node = Node(key, aside or name == "header" and not unclosed["article"] and not unclosed["main"])
            open_[min(len(open_), _DEEPEST) - 1].children.append(node)
            if name not in _EMPTY:
                open_.append(node)
                names.append(name)
                unclosed[name] += 1
    run.append(page[at:])
    flush()
    return root


def slots(node: Node, source: int | None = None) -> Node:
    """A page's tree as a template of one page: like neighbours become one slot.

    With `source`, a hash of the page's main text, the texts are counted; without, only the layout is returned.
    """
    out = Node(node.key, node.aside)
    if not node.aside:
        if source is not None and node.runs:
            texts = {xxhash.xxh64_intdigest(utf8(t)) for _, t in node.runs}
            out.texts = tuple(sorted(texts)[:_SAMPLED])
            out.fills = tuple(sorted(t ^ source for t in texts)[:_SAMPLED])
        for child in node.children:
            child = slots(child, source)
            if out.children and out.children[-1].key == child.key:
                merge(out.children[-1], child)
            else:
                out.children.append(child)
    return out


def page_template(page: str | None) -> Node:
    """The template of a single page."""
    root, texts = parse(page or ""), []
    open_ = [root]
    while open_:
        node = open_.pop()
        texts += node.runs
        open_ += [c for c in node.children if not c.aside]
    return slots(root, xxhash.xxh64_intdigest(utf8("\n".join(t for _, t in sorted(texts))), 1))


def matching(a: Node, b: Node) -> int:
    """Simple tree matching: the most nodes that can be paired with order and ancestry kept."""
    if a.key != b.key:
        return 0
    return 1 + (_table(a.children, b.children)[-1][-1] if a.children and b.children else 0)


def aligned(a: list[Node], b: list[Node]) -> Iterator[tuple[Node | None, Node | None]]:
    """The best pairing of two lists of siblings, in order; unpaired nodes come with None."""
    if [x.key for x in a] == [x.key for x in b] and len({x.key for x in a}) == len(a):
        return zip(a, b)
    table, pairs, i, j = _table(a, b), [], len(a), len(b)
    while i or j:
        if j and table[i][j] == table[i][j - 1]:
            j -= 1
            pairs.append((None, b[j]))
        elif i and table[i][j] == table[i - 1][j]:
            i -= 1
            pairs.append((a[i], None))
        else:
            i, j = i - 1, j - 1
            pairs.append((a[i], b[j]))
    return reversed(pairs)


def _table(a: list[Node], b: list[Node]) -> list[list[int]]:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + matching(x, y))
    return table


def merge(template: Node, other: Node) -> Node:
    """Add the counts and slots of `other` to `template`."""
    template.fills = _smallest(template.fills, other.fills)
    template.texts = _smallest(template.texts, other.texts)
    template.children = [merge(x, y) if x and y else x or y for x, y in aligned(template.children, other.children)]
    return template


def main_text(page: str | None, template: Node | None = None) -> str:
    """The page's blocks outside menus, adverts and the like and outside the template's constant blocks, one per line.

    Headings, paragraphs, lists and tables belong to the block that holds them: where one of its texts
    varies between the host's pages, the recurring ones beside it are kept too. So are constant blocks
    between varying ones, such as subheadings.
    """
    kept: list[tuple[int, str]] = []
    constant: list[tuple[int, str]] = []
    varying: list[int] = []

    def read(node: Node, slot: Node | None, varies: bool):
        groups: list[list[Node]] = []
        for child in node.children:
            if groups and groups[-1][0].key == child.key:
                groups[-1].append(child)
            else:
                groups.append([child])
        places = _places(slot, groups) if slot and groups else [None] * len(groups)
        judged = slot.judged() if slot and node.runs else None
        varies = varies or judged is False or any(
            place and not group[0].aside and any(n.runs for n in group) and place.judged() is False for group, place in zip(groups, places))
        (kept if varies or not judged else constant).extend(node.runs)
        if judged is False:
            varying.extend(at for at, _ in node.runs)
        for group, place in zip(groups, places):
            if not group[0].aside:
                part = varies and group[0].key.split(" ", 1)[0] in _FLOW
                for child in group:
                    read(child, place, part)

    read(parse(page or ""), template, False)
    if varying:
        kept += [run for run in constant if min(varying) < run[0] < max(varying)]
    return "\n".join(text for _, text in sorted(kept))


def templates(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """One template per host, from all of its pages: (host, template).

    Each task aligns the pages it reads; the partial templates of a host are then merged, first in
    groups. No page is shuffled, and a template grows with the variety of layouts, not with the number of pages.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                new = page_template(page)
                found[host] = merge(found[host], new) if host in found else new
            if len(found) > 10_000:
                yield _packed(found)
                found = {}
        yield _packed(found)

    def join(table: pa.Table) -> pa.Table:
        first, *rest = map(pickle.loads, table.column("template").to_pylist())
        for other in rest:
            first = merge(first, other)
        return pa.Table.from_batches([_packed({table.column("host")[0].as_py(): first})])

    schema = "host string, template binary"
    partial = stored(pages.select(host_col, html_col).mapInArrow(align, schema), "partial-templates")
    grouped = partial.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(64))).applyInArrow(join, schema)
    return grouped.groupBy("host").applyInArrow(join, schema)


def extracted(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_name: str = "text") -> DataFrame:
    """`pages` with their main text as column `text_name`, empty where there is none.

    Pages of one host are aligned into a template. Blocks where the host's distinct main texts
    repeat the same few texts are template; blocks with varying texts are content, unless their element or its class says that they are a menu, an advert,
    reader comments or the like. On hosts with few pages these names alone decide. Null html counts as
    empty, null urls are a host of their own. Other columns and repeated rows stay as they are.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    known = stored(templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "templates")

    @F.pandas_udf("string")
    def text(htmls: pd.Series, packed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, _unpacked(t)) for h, t in zip(htmls, packed)], dtype=object)

    of, layout = unused(pages, "_host", "_template")
    joined = pages.withColumn(of, host).join(known.select(F.col("host").alias(of), F.col("template").alias(layout)), of, "left")
    return joined.withColumn(text_name, text(F.col(html_col), F.col(layout))).drop(of, layout)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extracted(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _kind(name: str, attributes: str) -> tuple[str, bool]:
    """What makes two elements alike, and whether the element's names mark it as something other than the article.

    Ids and names with digits tell pages apart, not layouts, so they are not part of the key.
    """
    if name in _WHOLE:
        return name, False
    found = [(a.lower(), n) for a, value in _NAMED.findall(attributes) for n in value.strip("\"'").split()] if attributes else []
    aside = name in _ASIDE or any(_marked(n) for _, n in found)
    return " ".join([name, *(n for a, n in found if a != "id" and not _DIGIT.search(n)), *["(aside)"] * aside]), aside


@lru_cache(maxsize=65536)
def _marked(name: str) -> bool:
    """Whether the whole name, not only a part of it, says menu, advert or the like."""
    words = set(_WORD.findall(name.lower()))
    return not words.isdisjoint(_MARKS) and words <= _MARKS | _BOXES


def _places(slot: Node, groups: list[list[Node]]) -> list[Node | None]:
    """The slot's child that each group of like neighbours is aligned with."""
    keys = [g[0].key for g in groups]
    if len(set(keys)) == len(keys) and keys == [c.key for c in slot.children]:
        return slot.children
    return [x for x, y in aligned(slot.children, [slots(g[0]) for g in groups]) if y]


def _smallest(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
    """The smallest hashes of two sorted samples."""
    if not b or len(a) == _SAMPLED and b[0] >= a[-1]:
        return a
    return tuple(sorted({*a, *b})[:_SAMPLED])


def _distinct(sample: tuple[int, ...]) -> float:
    """How many distinct hashes there are, judged by the smallest ones."""
    return len(sample) if len(sample) < _SAMPLED else (_SAMPLED - 1) * 2.0 ** 64 / (sample[-1] + 1)


@lru_cache(maxsize=4096)
def _unpacked(template: bytes) -> Node:
    return pickle.loads(template)


def _packed(found: dict[str, Node]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([pickle.dumps(t) for t in found.values()], pa.binary())], ["host", "template"])
