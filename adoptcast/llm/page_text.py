"""Main text of web pages, by wrappers inferred for each host.

Pages of one host are aligned one after another.  Elements that only some pages have become optional groups,
neighbours of one kind become repeated groups, and texts that differ become slots; what results is a
union-free regular expression of the host's pages, its wrapper.  Wrappers of parts of a host align in the
same way, so a host of any size is inferred in a tree of small steps.  The wrapper tells the part of the
pages that varies from the frame around it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptcast.llm import common
from adoptcast.llm.url_rules import url_parts
from adoptcast.session import materialize

MERGE_WAYS = 16
ENOUGH_PAGES = 3
NEARLY_ALL = 0.9  # of a host's pages have a text that belongs to their frame

# The rest of a tag: a quote opens a value only after "=", so a stray one ends nothing.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:(?P<end_comment>-->)|\Z)
    |<(?P<raw>script|style|textarea|title)\b{_ATTRIBUTES}>.*?(?:(?P<end_raw></(?P=raw)\s*+>)|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{_ATTRIBUTES})>
    |<[!?/][^>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr img".split())
_SPACES = {"br", "td", "th"}
# Elements, and whole names in their class, id or role, that hold no text of an article's own.
_FRAME_TAGS = set("head nav footer aside form button select iframe dialog menu noscript template svg".split())
_FRAME_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent notice notices popup modal newsletter subscribe signup login cookie-notice cookie-banner share-buttons
    related-posts sharing share social breadcrumb breadcrumbs pagination pager related recommended masthead""".split())
# Names of the page's layout; an element that is also named as content, or holds the article or its heading, is no frame for one.
_LAYOUT_WORDS = set("nav navbar navigation menu footer sidebar search".split())
_CONTENT_WORDS = set("content main article post entry story".split())
_COMMENTS = re.compile(r"(?:(?:reader|user|post|article|page|blog)-)?comments?(?:-?(?:list|area|section|body|content|thread|wrapper"
                       r"|container|form|text|item|box))?|repl(?:y|ies)|respond|disqus(?:_thread)?")
_MAIN = ("article", "main")
_NEVER_FRAME = {"html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
MAX_DEPTH = 200  # elements nested deeper lie side by side


def _is_frame(tag: str, names: list[str], in_article: bool) -> tuple[bool, bool]:
    """Whether an element is outside of articles, and whether only a layout name says so."""
    if tag in _FRAME_TAGS or tag == "header" and not in_article:
        return True, False
    if tag in _NEVER_FRAME:
        return False, False
    if any(_COMMENTS.fullmatch(n) for n in names) or tag != "article" and not _FRAME_WORDS.isdisjoint(names):
        return True, False
    layout = tag != "article" and not _LAYOUT_WORDS.isdisjoint(names) and _CONTENT_WORDS.isdisjoint(names)
    return layout, layout


class _Tree:
    """The elements of a page, built from its tags in order."""

    def __init__(self):
        self.root: list = ["", False, []]
        self.stack, self.tags = [self.root], [""]
        self.deep: list[list] = []  # open elements below MAX_DEPTH: tag, node
        self.deep_tags: Counter[str] = Counter()
        self.layout: dict[int, list] = {}

    def text(self, part: str) -> None:
        if not part:
            return
        if self.deep:
            inside = self.stack[-1][2]
            if inside[-1] is not self.deep[-1][1]:  # text after a nested element goes on in a node of its own
                self.deep[-1][1] = [*self.deep[-1][1][:2], []]
                inside.append(self.deep[-1][1])
            self.deep[-1][1][2].append(unescape(part))
        else:
            self.stack[-1][2].append(unescape(part))

    def close(self, tag: str) -> None:
        if self.deep_tags[tag]:
            while True:
                closed = self.deep.pop()[0]
                self.deep_tags[closed] -= 1
                if closed == tag:
                    return
        depth = next((k for k in range(len(self.tags) - 1, 0, -1) if self.tags[k] == tag), 0)
        if depth:
            self._cut(depth)

    def _cut(self, depth: int) -> None:
        del self.stack[depth:], self.tags[depth:]
        self.deep.clear()
        self.deep_tags.clear()

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE and tag not in _VOID and not self.deep:
            for k in range(len(self.tags) - 1, 0, -1):  # a block ends an open paragraph, and an item the one before
                above = self.tags[k]
                if above == "p" or above == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                    self._cut(k)
                    break
                if above not in _INLINE:
                    break
        given = " ".join("".join(n) for n in _NAMES.findall(attributes)).lower().split() if attributes else []
        framed, layout = _is_frame(tag, given, any(t in _MAIN for t in self.tags))
        if self.deep:
            framed = framed or self.deep[-1][1][1]
        node = [".".join([tag, *sorted(set(re.findall("[a-z]+", " ".join(given))))]), framed, []]
        if layout:
            self.layout[id(node)] = node
        if self.layout and tag in (*_MAIN, "h1") and not framed:
            for above in self.stack:
                if id(above) in self.layout:
                    above[1] = False
        self.stack[-1][2].append(node)
        if tag in _VOID or attributes.endswith("/"):
            return
        if len(self.stack) < MAX_DEPTH:
            self.stack.append(node)
            self.tags.append(tag)
        else:
            self.deep.append([tag, node])
            self.deep_tags[tag] += 1


def parse(html: str | None) -> list:
    """A page as nested nodes ``[key, framed, children]``; texts are strings.  Scripts, styles and comments are left out.

    Takes time in proportion to the page, whatever its faults: nothing after the last ">" can be a tag, so no tag is
    looked for in vain.
    """
    tree, end, html = _Tree(), 0, html or ""
    last, cut_off = html.rfind(">") + 1, False
    for m in _TOKEN.finditer(html, 0, last):
        tree.text(html[end:m.start()])
        end = m.end()
        if m["tag"]:
            if m["close"]:
                tree.close(m["tag"].lower())
            else:
                tree.open(m["tag"].lower(), m["attributes"])
        else:
            cut_off = end == last and not (m["end_comment"] or m["end_raw"]) and (m["raw"] or m[0].startswith("<!--"))
    if not cut_off:
        tree.text(re.split(r"<[a-zA-Z/!?]", html[end:], maxsplit=1)[0])
    return tree.root[2]


# A wrapper item is [key, text, mass, optional, repeated, items]; key "#" is a text, its text null for a slot.

def wrapper_of(nodes: list) -> list:
    """The wrapper of one page: its elements outside the frame, with repeated neighbours folded."""
    items: list = []
    for node in nodes:
        if isinstance(node, str):
            plain = " ".join(node.split())
            new = ["#", plain, len(plain), 0, 0, []] if plain else None
        elif node[1] or node[0].split(".")[0] in _VOID:
            new = None
        else:
            new = [node[0], None, 0, 0, 0, wrapper_of(node[2])]
        if new:
            items.append(new)
            for size in (1, 2, 3):  # a group that repeats the one just before it
                one, two = items[-2 * size:-size], items[-size:]
                if len(one) == size and [x[0] for x in one] == [x[0] for x in two] and one[0][0] != "#":
                    items[-2 * size:] = [_merge(a, b, repeated=1) for a, b in zip(one, two)]
                    break
    return items


def _merge(a: list, b: list, repeated: int = 0) -> list:
    return [a[0], a[1] if a[1] == b[1] else None, a[2] + b[2], a[3] | b[3], a[4] | b[4] | repeated, align(a[5], b[5])]


def align(a: list, b: list) -> list:
    """One wrapper that fits all pages of both: equal elements merge, the others become optional."""
    if not a and not b:
        return []
    out: list = []
    for kind, i, j, k, n in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merge(x, y) for x, y in zip(a[i:j], b[k:n])]
        else:
            known = {x[0] for x in a[i:j]}
            out += [[*x[:3], 1, *x[4:]] for x in [*a[i:j], *(y for y in b[k:n] if y[0] not in known)]]
    return out


def main_part(wrapper: list, pages: int) -> str:
    """Path of the part that varies.

    An article or main element is that part.  Without one it is the smallest element with all text that differs or that only
    some pages have; fewer than ``ENOUGH_PAGES`` pages don't show what varies, so then all but the frame counts.
    """
    def walk(items: list, path: str, optional: int) -> tuple[int, str, int, str]:
        """Varying text below, the smallest element with all of it; the same for articles only."""
        mass, best, held, article = 0, path, 0, ""
        below = []
        for key, text, size, some, _, inner in items:
            if key == "#":
                mass += size if text is None or optional or some else 0
            else:
                here = f"{path}/{key}"
                m, b, h, a = walk(inner, here, optional or some)
                if key.split(".")[0] in _MAIN:
                    h, a = m + 1, here
                below.append((m, b))
                mass += m
                if h > held:
                    held, article = h, a
        top = max(below, default=(0, path))
        if 0 < top[0] == mass and not re.match(r"(p|h\d)\b", top[1][len(path) + 1:]):
            best = top[1]
        return mass, best, held, article

    _, best, _, article = walk(wrapper, "", 0)
    return article or (best if pages >= ENOUGH_PAGES else "")


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.split()).encode("utf-8", "replace")) - (1 << 63)


def frame_texts(pages: DataFrame) -> DataFrame:
    """``host``, ``text`` (a hash) and ``found_on``, the number of its pages (host, html) that have the text."""
    def texts(nodes: list) -> Iterator[int]:
        for node in nodes:
            if isinstance(node, str):
                if not node.isspace():
                    yield _text_hash(node)
            elif not node[1]:
                yield from texts(node[2])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.slices(batch, "html"):
                rows = [(host, t) for host, html in zip(*(c.to_pylist() for c in part.columns)) for t in set(texts(parse(html)))]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                                  pa.array([r[1] for r in rows], pa.int64())], ["host", "text"])

    return pages.mapInArrow(listed, "host string, text long").groupBy("host", "text").agg(F.count("*").alias("found_on"))


def extract(html: str | None, part: str | None, fixed: list[int] | None) -> str:
    """The blocks of a page's main part without the texts whose hashes are ``fixed``, joined by blank lines.

    A page without that part gives all but its frame."""
    nodes, ignored = parse(html), set(fixed if fixed is not None else ())
    blocks: list[list[str]] = [[]]

    def walk(nodes: list, path: str, inside: bool) -> None:
        for node in nodes:
            if isinstance(node, str):
                if inside and not (ignored and _text_hash(node) in ignored):
                    blocks[-1].append(node)
                continue
            key, framed, inner = node
            tag = key.split(".")[0]
            if framed:
                blocks.append([])
                continue
            if tag in _SPACES:
                blocks[-1].append(" ")
            elif tag not in _INLINE:
                blocks.append([])
            here = f"{path}/{key}"
            walk(inner, here, inside or here == part)
            if tag not in _INLINE and tag not in _SPACES:
                blocks.append([])

    def joined() -> str:
        return "\n\n".join(t for t in (" ".join("".join(b).split()) for b in blocks) if t)

    walk(nodes, "", not part)
    found = joined()
    if not found and part:
        blocks[:] = [[]]
        walk(nodes, "", True)
        found = joined()
    return found


def host_wrappers(pages: DataFrame, ways: int = MERGE_WAYS) -> DataFrame:
    """``host``, ``part`` (see ``main_part``) and ``fixed``, hashes of the texts on nearly all pages, from all pages (host, html) of each host."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        pages: Counter[str] = Counter()
        for batch in batches:
            for part in common.slices(batch, "html"):
                for host, html in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    new = wrapper_of(parse(html))
                    wrappers[host] = align(wrappers[host], new) if host in wrappers else new
                    pages[host] += bool(html)
        run = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([run] * len(wrappers), pa.int64()),
                                          pa.array(map(json.dumps, wrappers.values()), pa.string()),
                                          pa.array([pages[h] for h in wrappers], pa.int64())], ["host", "run", "wrapper", "pages"])

    def merge(key, rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(json.loads, rows.sort_values("run")["wrapper"])
        for other in others:
            first = align(first, other)
        pages = rows["pages"].sum()
        return pd.DataFrame({"host": [key[0]], "run": [key[1]], "wrapper": [json.dumps(first)], "pages": [pages],
                             "part": [main_part(first, pages)]})

    spark = pages.sparkSession
    found = materialize(pages.mapInArrow(infer, "host string, run long, wrapper string, pages long"), spark, "page_wrappers")
    last = found.agg(F.max("run")).first()[0] or 0
    while True:
        last //= ways
        found = (found.withColumn("run", F.floor(F.col("run") / ways)).groupBy("host", "run")
                 .applyInPandas(merge, "host string, run long, wrapper string, pages long, part string"))
        if not last:
            break
    hosts = materialize(found.select("host", "pages", "part"), spark, "main_parts")
    # An article is taken whole; only other parts are rid of what the pages share.
    shared = hosts.where((F.col("pages") >= ENOUGH_PAGES) & ~F.col("part").rlike(rf"/({'|'.join(_MAIN)})(\.[^/]*)?$"))
    asked = pages.join(shared.select("host"), "host", "left_semi").select("host", "html")
    fixed = (frame_texts(asked).join(shared, "host").where(F.col("found_on") >= NEARLY_ALL * F.col("pages"))
             .groupBy("host").agg(F.collect_list("text").alias("fixed")))
    return hosts.join(fixed, "host", "left").select("host", "part", "fixed")


def page_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html", result: str = "main_text") -> DataFrame:
    """Add the main text of every page as a string ``result``, empty where there is none.

    Blocks are in page order with a blank line between them; white space inside a block is one space.  Null pages have no
    text; pages without a host are treated as one host.
    """
    host = common.free_name(pages, "host_of_page")
    named = pages.withColumn(host, url_parts(F.col(url_col))[0])
    rules = materialize(host_wrappers(named.select(F.col(host).alias("host"), F.col(html_col).alias("html"))),
                        pages.sparkSession, "host_wrappers")

    @F.pandas_udf("string")
    def text(html: pd.Series, part: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([extract(*x) for x in zip(html, part, fixed)], dtype=object)

    wrapper = common.free_name(named, "wrapper")
    rules = rules.select(F.col("host").alias(host), F.struct("part", "fixed").alias(wrapper))
    return named.join(rules, host, "left").select(*[F.col(f"`{c}`") for c in pages.columns], text(
        F.col(html_col), F.col(wrapper)["part"], F.col(wrapper)["fixed"]).alias(result))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = common.columns(common.table(spark, data_dir, "pages"), page_id="page_id", url="url", html="html")
    return page_texts(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                    F.length("main_text").cast("long").alias("n_chars"))
