"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of elements, menus and footers
included.  A branch whose texts repeat from page to page, under a layout that
never changes, carries little information and is removed from each page.  A tree
can't know that an advert with new words on each page is none of the content, or
judge a host with few pages: there the names of elements and classes decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringfence.llm.batches import text_spans
from ringfence.operators.joins import lookup_join

#: Elements whose text is not part of a page's text; they don't end the line they stand in.
_UNREAD = frozenset("""head title button select datalist textarea noscript template svg canvas object iframe
    audio video map""".split())
#: Elements that HTML sets apart from the content.
_APART = frozenset("nav footer aside form menu dialog".split())
#: Elements that start a block of text of their own.
_BLOCKS = frozenset("""html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6
    ul ol li dl dt dd table caption thead tbody tfoot tr td th pre blockquote figure figcaption address hr
    form fieldset details summary hgroup menu dialog center""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open one of the same name.
_SIBLINGS = frozenset("li dt dd tr td th p option".split())
_TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that name something other than main text, where no article is marked.
_NAMED_APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|"
    r"subscribe|sidebar|side|complementary|nav\w*|menu|breadcrumbs?|pagination|footer|contentinfo|masthead|topbar|"
    r"comments?|replies|disqus|share|sharing|social|related|recommended|search|login|signup|widget)(?:$|[\s_-])", re.I)
#: Within an article only whole names of adverts and page parts count, and reader comments.
_NAMED_APART_WITHIN = re.compile(
    r"(?:^|\s)(?:ads?|advert|advertisement|sponsored|newsletter|sidebar|navigation|complementary|contentinfo)(?:$|\s)|"
    r"(?:^|[\s_-])(?:comments|replies|disqus)(?:$|[\s_-])", re.I)
_CONTENT = frozenset(["article", "main"])

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""", re.S | re.I)
_CLASSES = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WITHIN = re.compile(r"/(?:article|main)(?:[./]|$)")
_DIGIT = re.compile(r"\d")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


#: Hosts whose removed branches are sent to every task; a host has few of them.
_MAX_BROADCAST_HOSTS = 50_000


def extract_main_text(pages: DataFrame, min_pages: int = 8, threshold: float = 0.45,
                      article_threshold: float = 0.05) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html), one row per row.

    ``text`` holds the blocks of text in page order, one a line, with character
    references decoded and white space made one space; it is empty if there is
    none or ``html`` is null.  A branch is removed from a host's pages if its
    importance, from 0 to 1, is below ``threshold``, or ``article_threshold``
    within a marked article.  Branches on fewer than ``min_pages`` different
    pages are not judged.  Further columns are ignored.
    """
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), _host().alias("host"))
    noise = unimportant_branches(rows, min_pages, threshold, article_threshold).groupBy("host").agg(
        F.collect_list("branch").alias("branches"))

    @F.pandas_udf("string")
    def text_of(pages, branches):
        return pages.combine(branches, lambda page, removed: main_text(
            page or "", frozenset(removed) if removed is not None else frozenset()))

    joined = lookup_join(rows, noise, "host", max_rows=_MAX_BROADCAST_HOSTS)
    return joined.select("page_id", "url", text_of("html", "branches").alias("text"))


def _host():
    """The host of ``url`` in lower case, empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def unimportant_branches(pages: DataFrame, min_pages: int, threshold: float, article_threshold: float) -> DataFrame:
    """The (host, branch) pairs of ``pages`` (host, html) whose importance is too low.

    The importance is the mean of two entropies, measured over the pages that
    have the branch: of its texts (1 if none repeats, 0 if all are the same) and
    of the layouts of the elements around it.  Copies of a page repeat all they hold,
    which says nothing about its parts, so they count as one page.  Articles are often laid out alike, so
    within them only the texts count, and their titles stay.
    """
    schema = pa.schema([("host", pa.string()), ("branch", pa.string()), ("kind", pa.int32()), ("feature", pa.int64()),
                        ("page", pa.int64())])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_spans(batch.column(1)):
                rows = []
                for host, page in zip(batch.column(0)[first:last].to_pylist(), batch.column(1)[first:last].to_pylist()):
                    rows += [(host, *feature) for feature in _page_features(page or "")]
                if rows:
                    yield pa.record_batch([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    seen = pages.select("host", "html").mapInArrow(features, "host string, branch string, kind int, feature long, page long")
    counted = seen.distinct().groupBy("host", "branch", "kind", "feature").agg(F.count("*").alias("n"))
    n, kind = F.col("n"), F.col("kind")
    nodes = counted.groupBy("host", "branch").agg(
        F.sum(F.when(kind == 0, n)).alias("pages"),
        F.sum(F.when(kind == 1, F.log(n))).alias("repeated"), F.count(F.when(kind == 1, 1)).alias("texts"),
        F.sum(F.when(kind == 2, n * F.log(n))).alias("alike"), F.sum(F.when(kind == 2, n)).alias("layouts"))
    most = F.log(F.col("pages"))
    content = 1 - F.col("repeated") / F.col("texts") / most
    layout = (F.log("layouts") - F.col("alike") / F.col("layouts")) / most
    within = F.col("branch").rlike(_WITHIN.pattern)
    title = F.col("branch").rlike(r"/h[1-6](\.[^/]*)?$")
    low = F.when(within, ~title & (content < article_threshold)).otherwise((content + layout) / 2 < threshold)
    return nodes.where((F.col("pages") >= min_pages) & low).select("host", "branch")


def _page_features(page: str) -> set[tuple[str, int, int, int]]:
    """For each branch of the page: itself, its texts and the layout of the element around it.

    Each comes with a hash of the longest text of the page's article, or of the page
    if it marks none, which copies of the page share.
    """
    blocks = text_blocks(page)
    layouts: dict[str, list[str]] = {}
    for branch, _, _ in blocks:
        layouts.setdefault(branch.rpartition("/")[0], []).append(branch.rpartition("/")[2])
    article = [text for branch, text, _ in blocks if _WITHIN.search(branch)] or [text for _, text, _ in blocks]
    own = _hash(max(article, key=len, default=""))
    found = set()
    for branch, text, _ in blocks:
        found.add((branch, 0, 0, own))
        found.add((branch, 1, _hash(text), own))
        found.add((branch, 2, _hash(" ".join(layouts[branch.rpartition("/")[0]])), own))
    return found


def _hash(text: str) -> int:
    """A hash that is the same in every process."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def main_text(page: str, removed: frozenset[str] = frozenset()) -> str:
    """The page's blocks of text but those of the ``removed`` branches and those that names set apart."""
    return "\n".join([text for branch, text, apart in text_blocks(page) if branch not in removed and not apart])


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """The page's blocks of text with their branches and whether names set them apart from the main text.

    A branch names the elements from the page's body down to the block, with
    their classes, but for those with digits, which are often a page's own.
    """
    blocks: list[tuple[str, str, bool]] = []
    # Open elements: name, branch, whether they are set apart, whether their text is unread.
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []
    position = 0

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((stack[-1][1], text, stack[-1][2]))
            parts.clear()

    for tag in _TAG.finditer(page):
        if not stack[-1][3] and tag.start() > position:
            parts.append(page[position:tag.start()])
        position = tag.end()
        name = tag[3] or tag[6]
        if not name:
            continue
        name = name.lower()
        if name in _VOID:
            if name == "hr" and not stack[-1][3]:
                end_block()
            elif name == "br":
                parts.append(" ")
            continue
        if name not in _BLOCKS and name not in _UNREAD:
            continue
        if tag[2] or tag[5]:
            opened = next((element for element in reversed(stack) if element[0] == name), None)
            if opened:
                if not opened[3]:
                    end_block()
                while stack.pop() is not opened:
                    pass
            continue
        if name in _CONTENT or name == "body":
            # An element left open before the content does not swallow it.
            end_block()
            while (stack[-1][2] or stack[-1][3]) and stack[-1][0] not in _CONTENT:
                stack.pop()
        attributes = tag[4] or tag[7] or ""
        _, branch, apart, unread = stack[-1]
        if unread or name in _UNREAD or attributes and _HIDDEN.search(attributes):
            stack.append((name, branch, apart, True))
            continue
        end_block()
        if stack[-1][0] == "p" or stack[-1][0] == name and name in _SIBLINGS:
            stack.pop()
        _, branch, apart, _ = stack[-1]
        names = " ".join(["".join(found) for found in _NAMES.findall(attributes)]) if attributes else ""
        within = any(element[0] in _CONTENT for element in stack)
        apart = apart or name in _APART or name == "header" and not within or bool(
            names and name != "body" and name not in _CONTENT and name not in _TITLES
            and (_NAMED_APART_WITHIN if within else _NAMED_APART).search(names))
        classes = _CLASSES.search(attributes) if names and name != "body" else None
        kind = " ".join([word for word in "".join(filter(None, classes.groups())).split() if not _DIGIT.search(word)]) if classes else ""
        stack.append((name, f"{branch}/{name}.{kind}" if kind else f"{branch}/{name}", apart, False))
    if not stack[-1][3] and position < len(page):
        parts.append(page[position:])
    end_block()
    return blocks
