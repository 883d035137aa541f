"""Main text of web pages, with a style tree of each site.

Pages of one host share their templates.  Their element trees are merged by
path, and each path is weighed over all pages: a node whose text differs from
page to page, or whose children do, carries content; one that looks the same
everywhere is part of the template.  Branches without an important node are
taken out, beside the elements that say themselves that they are no content.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright._shipping import ship_by_value
from tabwright.io import read_table
from tabwright.runtime import cut_lineage

#: Elements that never hold an article's text.
ASIDE = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object script select "
                  "style svg template textarea title".split())
#: Classes, ids and roles that mark the same, also as the first part of a longer name (``comments-list``).
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies disqus footer header menu modal nav navbar "
                        "navigation newsletter notice pagination popup promo promoted related replies search share "
                        "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold the content whatever their classes tell about the page (``has-sidebar``, ``comments-open``).
CONTENT = frozenset("html body main".split())
#: Articles' classes tell about them too (``no-comments``), so only whole names count, and the usual ones of one comment.
COMMENT = re.compile(r"comment-(?:body|\d+)")
#: Elements that name what follows.  Many pages have the same ones ("Ingredients"), so alone they are no template.
LABELS = "h[1-6]|dt|th|caption|summary|legend"
#: Elements that begin a new block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that closes an open one of these when it begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9-]*)((?:[^'\"<>]|\"[^\"]*\"|'[^']*')*+|[^<>]*)>|<[!?/][^<>]*>|[^<]+|<", re.I | re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Branches with no node above this importance are taken out.
LEAST_IMPORTANCE = 0.2


def _is_aside(name: str, tag: str) -> bool:
    """Whether a class, id or role says that its element is no content."""
    if tag == "article":
        return name in ASIDE_WORDS or COMMENT.fullmatch(name) is not None
    return re.split(r"[^a-z]", name, maxsplit=1)[0] in ASIDE_WORDS


def text_blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """(path, text, whether in an article) of each block that may be content, in page order.

    A path names the open block elements with their classes.  White space in a
    block is one space; character references are decoded.
    """
    stack: list[tuple[str, str, bool]] = []  # (tag, path, aside)
    blocks: list[tuple[str, str, bool]] = []
    held: list[str] = []

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(held)).split())
        held.clear()
        if text and not (stack and stack[-1][2]):
            path = stack[-1][1] if stack else ""
            blocks.append((path, text, any(tag in ("article", "main") for tag, _, _ in stack)))

    def close(until: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in stack[until:]) or stack[until][2]:
            end_block()
        del stack[until:]

    for token in TOKEN.finditer(page or ""):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                held.append(token[0])
            continue
        tag = tag.lower()
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                close(at)
            continue
        if tag in VOID:
            held.append(" ")
            if tag == "hr":
                end_block()
            continue
        if tag in BLOCKS:
            closed = CLOSES.get(tag, set()) | {"p"}
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in closed), None)
            inside = at is not None and any(t in BLOCKS - {"p"} - closed for t, _, _ in stack[at + 1:])
            if at is not None and not inside:
                close(at)
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(token[4])).lower()
        aside = tag in ASIDE or tag not in CONTENT and any(_is_aside(name, tag) for name in marks.split())
        outer = stack[-1] if stack else ("", "", False)
        if tag in BLOCKS or aside:
            end_block()
            name = ".".join([tag, *marks.split()[:2]])
            stack.append((tag, f"{outer[1]}/{name}", aside or outer[2]))
        else:
            stack.append((tag, outer[1], outer[2]))
    end_block()
    return blocks


def article_blocks(page: str | None) -> list[tuple[str, str]]:
    """Blocks of the article and main elements, or of the whole page if most of its text is outside them."""
    blocks = text_blocks(page)
    inside = [(path, text) for path, text, article in blocks if article]
    if 2 * sum(len(text) for _, text in inside) >= sum(len(text) for _, text, _ in blocks):
        return inside
    return [(path, text) for path, text, _ in blocks]


def low_branches(pages: DataFrame) -> DataFrame:
    """(host, branches): the paths on each host whose branches look the same on all its pages.

    ``pages`` has host and html.  For a path, a text or a sequence of children
    found on c of the host's m different pages has entropy log c / log m; one less
    the mean entropy of its texts, or of its sequences, is the path's importance,
    whichever is more.  Copies of a page count once; a single page has nothing to
    be compared with, so its host has no row.  A heading or label goes only with
    the branch around it.
    """
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, print_ in zip(batch["host"], batch["html"], batch["print"]):
                children: dict[str, list[str]] = {"": []}
                for path, text in article_blocks(page):
                    rows.append((host, print_, path, "t" + text))
                    parent, _, name = path.rpartition("/")
                    children.setdefault(parent, []).append(name)
                rows += [(host, print_, path, "c" + " ".join(names)) for path, names in children.items()]
            yield pd.DataFrame(rows, columns=["host", "print", "path", "feature"])

    seen = (pages.select("host", "html", F.xxhash64("html").alias("print"))
            .mapInPandas(nodes, "host string, print long, path string, feature string")
            .select("host", "print", "path", F.left("feature", F.lit(1)).alias("kind"), F.xxhash64("feature").alias("feature"))
            .distinct())
    counted = cut_lineage(seen.groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("c")))
    m = counted.where("path = '' and kind = 'c'").groupBy("host").agg(F.sum("c").alias("m")).where("m > 1")
    importance = (counted.groupBy("host", "path", "kind").agg(F.avg(F.log("c")).alias("h")).join(m, "host")
                  .groupBy("host", "path").agg(F.max(1 - F.col("h") / F.log("m")).alias("importance")))
    parts = F.split("path", "/")
    branches = (importance.where("path <> ''")
                .select("host", "importance", F.explode(F.transform(
                    F.sequence(F.lit(2), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("branch"))
                .groupBy("host", "branch").agg(F.max("importance").alias("importance")))
    label = F.substring_index("branch", "/", -1).rlike(rf"^(?:{LABELS})(?:\.|$)")
    return (branches.where(f"importance < {LEAST_IMPORTANCE}").where(~label).groupBy("host")
            .agg(F.collect_set("branch").alias("branches")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every page: (id, url, text, n_chars), one row per input row.

    Blocks are joined by a line feed.  A page that would lose more than half of
    its text to its site's template keeps it.  Null and empty pages have an
    empty text; pages without a host are taken as one site.  Repeated rows have
    one result each.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    low = cut_lineage(low_branches(rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, branches) for page, branches in zip(batch["html"], batch["branches"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema[id_col].dataType.simpleString()
    found = rows.join(low, "host", "left").select("id", "url", "html", "branches").mapInPandas(
        extract, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def main_text(page: str | None, branches=None) -> str:
    """The article's blocks, without those in one of the given branches."""
    blocks = article_blocks(page)
    if branches is not None and len(branches):
        low = tuple(f"{b}/" for b in branches)
        kept = [b for b in blocks if not f"{b[0]}/".startswith(low)]
        if 2 * sum(len(t) for _, t in kept) >= sum(len(t) for _, t in blocks):
            blocks = kept
    return "\n".join(text for _, text in blocks)


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))


ship_by_value(__name__)
