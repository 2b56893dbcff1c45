"""The main text of web pages, as the maximum-scoring stretch of each page.

A page is a sequence of words and tags.  Words score by where they stand, tags score negative, and a linear scan finds
the contiguous stretch with the highest sum.  Scores are log-odds, learned over all pages that mark their article: how
often words and tags of a kind stand inside marked articles and outside.  Menus, notices, forms and the like are left
out of the text wherever they lie, so they don't count against a stretch that goes on behind them.  Nor do tags inside a
marked article; elsewhere tags in a row count once, so that a table of empty cells doesn't end a text.
"""

from __future__ import annotations

import html as markup
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.sources.tables import read_table

#: Elements whose content is no text.
SILENT = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "button", "object"}
#: Elements that end one block of text and begin another.
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
UNNESTED = {"hr", "h1", "h2", "h3", "h4", "h5", "h6", "html", "body"}
#: Elements, and words in the names of classes, ids and roles, that hold no part of an article.
APART = {"nav", "aside", "footer", "form", "menu", "header"}
NOISE = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related replies search share sharing
sidebar social sponsor sponsored subscribe widget""".split())
#: Words that may follow those in the name of such an element: `share-buttons` is one, `share-price` isn't.
HOLDERS = set("""area articles author bar block body box button buttons code container content count footer form group header holder icons inner
item items label link links list media outer panel posts section signup slot text title unit wrap wrapper""".split())
#: Words that begin the names of elements which only stand around or without such an element.
AROUND = {"has", "no", "with", "without"}
#: Words among these by which an element holds other texts than the page's own, so that an article in it isn't the page's.
OTHERS = set("comment comments complementary contentinfo disqus navigation replies".split())
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)(?:>|\Z)|<[!?/][^<>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none""")
LIMIT = 10.0


def named_words(about: str) -> tuple[set[str], bool]:
    """The words of NOISE that an element's classes, id and role name it by, and whether they name it the main part."""
    noise: set[str] = set()
    main = False
    for found in NAMES.finditer(about):
        for name in found[1].lower().strip("\"'").split():
            said = [w for w in re.split(r"[^a-z]+", name) if w]
            own = NOISE.intersection(said) if said and said[0] not in AROUND and (said[-1] in NOISE or said[-1] in HOLDERS) else set()
            noise |= own
            main = main or ("main" in said and not own)
    return noise, main


class Part(NamedTuple):
    """A tag (text is None) or a run of text; `apart` marks menus and the like, `marked` the declared article."""
    name: str
    text: str | None
    block: int
    apart: bool
    marked: bool


def parts(page: str) -> Iterator[Part]:
    """Tags and texts of a page in order.  Tags without end, and pages cut short, are read as far as they go."""
    # Name, apart, marked, and whether an article inside stays apart.
    open_: list[tuple[str, bool, bool, bool]] = []
    depths: Counter[str] = Counter()
    endless: set[str] = set()
    at = block = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        apart, marked = open_[-1][1:3] if open_ else (False, False)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            yield Part(open_[-1][0] if open_ else "body", text, block, apart, marked)
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, about = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in SILENT and not closing:
            end = None if name in endless else re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(page, at)
            if not end:
                endless.add(name)
            # Without an end tag only elements that hold code reach to the end of the page.
            at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        if name == "br":
            yield Part("br", " ", block, apart, marked)
        if name in BLOCKS:
            block += 1
            if closing:
                while depths[name]:
                    last = open_.pop()[0]
                    depths[last] -= 1
                    if last == name:
                        break
            elif name not in UNNESTED:
                if open_ and (open_[-1][0] == "p" or open_[-1][0] == name == "li"):
                    depths[open_.pop()[0]] -= 1
                inside, marked, closed = open_[-1][1:] if open_ else (False, False, False)
                noise, main = named_words(about)
                article = name in ("article", "main") or main
                inside = inside and (closed or not article)
                element, hidden = name in APART and not (name == "header" and marked), bool(HIDDEN.search(about))
                off = element or (not article and bool(noise)) or hidden
                firm = (element and name != "form") or (not article and bool(noise & OTHERS)) or hidden
                open_.append((name, off or inside, marked or (article and not inside), firm or closed))
                depths[name] += 1
        apart, marked = open_[-1][1:3] if open_ else (False, False)
        yield Part(name if name in BLOCKS else "inline", None, block, apart, marked)


def kinds(page: str) -> tuple[list[Part], list[tuple[str, bool, int]]]:
    """Parts of a page, and for each its kind, whether it lies in a marked article, and its number of words or tags.

    On pages that mark their article that mark is the kind; on others it is the element.
    """
    found = list(parts(page))
    declared = any(p.marked for p in found)
    out = []
    for p in found:
        kind = "tag" if p.text is None else "word"
        where = "apart" if p.apart else ("inside" if p.marked else "outside") if declared else f"in {p.name}"
        out.append((f"{kind} {where}", p.marked and not p.apart, 1 if p.text is None else len(p.text.split())))
    return found, out


def learned_scores(pages: DataFrame, html: str) -> dict[str, float]:
    """Log-odds of each kind of word and tag to stand in an article, counted over all pages that mark theirs.

    The result has a few entries for each element name.  It is empty if no page marks an article.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                found, sorts = kinds(page.as_py() or "")
                if any(p.marked for p in found):
                    for p, (kind, inside, n) in zip(found, sorts):
                        count[kind, inside] += n
                        if not p.apart:
                            count[f"{kind.split()[0]} in {p.name}", inside] += n
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in count.items()], schema=pa.schema(
            [("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    counts = pages.select(F.col(html).cast("string")).mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))).collect()
    whole: Counter[tuple[str, int]] = Counter()
    for kind, *n in counts:
        for i in (0, 1):
            whole[kind.split()[0], i] += n[i]
    return {kind: math.log((a + 1) / (whole[kind.split()[0], 0] + 2) * (whole[kind.split()[0], 1] + 2) / (b + 1)) for kind, a, b in counts}


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The text of the page's best stretch: blocks with single spaces, joined by empty lines."""
    found, sorts = kinds(page or "")
    best = total = 0.0
    start = low = high = 0
    after_tag = False
    for i, (kind, _, n) in enumerate(sorts):
        off = kind.endswith("outside")
        score = max(-LIMIT, min(LIMIT, scores.get(kind, -1.0 if off else 1.0)))
        # Tags never speak for a stretch.  Words do, unless they stand outside the marked article.
        if kind.startswith("tag"):
            total += 0.0 if after_tag or kind.endswith(("apart", "inside")) else min(score, -0.01)
            after_tag = True
        elif n and not kind.endswith("apart"):
            total += n * (min(score, -0.1) if off else max(score, 0.1))
            after_tag = False
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, low, high = total, start, i + 1
    blocks: dict[int, list[str]] = {}
    for p in found[low:high]:
        if p.text is not None and not p.apart:
            blocks.setdefault(p.block, []).append(p.text)
    lines = (" ".join(markup.unescape("".join(b)).split()) for b in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the column `text`, the main text of each page, to the pages; it replaces a column of that name.

    Null and empty pages, and pages without words outside menus and the like, have an empty text.
    """
    scores = learned_scores(pages, html)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), scores) for page in column], pa.string())

    return pages.withColumn("text", text(F.col(html).cast("string")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the `pages` table."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
