"""The main text of web pages, by markup and by what neighbouring pages share.

A page is cut into blocks of text. Blocks in menus, footers, adverts, forms and
the like go by their markup, and if the page marks its article, so does all else
outside it. Each page is then laid beside the nearest page of its host, by URL path,
that has other blocks and marks its article or not as it does. Their lines are aligned
by a longest common subsequence, and the lines they share are the site's, not the
page's, and go too. In a marked article only lines around its paragraphs can go so,
and only if no other line is shared: two versions of an article share its text.
Pages that share all their lines are copies of each other and keep them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrail.session import materialize

TAG = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)[^>]*>|<[!?/][^>]*>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+")
SPACES = re.compile(r"[ \t-\r]+")
ROWS = 1000  # put out at a time
MOST_SENT = 200_000  # pages with lines of their site that are sent to every task

# Elements whose content is never shown as text, never part of the main text, or a block of its own.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
MAIN = {"article", "main"}
# What class, id and role names call the surroundings of a text,
AROUND = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "sidebar", "menu", "nav", "navbar", "navigation",
          "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "reply", "replies", "cookie", "cookies", "consent", "notice", "popup", "modal",
          "newsletter", "subscribe", "share", "sharing", "social", "related", "pagination"}
# and words for a part of the page of any kind, which may follow: "comment-list" names comments, but "notice-period" no notice.
HOLDERS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "group", "inner", "item", "items", "left", "link", "links", "list",
           "main", "module", "outer", "panel", "posts", "right", "row", "section", "slot", "top", "unit", "widget", "wrap", "wrapper"}


def named_role(name: str) -> str:
    """What a class, id or role says that its element is: the last word that isn't one for any part of a page."""
    words = [w.lower() for w in PARTS.findall(name)]
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return words[-1] if words else ""


def aside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something beside the main text."""
    if name in ASIDE or name == "header" and not in_main:
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    roles = {named_role(n) for match in NAMES.finditer(attributes) for n in "".join(filter(None, match.groups())).split()}
    return bool(roles & AROUND) or "header" in roles and not in_main


def page_blocks(page: str) -> tuple[list[str], list[int]]:
    """The blocks of text that markup doesn't rule out, and the places of those that may still be the site's.

    If the page marks its article, only the blocks inside are given, and what may be
    the site's is text in a plain ``div`` before the first or after the last paragraph. An element that is never closed
    ends with the page, or where the article begins.
    """
    blocks: list[tuple[bool, str, str]] = []
    parts: list[str] = []
    depth, hidden, nested, at, opened = 0, "", 0, 0, ""
    last = page.rfind(">") + 1  # no tag ends later, so each search below stops at the next ">"
    page = page[:last] + page[last:].partition("<!--")[0]

    def close() -> None:
        if text := SPACES.sub(" ", html.unescape("".join(parts))).strip(" "):
            blocks.append((depth > 0, opened, text))
        parts.clear()

    while match := TAG.search(page, at, max(at, last)):
        if not hidden:
            parts.append(page[at : match.start()])
        at = match.end()
        if match[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not match[2]:
            continue
        closing, name = match[1] == "/", match[2].lower()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if hidden:
            if name in MAIN and not closing and name != hidden and not aside(name, match[3], True):
                hidden = ""
            else:
                if name == hidden:
                    nested += -1 if closing else 1
                    if not nested:
                        hidden = ""
                continue
        if name in INLINE:
            if name in ("br", "td", "th"):
                parts.append(" ")
            if name in VOID or closing or not aside(name, match[3], depth > 0):
                continue
        close()
        opened = "" if closing else name
        if closing:
            depth -= name in MAIN and depth > 0
        elif name not in VOID and aside(name, match[3], depth > 0):
            hidden, nested, opened = name, 1, ""
        elif name in MAIN:
            depth += 1
    if not hidden:
        parts.append(page[at:])
        close()
    article = [(tag, text) for inside, tag, text in blocks if inside]
    if not article:
        return [text for _, _, text in blocks], list(range(len(blocks)))
    paragraphs = [i for i, (tag, _) in enumerate(article) if tag == "p"]
    around = [i for i, (tag, _) in enumerate(article) if tag == "div" and paragraphs and not paragraphs[0] < i < paragraphs[-1]]
    return [text for _, text in article], around


def shared_lines(own: list, other: list) -> set[int]:
    """Places in ``own`` on a longest common subsequence with ``other``; the n-th of equal lines pairs with the n-th."""
    def numbered(lines: list) -> list[tuple]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: i for i, line in enumerate(numbered(other))}
    pairs = [(i, places[line]) for i, line in enumerate(numbered(own)) if line in places]
    ends: list[int] = []
    rows: list[int] = []
    back: list[int] = []
    for row, (_, place) in enumerate(pairs):  # longest rising run of places
        at = bisect_left(ends, place)
        back.append(rows[at - 1] if at else -1)
        ends[at:at + 1], rows[at:at + 1] = [place], [row]
    out, row = set(), rows[-1] if rows else -1
    while row >= 0:
        out.add(pairs[row][0])
        row = back[row]
    return out


def edge_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What other partitions may need of a sorted one: its first and last page, and for each the nearest of its host with other blocks."""
    first = second = last = other = None
    for batch in batches:
        for row in batch.assign(blocks=batch["blocks"].map(list)).itertuples(index=False):
            if first is None:
                first = row
            elif second is None and row.host == first.host and row.blocks != first.blocks:
                second = row
            if last is not None and (row.host != last.host or row.blocks != last.blocks):
                other = last if row.host == last.host else None
            last = row
    if first is not None:
        found = {row.place: row for row in (first, second, other, last) if row is not None}
        yield pd.DataFrame(found.values()).assign(is_first=[p == first.place for p in found], is_last=[p == last.place for p in found])


def compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The site's lines on sorted pages; each run of pages with equal blocks is compared with the runs beside it."""
    def site_lines(run: list, before: list | None, after: list | None) -> Iterator[pd.DataFrame]:
        own = run[0]
        near = [o for o in (before and before[-1], after and after[0]) if o and (o.part, o.host) == (own.part, own.host)]
        shared = [shared_lines(own.blocks, o.blocks) for o in near] or [set()]
        for start in range(0, len(run), ROWS):
            out = []
            for row in run[start : start + ROWS]:
                best = max(range(len(near)), key=lambda i: len(commonprefix([row.path, near[i].path])), default=0)
                if not row.side and shared[best] and shared[best] <= set(row.loose):
                    out.append((row.number, sorted(shared[best])))
            if out:
                yield pd.DataFrame(out, columns=["number", "gone"])

    before, run = None, []
    for batch in batches:
        for row in batch.assign(blocks=batch["blocks"].map(list)).itertuples(index=False):
            if run and (row.part, row.host, row.blocks) != (run[0].part, run[0].host, run[0].blocks):
                yield from site_lines(run, before, [row])
                before, run = run[-1:], []
            run.append(row._replace(blocks=run[0].blocks) if run else row)
    if run:
        yield from site_lines(run, before, None)


def lines_of_sites(pages: DataFrame) -> DataFrame:
    """The places of the blocks that are the site's, for pages that have some: number, gone.

    Pages are ordered by host and path over all partitions, so a host of any size
    is spread. Each partition gets the nearest page with other blocks from before
    its first page and from after its last one, however far away they are.
    """
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pages.repartitionByRange(ranges, "host", "path", "key").sortWithinPartitions("host", "path", "key")
    ordered = materialize(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    columns = ["host", "path", "blocks", "part", "place"]
    edges = ordered.select(*columns).mapInPandas(edge_pages, "host string, path string, blocks array<long>, part int, place long, is_first boolean, is_last boolean")
    edges = materialize(edges)

    def nearest(edge: str, order: Column, side: int) -> DataFrame:
        beside = Window.partitionBy("host").orderBy(order)
        page = F.struct("path", "blocks")
        changed = edges.withColumn("beside", F.lag(page).over(beside)).withColumn("other", F.when(F.col("beside.blocks") != F.col("blocks"), F.col("beside")))
        found = changed.withColumn("other", F.last("other", ignorenulls=True).over(beside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return found.where(F.col(edge) & F.col("other").isNotNull()).select("host", "other.path", "other.blocks", "part", "place", F.lit(side).alias("side"), F.lit(-1).cast("long").alias("number"))

    around = nearest("is_first", F.col("place").asc(), -1).unionByName(nearest("is_last", F.col("place").desc(), 1))
    together = ordered.withColumn("side", F.lit(0)).unionByName(around, allowMissingColumns=True)
    return together.repartition(ranges, "part").sortWithinPartitions("part", "side", "place").mapInPandas(compare_runs, "number long, gone array<int>")


def extract_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: key, url, text, n_chars.

    Blocks are joined by an empty line; white space within one is a single space.
    One row comes out for each row that goes in. A null or empty page gives an
    empty text, and one without a URL is compared with others without one.
    """
    address = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(address, r"//[^/]*(/.*)$", 1)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"), path.alias("path"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(text or "") for text in batch.pop("html")]
            yield batch.assign(blocks=[blocks for blocks, _ in found], loose=[loose for _, loose in found])

    kind = pages.schema[key].dataType.simpleString()
    parsed = rows.mapInPandas(read, f"key {kind}, url string, host string, path string, blocks array<string>, loose array<int>")
    parsed = materialize(parsed.withColumn("number", F.monotonically_increasing_id()))
    # Codes of the blocks are enough to compare them. Pages with a marked article come after the host's others.
    site = F.struct("host", (F.size("loose") < F.size("blocks")).alias("marked"))
    codes = F.transform("blocks", lambda block: F.xxhash64(block))
    compared = parsed.where(F.size("blocks") > 0).select("number", "key", F.to_json(site).alias("host"), "path", codes.alias("blocks"), "loose")
    own = F.filter("blocks", lambda _, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    found = materialize(lines_of_sites(compared))
    texts = parsed.join(F.broadcast(found) if found.count() <= MOST_SENT else found, "number", "left").select("key", "url", F.array_join(own, "\n\n").alias("text"))
    return texts.select(F.col("key").alias(key), F.col("url").alias("url"), "text", F.char_length("text").cast("long").alias("n_chars"))
