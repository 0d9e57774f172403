"""Extract pages' main text with a style tree for each site.

All pages of a host are merged into one tree of block elements, a node for each path of
tags with their classes. A node gathers in how many ways pages style it and on how many
pages each of its texts appears. Contents that repeat from page to page have high entropy
over the pages and make a node unimportant; contents of single pages make it important.
Blocks of unimportant nodes are left out of each page.

Elements that state their purpose need no statistics: menus, footers, forms, adverts and
the like have no importance, articles and main parts have full importance. A class name
or id states a purpose only as a whole. One that merely begins or ends with such a word,
as "related-work" does, leaves the decision to the tree, inside articles too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
CONTENT = frozenset("article main".split())
ASIDE = frozenset("head nav footer aside form script style noscript template textarea title iframe object select button svg dialog menu noembed noframes".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar".split())
#: Class names and ids that state such a purpose as a whole, and hint at it as the first or last part of a name.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer login menu nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A start tag of the key ends an open element of these at once.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def _hints(names: str) -> bool:
    """Whether one of the names begins or ends with a word that states a purpose."""
    parts = [re.split("[-_]+", name) for name in names.lower().split()]
    return any(x[0] in ASIDE_NAMES or x[-1] in ASIDE_NAMES and x[0] not in ("has", "with", "no") for x in parts)


def _purpose(tag: str, attributes: dict[str, str], inside: int) -> int:
    """-1: never content; 1: content; 2: as the tree says, within content; else as the element around it."""
    if inside < 0 or tag in ASIDE or tag == "header" and inside == 0 or attributes.get("role", "").lower() in ASIDE_ROLES:
        return -1
    if tag in CONTENT or attributes.get("role", "").lower() == "main":
        return 1
    if tag not in ("html", "body"):
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if not ASIDE_NAMES.isdisjoint(names.lower().split()):
            return -1
        if inside == 1 and _hints(names):
            return 2
    return inside


def blocks(html: str | None) -> list[tuple[str, str, int, str]]:
    """The text blocks of a page in order: path, inline tags used, purpose (1 for content, else the tree decides) and text."""
    html = html or ""
    found: list[tuple[str, str, int, str]] = []
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    text: list[str] = []
    used: set[str] = set()

    def close_block() -> None:
        joined = " ".join("".join(text).split())
        if joined and stack[-1][2] >= 0:
            found.append((stack[-1][1], ",".join(sorted(used)), stack[-1][2], joined))
        text.clear()
        used.clear()

    at = 0
    while m := TAG.search(html, at):
        if m.start() > at:
            text.append(unescape(html[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        attributes = {a[0].lower(): a[1] or a[2] or a[3] for a in ATTRIBUTE.findall(m[3])} if m[3] and not m[1] else {}
        if not m[1] and tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in INLINE and not any(x[0] == tag for x in stack[1:]) and (m[1] or _purpose(tag, attributes, 1) == 1):
            used.add(tag)
            continue
        close_block()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            while len(stack) > 1 and stack[-1][0] in ENDS.get(tag, ()):
                stack.pop()
            label = tag + "".join(f".{x}" for x in attributes.get("class", "").split())
            if _hints(attributes.get("id", "")):  # a node of its own, whatever number the id has
                label += "#" + re.sub(r"\d+", "", attributes["id"])
            stack.append((tag, f"{stack[-1][1]}/{label}", _purpose(tag, attributes, stack[-1][2])))
    text.append(unescape(html[at:]))
    close_block()
    return found


def unimportant_nodes(pages: DataFrame, threshold: float = 0.2, decay: float = 0.9) -> DataFrame:
    """``host, paths``: the nodes of each site's tree whose importance is below the threshold.

    With m pages that have the node, l ways of styling it and their entropy P, and C the
    mean over its texts of one minus the entropy over pages (both to the base m), the
    importance is (1 - decay^l) P + decay^l C. A node of a single page has importance 1.
    Pages with the same html count once.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.host, batch.html, strict=True):
                styles: dict[str, str] = {}
                seen = set()
                for path, style, purpose, text in blocks(html):
                    if purpose != 1:
                        styles.setdefault(path, style)
                        seen.add((path, text))
                rows += [(host, p, "style", s) for p, s in styles.items()] + [(host, p, "text", t) for p, t in seen]
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "value"])

    once = pages.groupBy("host", F.xxhash64("html").alias("key")).agg(F.first("html").alias("html")).select("host", "html")
    counted = (
        once.mapInPandas(features, "host string, path string, kind string, value string")
        .groupBy("host", "path", "kind", F.xxhash64("value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nodes = counted.groupBy("host", "path").agg(
        F.sum(F.when(F.col("kind") == "style", F.col("n"))).alias("m"),
        F.count(F.when(F.col("kind") == "style", 1)).alias("l"),
        F.sum(F.when(F.col("kind") == "style", F.col("n") * F.log("n"))).alias("s"),
        (F.sum(F.when(F.col("kind") == "text", F.col("n") * F.log("n"))) / F.sum(F.when(F.col("kind") == "text", F.col("n")))).alias("t"),
    ).where("m > 1")
    log_m, weight = F.log("m"), F.pow(F.lit(decay), F.col("l"))
    styled, content = (log_m - F.col("s") / F.col("m")) / log_m, 1 - F.col("t") / log_m
    return nodes.where((1 - weight) * styled + weight * content < threshold).groupBy("host").agg(F.collect_set("path").alias("paths"))


def main_texts(pages: DataFrame, threshold: float = 0.2, broadcast_hosts: int = 100_000) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Blocks are joined in page order by one space, white space within them is one space,
    and character references are decoded. A null or empty html gives an empty text;
    pages whose URL has no host form one site. Sites with unimportant nodes are broadcast
    up to so many hosts, and joined by a shuffle beyond.
    """
    given = pages.select("page_id", "url", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    sites = unimportant_nodes(given, threshold).persist()
    few = sites.count() <= broadcast_hosts

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, paths in zip(batch.html, batch.paths, strict=True):
                low = set(paths) if paths is not None else ()
                texts.append(" ".join(text for path, _, purpose, text in blocks(html) if purpose == 1 or path not in low))
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts, "n_chars": [len(x) for x in texts]})

    kind = given.schema["page_id"].dataType.simpleString()
    return given.join(F.broadcast(sites) if few else sites, "host", "left").select("page_id", "url", "html", "paths").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )
