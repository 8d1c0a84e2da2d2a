"""Main text of web pages, with the template deduced from pages of the same host.

A page is read as containers such as ``div.content`` and whole blocks of text inside them.
Blocks with the same occurrence vector, that is the same number of times on the same pages
of a host, form an equivalence class. A class is nested in the class of its container, and
is template if it is on enough of the pages that have the container. On each page its
blocks must stand in the order of the class; what lies in the slots between them is the
page's own text. The containers that hold the article are picked by a vote of the host's
pages. Names such as ``comments`` only count inside an article if the container recurs on
other pages, so no name alone removes a part of an article. Text on few pages stays,
because a passage that several articles quote looks just like that; an article that was
published again counts once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.url_rules import url_host

# A class is template on this share of the different pages that have its container, and on so
# many of them. On fewer pages, two at least, it needs the larger share, and is only believed
# outside article elements and where most of a page's text is its own.
MIN_PAGES = 8
MIN_SHARE = 0.5
FEW_PAGES_SHARE = 0.75
# Containers on this share of a host's pages, three at least, belong to its layout.
LAYOUT_SHARE = 0.1
# Pages of a host are dealt to so many keys, each with a copy of the template.
SPREAD = 16

_RAW = "script|style|noscript|template|svg|textarea|select|iframe|object|button|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTR = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_CONTAINERS = frozenset(
    "html head body div section article main nav header footer aside form fieldset ul ol dl table figure details".split()
)
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address hr figcaption summary".split())
_NAMED = re.compile(r"(article|main)\b")
_ASIDE = frozenset("head nav footer aside form fieldset".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu menubar nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer masthead comment comments disqus replies cookie cookies consent "
    "notice notices alert newsletter subscribe subscription popup modal overlay share sharing social related "
    "recommended widget login signup search complementary contentinfo".split()
)


class Block(NamedTuple):
    """A block of text: its containers from the outside in, whether their tags set it aside,
    and the outermost one whose name speaks against article text, if any."""

    path: tuple[str, ...]
    aside: bool
    suspect: tuple[str, ...]
    text: str


def blocks(html: str) -> Iterator[Block]:
    """The page's text blocks in order, tolerant of unclosed tags and cut-off pages."""
    stack: list[tuple[str, Block]] = []  # each open container's tag, and a block right inside it
    top = Block((), False, (), "")
    leaf, text, at = top, [], 0

    def flush() -> Iterator[Block]:
        whole = " ".join(unescape("".join(text)).split())
        text.clear()
        if whole:
            yield leaf._replace(text=whole)

    for token in _TOKEN.finditer(html):
        text.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _CONTAINERS and tag not in _LEAVES:
            continue
        yield from flush()
        if token["close"]:
            if tag in _CONTAINERS and any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
            leaf = stack[-1][1] if stack else top
            continue
        if tag == "body":
            stack.clear()  # also ends a head that was left open
        outer = stack[-1][1] if stack else top
        names = " ".join(a.strip("\"'") for a in _ATTR.findall(token["attrs"])).lower()
        named = bool(names) and tag not in ("html", "body") and not _ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", names))
        path = (*outer.path, f"{tag}.{names}" if names else tag)
        suspect = outer.suspect or (path if named else ())
        if tag in _LEAVES:
            leaf = outer._replace(suspect=suspect)
            continue
        header = tag == "header" and not any(s[0] in ("article", "main") for s in stack)
        leaf = Block(path, outer.aside or tag in _ASIDE or header, suspect, "")
        stack.append((tag, leaf))
    text.append(html[at:])
    yield from flush()


def text_token(path: tuple[str, ...], text: str = "") -> int:
    """The identity of a text block within its host, or of a container if there is no text."""
    digest = blake2b("\0".join((*path, text)).encode("utf-8", "replace"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def main_container(found: list[Block]) -> str | None:
    """The longest article or main element, else the innermost container with nine tenths of
    the text, both judged without suspect blocks unless there are no others."""
    found = [b for b in found if not b.suspect] or found
    chars: dict[tuple[str, ...], int] = {}
    for block in found:
        for depth in range(1, len(block.path) + 1):
            path = block.path[:depth]
            chars[path] = chars.get(path, 0) + len(block.text)
    named = [path for path in chars if _NAMED.match(path[-1])]
    if named:
        return ">".join(max(named, key=lambda path: (chars[path], path)))
    total = sum(len(block.text) for block in found)
    return ">".join(max((path for path in chars if chars[path] >= 0.9 * total), key=len, default=())) or None


PAGES = "host string, page long, main string, texts array<long>, containers array<long>, marks array<long>, places array<long>"


def page_tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page with text: a hash of it, its main container, and its different text
    blocks with the container of each, a mark of the page and the number of times it shows
    the block, and the block's first place. A container also stands as a text of its own."""
    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"], strict=True):
            found = [b for b in blocks(html or "") if not b.aside]
            if not found:
                continue
            tokens = [(text_token(b.path, b.text), text_token(b.path)) for b in found]
            page = hash(tuple(t for t, _ in tokens))
            times = Counter(tokens)
            places = {token: place for place, token in reversed(list(enumerate(tokens)))}
            holders = {c for _, c in tokens} | {text_token(path) for path in {b.suspect for b in found if b.suspect}}
            texts, containers = zip(*places, *((c, c) for c in holders), strict=True)
            marks = [hash((page, times[token])) for token in places] + [0] * len(holders)
            rows.append((host, page, main_container(found), texts, containers, marks, [*places.values(), *[0] * len(holders)]))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAGES.split(", ")])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, classes, support, layout, mains): the template of each host.

    ``pages`` has ``host`` and ``html``. ``fixed`` are the template's text blocks, class by
    class in page order, with the class of each and its number of pages beside them.
    ``layout`` are the host's recurring containers. ``mains`` are those that eight different
    pages or most pages of the host name as their main one, the best first.
    """
    different = stored(pages.mapInPandas(page_tokens, PAGES).dropDuplicates(["host", "page"]))
    common = stored(
        different.select("host", F.explode(F.arrays_zip("texts", "containers", "marks", "places")).alias("token"))
        .groupBy("host", F.col("token.texts").alias("text"), F.col("token.containers").alias("container"))
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.bit_xor("token.marks").alias("vector"),
            F.avg("token.places").alias("place"),
        )
        .where("pages > 1")
    )
    counts = different.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    holders = common.where("text = container").select("host", "container", F.col("pages").alias("holder_pages"))
    share = F.when(F.col("pages") >= MIN_PAGES, MIN_SHARE).otherwise(FEW_PAGES_SHARE)
    classes = (
        common.where("text != container")
        .groupBy("host", "container", "vector", "pages")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text")))["text"].alias("texts"))
        .join(holders, ["host", "container"])
        .where(F.col("pages") >= share * F.col("holder_pages"))
    )
    fixed = (
        classes.withColumn("class", F.xxhash64("container", "vector"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("texts", "class", "pages")).alias("all"))
        .select(
            "host",
            F.flatten("all.texts").alias("fixed"),
            F.flatten(F.transform("all", lambda c: F.array_repeat(c["class"], F.size(c["texts"])))).alias("classes"),
            F.flatten(F.transform("all", lambda c: F.array_repeat(c["pages"], F.size(c["texts"])))).alias("support"),
        )
    )
    layout = (
        holders.join(counts, "host")
        .where((F.col("holder_pages") >= 3) & (F.col("holder_pages") >= LAYOUT_SHARE * F.col("all_pages")))
        .groupBy("host")
        .agg(F.collect_list("container").alias("layout"))
    )
    votes = different.groupBy("host", "main").agg(F.count(F.lit(1)).alias("votes"))
    named = F.col("main").rlike(r"(^|>)(article|main)\b[^>]*$")
    mains = (
        votes.join(counts, "host")
        .where((F.col("votes") >= MIN_PAGES) | (2 * F.col("votes") > F.col("all_pages")))
        .where("main is not null")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct(named.alias("named"), "votes", "main")), asc=False)["main"].alias("mains"))
    )
    return mains.join(fixed, "host", "full").join(layout, "host", "full")


class Template(NamedTuple):
    """A host's template, as ``deduce_templates`` gives it."""

    fixed: Sequence[int] = ()
    classes: Sequence[int] = ()
    support: Sequence[int] = ()
    layout: Sequence[int] = ()
    mains: Sequence[str] = ()


def template_places(tokens: list[int], template: Template, few_pages: bool) -> set[int]:
    """The places of a page's blocks that belong to the template: all blocks of each class
    that the page shows in the order of the class. ``few_pages`` picks the classes that rest
    on few pages, else those that rest on many."""
    places: dict[int, list[int]] = {}
    for place, token in enumerate(tokens):
        places.setdefault(token, []).append(place)
    found: dict[int, list[list[int]]] = {}
    for text, group, pages in zip(template.fixed, template.classes, template.support, strict=True):
        if text in places and (pages < MIN_PAGES) == few_pages:
            found.setdefault(group, []).append(places[text])
    ordered = (group for group in found.values() if all(a[0] < b[0] for a, b in pairwise(group)))
    return {place for group in ordered for same in group for place in same}


def own_text(html: str | None, template: Template) -> str:
    """The page's text in the slots of the template's main container, one line for each block."""
    found = [b for b in blocks(html or "") if not b.aside]
    paths = [f"{'>'.join(b.path)}>" for b in found]
    main = next((m for m in template.mains if any(p.startswith(f"{m}>") for p in paths)), None) or main_container(found)
    if main is not None:
        found = [b for b, path in zip(found, paths, strict=True) if path.startswith(f"{main}>")]
    last = (main or "").rpartition(">")[2]
    if last.startswith(("html", "body")) or not last:  # no container of the article's own
        found = [b for b in found if not b.suspect] or found
    elif len(template.layout):
        layout = set(template.layout)
        found = [b for b in found if not b.suspect or text_token(b.suspect) not in layout]
    if len(template.fixed):
        tokens = [text_token(b.path, b.text) for b in found]
        fixed = template_places(tokens, template, few_pages=False)
        if not _NAMED.match(last):
            few = template_places(tokens, template, few_pages=True) - fixed
            rest = sum(len(b.text) for place, b in enumerate(found) if place not in fixed)
            if 2 * sum(len(found[place].text) for place in few) < rest:  # else a copied article
                fixed |= few
        found = [b for place, b in enumerate(found) if place not in fixed]
    return "\n".join(b.text for b in found)


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` without its html, with the article's text in column ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, character references decoded and white space inside a
    block made one space; blocks are joined by line feeds. Null and empty pages give an
    empty text, an empty table an empty one. Repeated pages are all kept. The only page of a
    host keeps all blocks of its main container. An existing column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text")]
    source = pages.withColumns({"__host": url_host(F.col(url_col)), "__html": F.col(html_col).cast("string")})
    templates = deduce_templates(source.select(F.col("__host").alias("host"), F.col("__html").alias("html")))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html, *parts in batches:
            templates = (Template(*(() if part is None else part for part in row)) for row in zip(*parts, strict=True))
            yield pd.Series([own_text(h, t) for h, t in zip(html, templates, strict=True)], dtype=object)

    copies = templates.select(
        *[F.col(c).alias(f"__{c}") for c in templates.columns], F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__key")
    )
    dealt = source.withColumn("__key", F.pmod(F.xxhash64(url_col, "__html"), F.lit(SPREAD)).cast("int"))
    return dealt.join(copies, ["__host", "__key"], "left").select(
        *[F.col(f"`{c}`") for c in kept], extract("__html", *[f"__{c}" for c in Template._fields]).alias("text")
    )
