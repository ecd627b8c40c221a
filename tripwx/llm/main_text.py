"""Main text of web pages.

Every page is compared with the different page whose URL path is nearest on the
same host: their lines are aligned by longest common subsequence, and shared
lines that the site's template has put there are deleted.  Exact copies on a
host count as one page there, at the first of their paths.

Structure says which shared lines are the template's.  On pages without a marked
article (``article``, ``main``) all of them are.  A marked article quotes other
articles and appears under several addresses, so there shared lines go only if
the other page shows them outside its article, in a menu, footer, notice or the
like, and at least two in a row: a single sentence may well be quoted there.
"""

from __future__ import annotations

import hashlib
import html
import os.path
import re
from bisect import bisect_left

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.llm.common import saved, with_rank

#: Elements whose content is never main text.
DROPPED = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
#: Words in a class, id or role that mark such content.  Inside an article only whole class and role names
#: count, because headings and sections there are named after their subject ("Social_history", "related-work").
MARKS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice gdpr nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar complementary footer contentinfo comment comments disqus share social related newsletter subscribe popup modal search".split()
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CELLS, _ROWS, _LISTS = frozenset(["td", "th"]), frozenset(["tbody", "thead", "tfoot"]), frozenset(["ul", "ol", "menu"])
#: Elements whose end tag may be missing: what a new element closes, and the elements beyond which it closes nothing.
CLOSED = {
    "li": (frozenset(["li"]), _LISTS),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(_CELLS, (_CELLS, frozenset(["table", "tr"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(_ROWS, (_ROWS, frozenset(["table"]))),
}
#: Elements that close an open paragraph, and those beyond which they don't.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
PARAGRAPH = (frozenset(["p"]), frozenset("button caption object table td template th".split()))
#: Pages of one host that are compared in one task.
GROUP = 64

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_MARK = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _marked(attributes: str, article: bool) -> bool:
    """Whether an element's names mark it as something else than main text."""
    named = [(m[1].lower(), m[2].strip("\"'").lower()) for m in _MARK.finditer(attributes)]
    if article:
        return any(not MARKS.isdisjoint(names.split()) for what, names in named if what != "id")
    return any(not MARKS.isdisjoint(re.split(r"[^a-z0-9]+", names)) for _, names in named)


def _staying(name: str, open_: list[tuple[str, bool, bool]]) -> int:
    """How many of the open elements stay open when an element ``name`` starts."""
    stay = len(open_)
    for ends, bounds in ([PARAGRAPH] if name in BLOCKS else []) + ([CLOSED[name]] if name in CLOSED else []):
        for k in range(stay - 1, -1, -1):
            if open_[k][0] in ends:
                stay = k
            if open_[k][0] in ends or open_[k][0] in bounds:
                break
    return stay


def all_lines(page: str | None) -> tuple[bool, list[tuple[str, bool]]]:
    """Whether the page marks its article, and all its lines (blocks), each with whether structure allows it as main text.

    Character references are decoded and white space inside a line is one space.
    """
    lines: list[tuple[str, bool, bool]] = []  # line, dropped, inside an article
    open_: list[tuple[str, bool, bool]] = []  # name, dropped, inside an article
    dropped = article = marked = False
    text: list[str] = []

    def close_line() -> None:
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                lines.append((line, dropped, article))
            text.clear()

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name or name in INLINE and not _MARK.search(token["rest"]) and not token["end"]:
            continue
        if token["end"]:
            places = [k for k, x in enumerate(open_) if x[0] == name]
            if places:
                if dropped or name not in INLINE:
                    close_line()
                del open_[places[-1] :]
                _, dropped, article = open_[-1] if open_ else ("", False, False)
            elif name not in INLINE:
                close_line()
            continue
        if name not in INLINE:
            close_line()
            if (stay := _staying(name, open_)) < len(open_):
                del open_[stay:]
                _, dropped, article = open_[-1] if open_ else ("", False, False)
        if name in EMPTY:
            continue
        inside = article or name in ("article", "main")
        if name == "header" and not inside or name in DROPPED or name not in ("html", "body", "article", "main") and _marked(token["rest"], article):
            close_line()
            dropped = True
        elif inside and not article and not dropped:
            article = marked = True
        open_.append((name, dropped, article))
    text.append(page[at:])
    close_line()
    return marked, [(line, not gone and inside == marked) for line, gone, inside in lines]


def page_lines(page: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the lines of the article or else of the whole page."""
    marked, lines = all_lines(page)
    return marked, [line for line, main in lines if main]


def shared(own: list, other: list) -> dict[int, int]:
    """Positions in ``own`` of a longest common subsequence with ``other``, each with its position there."""
    places: dict = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends: list[int] = []  # smallest end in other of a common run of each length
    last: list[tuple[int, tuple | None]] = []
    for k, line in enumerate(own):
        for place in reversed(places.get(line, [])):
            length = bisect_left(ends, place)
            step = (k, place, last[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                last.append(step)
            else:
                ends[length], last[length] = place, step
    out, step = {}, last[-1] if last else None
    while step:
        out[step[0]] = step[1]
        step = step[2]
    return out


def template_lines(marked: bool, own: list, own_main: list[bool], other: list, other_main: list[bool]) -> set[int]:
    """Positions in ``own`` of main text that the template of both pages has put there."""
    both = shared(own, other)
    if marked:
        outside = {j: place for j, place in both.items() if not other_main[place]}
        both = {j: place for j, place in outside.items() if outside.get(j - 1) == place - 1 or outside.get(j + 1) == place + 1}
    return {j for j in both if own_main[j]}


def _host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _compare(pages: pd.DataFrame) -> pd.DataFrame:
    """For a run of pages in URL order, which lines of main text the template has put there, by comparison with the nearer neighbour."""
    pages = pages.sort_values("_rank")
    rows = list(zip(pages["_host"], pages["_marked"], pages["_path"], pages["_lines"].map(list), pages["_main"].map(list), pages["_same"], pages["_own"]))
    out = []
    for k, (host, marked, path, lines, main, same, own) in enumerate(rows):
        near = [r for r in rows[max(0, k - 1) : k] + rows[k + 1 : k + 2] if host and r[:2] == (host, marked)] if own else []
        if near:
            _, _, _, other, other_main, _, _ = max(near, key=lambda r: len(os.path.commonprefix([r[2], path])))
            if gone := template_lines(marked, lines, main, other, other_main):
                kept = [j for j, is_main in enumerate(main) if is_main]
                out.append((host, same, [n for n, j in enumerate(kept) if j in gone]))
    return pd.DataFrame(out, columns=["_host", "_same", "_gone"])


_PAGE = "struct<text: array<string>, marked: boolean, lines: array<bigint>, main: array<boolean>, same: binary>"


def _read(pages: pa.Array) -> pa.Array:
    """Main text by structure, and the lines to compare as hashes, which are far smaller."""
    out = []
    for page in pages.to_pylist():
        marked, lines = all_lines(page)
        text = [line for line, main in lines if main]
        if not marked:
            lines = [(line, True) for line in text]
        hashes = [hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest() for line, _ in lines]
        main = [is_main for _, is_main in lines]
        same = hashlib.blake2b(b"".join(hashes) + bytes(main) + bytes([marked]), digest_size=16).digest()
        out.append({"text": text, "marked": marked, "lines": [int.from_bytes(h, "big", signed=True) for h in hashes], "main": main, "same": same})
    kinds = [("text", pa.list_(pa.string())), ("marked", pa.bool_()), ("lines", pa.list_(pa.int64())), ("main", pa.list_(pa.bool_())), ("same", pa.binary())]
    return pa.array(out, pa.struct(kinds))


def main_text(pages: DataFrame, content: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """(key, url, text) of every page; the text is empty where a page has none.

    Null and repeated keys stay as they are.  Pages without a URL, or without a different page
    on their host, keep all lines that their structure allows.  Only pages with and without a
    marked article are compared among themselves, because they come from different templates.

    Pages are read twice, so that comparing them moves and stores hashes of lines instead of texts.
    """
    host, path = _host_and_path(F.coalesce(F.col(url), F.lit("")))
    read = pages.select(
        F.col(key).alias("_id"), F.col(url).alias("_url"), host.alias("_host"), path.alias("_path"), F.arrow_udf(_read, _PAGE)(F.col(content)).alias("_page")
    )
    compared = read.select("_host", "_path", *(F.col(f"_page.{c}").alias(f"_{c}") for c in ("marked", "lines", "main", "same"))).filter("_host != ''")
    distinct = compared.groupBy("_host", "_marked", "_same").agg(F.min("_path").alias("_path"), F.first(F.struct("_lines", "_main")).alias("_all")).select("*", "_all.*").drop("_all")
    ranked = with_rank(distinct, ["_host", "_marked", "_path", "_same"], "_rank")
    group = F.expr(f"_rank div {GROUP}")
    # The first and last page of a group are also shown to the group beside it.
    side = F.when(F.col("_rank") % GROUP == 0, group - 1).when(F.col("_rank") % GROUP == GROUP - 1, group + 1)
    shown = ranked.withColumn("_own", F.lit(True)).withColumn("_group", group).unionByName(
        ranked.withColumn("_own", F.lit(False)).withColumn("_group", side).filter(F.col("_group").isNotNull())
    )
    template = saved(shown.groupBy("_group").applyInPandas(_compare, "_host string, _same binary, _gone array<int>"), "template-lines")
    texts = read.select("_id", "_url", "_host", F.col("_page.text").alias("_text"), F.col("_page.same").alias("_same")).join(template, ["_host", "_same"], "left")
    own = F.filter("_text", lambda line, k: F.col("_gone").isNull() | ~F.array_contains("_gone", k))
    return texts.select(F.col("_id").alias(key), F.col("_url").alias(url), F.array_join(own, " ").alias("text"))
