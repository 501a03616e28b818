"""Main text of web pages by the maximum-scoring subsequence of their words and tags.

A page is a sequence of blocks of words with tags between them.  Words score
positive and tags negative, by how often their element lies inside the
article on labelled pages; one linear scan finds the contiguous run of blocks
with the highest score.  Pages that mark their article themselves (an
``article`` or ``main`` element) are the labelled ones; the scan itself pays
no heed to these marks, which may hold a teaser as well as the story.  Parts that are never article text (menus, forms,
adverts, comments and the like) are left out wherever they stand.  Names alone
never drop an article, though: what holds one despite its name is scanned
by itself, and its score counts half.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    # A drawing closes itself, or ends at its end tag or where the page's text goes on.
    r"""|<svg\b(?:(?:[^<>"'/]|"[^"<]*"|'[^'<]*'|/(?!>))*+/>|.*?(?:</svg\s*>|(?=<(?:p|div|h[1-6]|[ou]l|li|table|section|article)\b)|\Z))"""
    # A tag that nothing closes ends where the next one begins, so that no character is looked at twice.
    r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|(?=<)|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that end a run of text; all others are inline.
BLOCKS = set("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that divide a page into sections.
SECTIONS = set("address aside details dialog div fieldset footer header section".split())
MARKS = {"article", "main"}
# Elements whose end tag may be left out: what a new one closes, and the elements beyond which it closes nothing.
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "option": (("option",), ("select", "datalist")), "tr": (("tr",), ("table",)),
          **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",)))}
# Elements, and parts of class names, ids and roles, that never hold article text.
NOISE_TAGS = set("aside button datalist dialog footer head input label menu nav object select".split())
NOISE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification "
    "outbrain overlay pager pagination popup promo promotion promoted recommendations recommended related reply respond "
    "search share sharing shares sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget".split())
# Name parts that turn the meaning round ("has-sidebar") or mark an article's own heading ("entry-header").
NOT_NOISE = {"has", "no", "with", "without"}
OWN_HEADER = {"article", "content", "entry", "post", "story"}
# Words that, beside a word of NOISE_NAMES, still name a piece of layout; any other word names a section's subject.
LAYOUT = set("area articles bar block body bottom box btn button buttons col column container content cta follow group heading icon icons "
             "inline inner item items label links list media more news note now panel posts row section slot stories teaser text title "
             "top unit us wrap wrapper zone".split())


class Block(NamedTuple):
    """Words between two block tags."""

    text: str
    key: str  # the element that holds them
    tags: list[str]  # elements other than marks opened or closed since the last block
    place: str  # 'article', 'main' or '' by the marks around it
    noise: bool
    part: tuple[int, int]  # (elements around it whose names speak against article text, number of the innermost)


def _names(attributes: str, article: bool = False, inside: bool = False) -> tuple[str, bool, bool]:
    """(first class or id, whether the element is hidden, whether its names speak against article text).

    Later parts of an article's names tell its subject ("category-social"), not what it is.  So do names
    ``inside`` an article that hold more than words of layout ("related-work").
    """
    first, hidden, doubtful = "", False, False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(
                r"display\s*:\s*none", value):
            hidden = True
        elif name in ("class", "id", "role"):
            for word in value.split():
                first = first or word
                parts = set(re.split(r"[-_]+", word))
                hits = parts & NOISE_NAMES
                if article:
                    hits &= {re.split(r"[-_]", word)[0]}
                elif inside and any(len(p) > 2 and not p.isdecimal() for p in parts - NOISE_NAMES - LAYOUT):
                    continue
                doubtful |= bool(hits) and not parts & NOT_NOISE and not (hits == {"header"} and parts & OWN_HEADER)
    return first, hidden, doubtful


def read_blocks(html: str) -> list[Block]:
    """The page's blocks of words in order; scripts, styles, comments and the title are dropped."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, str, tuple, str]] = [("", "", "", (False, (0, 0)), "")]  # tag, key, place, (noise, part), block's key
    outer, holds = [(0, 0)], [True]  # of each part, the part around it and whether it holds an article or a page's headline
    headers: dict[int, bool] = {}  # parts that are headers inside a section, and whether they are free of menus
    places: defaultdict[str, list[int]] = defaultdict(lambda: [0])  # where each tag is open in the stack, 0 for nowhere
    text: list[str] = []
    tags: list[str] = []
    standing = stack[0][3]

    def close(at: int) -> None:
        while len(stack) > at:
            places[stack.pop()[0]].pop()

    def end_block() -> None:
        nonlocal tags
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(Block(words, stack[-1][4], tags, stack[-1][2], *standing))
            tags = []

    for _, closing, tag, attributes, words in TOKEN.findall(html):
        if words:
            if stack[-1][3] != standing:  # an inline part with another standing is a block of its own
                end_block()
                standing = stack[-1][3]
            text.append(words)
            continue
        tag = tag.lower()
        if not tag or tag in VOID or attributes.endswith("/") and (tag == "math" or places["math"][-1]):
            if tag in ("br", "hr"):
                text.append(" ")
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("td", "th"):
            text.append(" ")
        if closing:
            if at := places[tag][-1]:
                if tag not in MARKS:
                    tags.append(stack[at][1])
                close(at)
            continue
        if tag in CLOSES:
            same, around = CLOSES[tag]
            at = max(places[t][-1] for t in same)
            if at > max(places[t][-1] for t in around):
                close(at)
        elif tag == "p" and stack[-1][0] == "p":  # a paragraph ends where the next one starts
            close(len(stack) - 1)
        _, _, place, (noise, part), block_key = stack[-1]
        name, hidden, doubtful = _names(attributes, tag == "article", bool(place)) if attributes else ("", False, False)
        whole = tag in ("html", "body", "main")
        if tag == "nav" and part[1] in headers:
            headers[part[1]] = False
        own_header = tag == "header" and not place and stack[-1][0] in SECTIONS
        noise = (noise or hidden and not whole or tag == "header" and not place and not own_header
                 or tag in NOISE_TAGS and not (tag == "button" and place and places["p"][-1]))
        if not noise and (doubtful and not whole or tag == "form" or own_header):
            outer.append(part)
            holds.append(False)
            part = part[0] + (doubtful or not own_header), len(outer) - 1
            if own_header:
                headers[part[1]] = not doubtful
        if not noise and (tag in MARKS or tag == "h1"):
            at = part[1]
            while not holds[at]:
                holds[at], at = True, outer[at][1]
        key = f"{tag}.{name}" if name else tag
        if tag in MARKS and place != "article" and not noise:
            place = tag
        places[tag].append(len(stack))
        stack.append((tag, key, place, (noise, part), key if tag in BLOCKS else block_key))
        if tag not in MARKS:
            tags.append(key)
    end_block()
    out = []
    for b in blocks:
        noise, part = b.noise or not holds[b.part[1]] or headers.get(b.part[1]) is False, b.part
        while headers.get(part[1]) and not noise:  # a headline's own header belongs to the text below it
            part = outer[part[1]]
        out.append(b._replace(noise=noise, part=part))
    return out


def count_elements(html: str) -> Counter:
    """Words ("w") and tags ("t") of each element inside and outside the article, as (kind, inside, element).

    A page whose mark holds less than half of its words has no counts: it may mark a teaser.
    """
    seen: Counter = Counter()
    blocks = [b for b in read_blocks(html) if not b.noise]
    sizes = [b.text.count(" ") + 1 for b in blocks]
    mark = "article" if any(b.place == "article" for b in blocks) else "main"
    if 2 * sum(n for b, n in zip(blocks, sizes) if b.place == mark) >= sum(sizes):
        for b, n in zip(blocks, sizes):
            seen["w", b.place == mark, b.key] += n
            seen.update(("t", b.place == mark, t) for t in b.tags)
    return seen


def shares(seen: Counter) -> tuple[dict[str, float], dict[str, float]]:
    """Share of words, and of tags, inside the article for each element."""
    return tuple({k: (seen[kind, True, k] + 1) / (seen[kind, True, k] + seen[kind, False, k] + 2)
                  for k in {key for other, _, key in seen if other == kind}} for kind in "wt")


def learn_weights(pages: Iterator[str]) -> tuple[dict[str, float], dict[str, float]]:
    """``shares`` over pages that mark their article."""
    return shares(sum(map(count_elements, pages), Counter()))


def _divided(block: Block) -> bool:
    """Whether a section begins or ends between the last block and this one."""
    return any(t.partition(".")[0] in SECTIONS for t in block.tags)


def best_run(blocks: list[Block], weights: tuple[dict[str, float], dict[str, float]], tag_cost: float = 2.0
             ) -> tuple[float, int, int]:
    """(score, first, end) of the run of blocks with the highest score, with the rest of the sections it begins and ends in."""
    words, tags = weights
    best = score = 0.0
    start = first = last = 0
    for i, b in enumerate(blocks):
        score -= tag_cost * sum(1 - tags.get(t, 0.5) for t in b.tags)
        if score <= 0:
            score, start = 0.0, i
        score += (b.text.count(" ") + 1) * words.get(b.key, 0.5)
        if score > best:
            best, first, last = score, start, i + 1
    # Short paragraphs and lists at either end belong to the run, as do short blocks set like their neighbour.
    while 0 < last < len(blocks) and (not _divided(blocks[last]) or set(blocks[last].tags) <= {blocks[last - 1].key}):
        last += 1
    while 0 < first < last and (not _divided(blocks[first]) or set(blocks[first].tags) <= {blocks[first - 1].key}):
        first -= 1
    # So does a headline with no more than two blocks (author, date) below it.
    first = next((i for i in range(first - 1, max(-1, first - 4), -1) if blocks[i].key.partition(".")[0] == "h1"), first)
    return best, first, last


def main_text(html: str, weights: tuple[dict[str, float], dict[str, float]]) -> str:
    """The best run of blocks, one a line.  Elements that no labelled page has count as inside half the time."""
    parts: dict[tuple[int, int], list[Block]] = defaultdict(list)
    for b in read_blocks(html):
        if not b.noise:
            parts[b.part].append(b)
    best, text = 0.0, []
    for (doubts, _), blocks in parts.items():
        score, first, last = best_run(blocks, weights)
        if score * 0.5 ** min(doubts, 50) > best:
            best, text = score * 0.5 ** min(doubts, 50), blocks[first:last]
    return "\n".join(b.text for b in text)


def extract_main_text(pages: DataFrame, labelled_pages: int = 500, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text) per row; a null, empty or article-less page gives an empty text.

    The weights are fitted on at most ``labelled_pages`` different pages that
    mark their article (those with the smallest hashes); their elements are
    counted in tasks and only the counts are collected.  The text is taken
    from every whole page.  Repeated rows each get theirs; other columns are
    ignored.
    """
    html = F.col(html_col)
    labelled = (pages.where(html.rlike("(?i)<(?:article|main)[ >]"))
                .select(html.alias("html"), F.xxhash64(html).alias("hash")))
    chosen = [r.hash for r in labelled.groupBy("hash").count().orderBy("hash").limit(labelled_pages).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h in batch["html"]:
                if seen := count_elements(h.as_py()):
                    yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "key": key, "n": n}
                                                      for (k, i, key), n in seen.items()])

    counts = (labelled.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.first("html").alias("html"))
              .select("html").mapInArrow(count, "kind string, inside boolean, key string, n long")
              .groupBy("kind", "inside", "key").agg(F.sum("n").alias("n")))
    weights = shares(Counter({(r.kind, r.inside, r.key): r.n for r in counts.collect()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(h.as_py() or "", weights) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(text, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
