"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element. Lines of menus,
adverts, comments and the like count as empty; markup without text makes no
line. The text lengths summed over a sliding window of lines surge in running
text and dive to nothing where it ends; the text between two dives is kept if it
surges. Article elements are a hint: their edges count as dives, and text in them
weighs more.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3      # lines summed
SURGE = 80      # characters in a window that mark running text, or the page's most if it has fewer
ARTICLE = 80    # weight of a character inside an article element

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg math object".split())
# Elements, and names in class, id or role, that hold no article text. A longer name
# counts by its first part (sidebar-left), or by its last after a word for a place
# (site-header); has-sidebar describes something else.
ASIDE = frozenset("head nav header footer aside form menu dialog button select fieldset".split()) | RAW
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs header footer masthead cookie cookies consent notice notices alert popup modal "
    "overlay comment comments respond disqus reply replies share sharing social related recommended newsletter subscribe "
    "subscription signup login search pagination pager toolbar widget complementary contentinfo".split())
PLACES = frozenset("site page main global top bottom left right primary secondary mobile desktop floating sticky".split())
MAIN = frozenset(("article", "main"))
END_OPTIONAL = frozenset("p li dt dd tr td th option".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|[^<]+|<", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")


def names_aside(name: str) -> bool:
    parts = [p.rstrip("0123456789").lower() for p in PARTS.split(name) if p]
    return bool(parts) and (parts[0] in ASIDE_WORDS or parts[-1] in ASIDE_WORDS and all(p in PLACES for p in parts[:-1]))


def is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in MAIN and not attributes or name in ("html", "body"):
        return False
    return any(names_aside(w) for m in NAMED.findall(attributes) for w in "".join(m).split())


def lines_of(page: str) -> list[tuple[str, bool, bool, bool]]:
    """(text, inside an article element, made of links only, something was left
    out) of every line, in page order. Lines without article text are empty."""
    lines, parts, plain, left_out = [], [], False, False
    stack: list[tuple[str, bool, bool, bool]] = []   # name, aside, article, link

    def end_line() -> None:
        nonlocal plain, left_out
        text = " ".join(html.unescape("".join(parts)).split())
        lines.append((text, bool(stack) and stack[-1][2], bool(text) and not plain, left_out))
        parts.clear()
        plain = left_out = False

    at, end = 0, len(page)
    while at < end:
        m = TOKEN.match(page, at)
        at = m.end()
        name = m[2]
        if name is None:
            piece = m[0]
            if piece[0] != "<" or len(piece) == 1:
                if stack and stack[-1][1]:
                    left_out = left_out or not piece.isspace()
                else:
                    parts.append(piece)
                    plain = plain or not (stack and stack[-1][3]) and not piece.isspace()
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            end_line()
        if m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in VOID:
            continue
        if name in RAW and not m[3].endswith("/"):   # its content is no markup
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else end
            continue
        if name not in INLINE:   # a new block ends an open paragraph, a new item the item before
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] == name and name in END_OPTIONAL:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        _, aside, article, link = stack[-1] if stack else ("", False, False, False)
        stack.append((name, aside or is_aside(name, m[3]), article or name in MAIN, link or name == "a"))
    end_line()
    return lines


def surge_of(texts: list[str]) -> int:
    """The most characters that a window of lines holds."""
    return max(sum(map(len, texts[i:i + WINDOW])) for i in range(len(texts)))


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, two line feeds between them."""
    runs: list[tuple[bool, list[str]]] = []    # between two dives: inside an article element, lines
    gap = 0
    for text, inside, links, left_out in lines_of(page or ""):
        if text and (inside or not links):
            if not runs or gap >= WINDOW or inside != runs[-1][0]:
                runs.append((inside, []))
            else:
                runs[-1][1].extend([""] * gap)
            runs[-1][1].append(text)
            gap = 0
        elif text or left_out:
            gap += 1
    scores = [surge_of(texts) * (ARTICLE if inside else 1) for inside, texts in runs]
    least = min(SURGE, max(scores, default=0))
    return "\n\n".join(t for (_, texts), score in zip(runs, scores) if score >= least for t in texts if t)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text`` and its length ``n_chars``.

    Whole pages are read; a null or empty page, or one without running text,
    gives an empty text. Other columns are kept as they are.
    """
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    schema = pages.select(*others).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(page.as_py()) for page in b.column(len(others))]
            made = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *made], names=[*others, "text", "n_chars"])

    return pages.select(*others, "html").mapInArrow(run, schema)


def run_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", F.col("html"))
    return extract(pages)
