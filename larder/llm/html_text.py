"""Main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides a block
from where it stands, its link density, its length and its share of stop words.
Blocks without a clear sign stay open, and the second pass gives each of them the
label of the nearest decided blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ship_package

# Comments, elements whose content is no markup, declarations, form controls up to the next block, and tags.
# An unfinished one runs to the page's end. Quotes in a tag count only where a value begins.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?:select|button)\b[^>]*>[^<]*(?:<(?!/?(?:select|button|p|div|article|main|section|header|footer|nav|aside|form|table|[uo]l|h[1-6])\b)[^<]*)*+(?:</(?:select|button)\s*>)?"
    r"|<(/?)([a-z][a-z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)|[^>])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
BOILERPLATE = set("nav footer aside form menu dialog head".split())
CONTENT = set("article main".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SIGN = (
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|popup|modal|sidebar|comments?|disqus|respond|menu|nav|navigation"
    r"|navbar|breadcrumbs?|footer|masthead|newsletter|subscribe|share|social|related)"
)
# Words that say how a part is laid out, not what it is about.
LAYOUT = r"(?:area|articles|bar|block|body|box|buttons?|container|content|form|group|inner|item|links?|list|media|panel|posts|section|stories|thread|widget|wrap|wrapper|\d+)"
SIGNS = re.compile(rf"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z]){SIGN}(?![a-z])", re.IGNORECASE)
# A name that consists of such words alone.
PLAIN_SIGNS = re.compile(
    rf"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:{LAYOUT}[-_]+)*{SIGN}(?:[-_]+(?:{LAYOUT}|{SIGN}))*(?=[\s\"'>]|\Z)", re.IGNORECASE
)
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they you were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "le la les de des du et en un une que qui dans pour par sur est au ne pas plus avec se ce il sont ou "
    "el los las del y que en un una por con no para es al lo como más o su se sus pero".split()
)


@dataclass
class Block:
    """One block of text: what it says and where it stands."""

    content: bool
    boilerplate: bool
    doubtful: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def page_blocks(page: str, holders: frozenset[int] = frozenset()) -> list[Block]:
    """The page's blocks with text, in page order.

    ``holders`` are the positions of tags whose elements hold the main text, so
    that neither their names nor their classes make them surroundings. They are
    known once <main> or the first <article> begins; the page is then read again.
    Inside the main text a name such as ``related-work`` may tell what the text is
    about: its blocks are doubtful, and their content decides.
    """
    blocks, stack, links, at = [], [], 0, 0
    begun, marked, opened = set(), None, Counter()
    block = Block(False, False)
    # Whether a paragraph has been seen, and how many blocks have been looked at for that.
    told, looked_at = False, 0

    def put(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text.strip()) if links else 0

    for tag in MARKUP.finditer(page):
        put(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        elif name == "br":
            block.parts.append(" ")
        if not name or name in INLINE:
            continue
        if tag[2]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID and name != "p":
            outer = stack[-1] if stack else ("", False, False, False, 0)
            inside = outer[1] or name in CONTENT
            sign = bool(name not in ("html", "body") and SIGNS.search(tag[4]))
            plain = sign and (not outer[1] or name in CONTENT or bool(PLAIN_SIGNS.search(tag[4])))
            aside = outer[2] or tag.start() not in holders and (name in BOILERPLATE or (name == "header" and not inside) or plain)
            stack.append((name, inside, aside, outer[3] or (sign and not plain), tag.start()))
            opened[name] += 1
            if name in CONTENT and name not in begun:
                # An article below the main text is a comment or a teaser.
                while not told and looked_at < len(blocks):
                    told = len(blocks[looked_at].text()) >= 70 and bool(first_label(blocks[looked_at]))
                    looked_at += 1
                first = name == "main" or not told
                if name == "article" and sign and tag.start() not in holders:
                    if first and not marked:
                        marked = holders.union(entry[4] for entry in stack)
                else:
                    begun.add(name)
                    if aside and first:
                        return page_blocks(page, marked or holders.union(entry[4] for entry in stack))
        if "".join(block.parts).strip():
            blocks.append(block)
        links = 0
        block = Block(*stack[-1][1:4]) if stack else Block(False, False)
    if marked and not begun:
        return page_blocks(page, marked)
    put(page[at:])
    return [b for b in [*blocks, block] if b.text()]


def first_label(block: Block) -> bool | None:
    """True for main text, False for anything around it, None for a block without a clear sign."""
    text = block.text()
    if block.boilerplate:
        return False
    density = min(1.0, block.linked / len(text))
    if block.doubtful:
        return False if density > 0.33 else len(text) >= 70 or None
    if block.content:
        return density < 0.9 or None
    if density > 0.33:
        return False
    if len(text) < 70:
        return False if block.linked or "©" in text else None
    stops = stop_share(text)
    return stops >= 0.3 or (stops >= 0.15 and len(text) >= 200) or None


def stop_share(text: str) -> float:
    words = [word.strip(".,;:!?()\"'").lower() for word in text.split()]
    return sum(word in STOP_WORDS for word in words) / len(words)


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Each block's first label.

    Stop words tell nothing about a page in another language. Without an
    <article> or <main>, all its long blocks without many links are main text.
    """
    labels = [first_label(block) for block in blocks]
    if None in labels and not any(block.content and label for block, label in zip(blocks, labels)):
        long = [i for i, label in enumerate(labels) if label is not False and len(blocks[i].text()) >= 70]
        if long and stop_share(" ".join(blocks[i].text() for i in long)) < 0.25:
            for i in long:
                labels[i] = True
    return labels


def settle(labels: list[bool | None]) -> list[bool]:
    """Open labels become those of the nearest decided neighbours; main text needs both if they are equally near.

    Without any decided block, open ones count as main text.
    """
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [True] * len(labels)
    out, after = [], 0
    for i, label in enumerate(labels):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = [decided[k] for k in (after - 1, after) if 0 <= k < len(decided)]
            closest = min(abs(k - i) for k in near)
            label = all(labels[k] for k in near if abs(k - i) == closest)
        out.append(label)
    return out


def main_text(page: str | None) -> str:
    """The page's main text: blocks in page order with an empty line between them."""
    blocks = page_blocks(page or "")
    return "\n\n".join(block.text() for block, keep in zip(blocks, settle(first_labels(blocks))) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, main ``text`` (empty if there is none) and its length in code points.

    NULL and empty pages give an empty text. Character references are decoded
    and white space inside a block becomes one space. Each row stands alone:
    repeated rows are extracted alike, NULL ids and addresses stay NULL, other
    columns are ignored, and nothing is shuffled.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
