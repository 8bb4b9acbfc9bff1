"""Main text of web pages, by two passes of rules over blocks.

Markup cuts a page into blocks, and each block keeps where it stands, how much of it is link text, and how dense in
stop words it is.  The first pass decides the clear blocks: page furniture and lists of links go, long running text
and the longest run of blocks with few links stay.  The second pass gives short and unclear blocks the label of the nearest decided neighbour.  Where a page marks
its article, all of it is text but the furniture in it, so nothing is lost for being short, odd or a link.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>"'<]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>"""
    r"""|</?[a-z!?][^>]*>""", re.S | re.I)
#: Elements whose content is plain characters up to their end tag, or to the end of the page.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for tag in ("script", "style", "iframe", "textarea", "title")}
#: Elements whose content is no text of the page; where the end tag is missing, what follows is kept.
_HIDDEN = frozenset("button noscript object select svg template".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body div dl fieldset figure footer form head header main menu nav ol section table ul dialog".split())
_FURNITURE = frozenset("aside dialog fieldset footer head menu nav".split())
#: Words of class, id and role that mark page furniture, alone or joined with each other and with words for parts of a page.
_FURNITURE_NAME = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|nav|navbar|navigation|newsletter|notice"
                   r"|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
_PART = r"(?:area|box|buttons|links|list|posts|section|site)"
_FURNITURE_NAMES = re.compile(rf"(?:{_PART}[-_])*{_FURNITURE_NAME}(?:[-_](?:{_FURNITURE_NAME}|{_PART}))*", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Very common words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it of on or that the this to was were which with you
das dem den der des die ein eine für ist mit nicht sich sie und von werden wird zu
au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al como con del el es esta las lo los más no para pero por se su una y
""".split())
LONG, SHORT, DENSE, SPARSE, LINKED = 200, 70, 0.32, 0.05, 0.5


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    form: bool
    article: int  # number of the outermost article or main around it, 0 for none
    framed: bool  # that article stands in furniture

    @property
    def running(self) -> int:
        return len(self.text) - self.linked


def _named_furniture(attributes: str, article: int) -> bool:
    """Whether a whole word of class, id or role names furniture; a header in an article holds its title."""
    words = " ".join("".join(found) + " " for found in _NAMES.findall(attributes)).split()
    return any(_FURNITURE_NAMES.fullmatch(word) and not (article and word.lower() == "header") for word in words)


@dataclass
class _Open:
    """An open element: the marks of the blocks in it, and for hidden ones where the page's parts stood before it."""

    tag: str
    furniture: bool = False
    form: bool = False
    article: int = 0
    framed: bool = False
    parts: int = 0
    in_link: bool = False


def blocks_of(page: str) -> list[Block]:
    """Text between block marks, white space made one space, with its place and its amount of link text."""
    parts: list[tuple[str, bool] | _Open] = []  # text and whether it is link text, or the element that a block ends in
    in_link, at, articles = False, 0, 0
    open_tags = [_Open("")]
    opened: Counter[str] = Counter()

    def enter(element: _Open) -> None:
        open_tags.append(element)
        opened[element.tag] += 1

    def leave(tag: str) -> _Open | None:
        """Close the innermost element of this tag and all in it; an end tag without a start closes nothing."""
        while opened[tag]:
            closed = open_tags.pop()
            opened[closed.tag] -= 1
            if closed.tag == tag:
                return closed
        return None

    def add(part: str) -> None:
        if part:
            parts.append((html.unescape(part) if "&" in part else part, in_link))

    last = page.rfind(">") + 1  # no tag ends after it, however many begin
    while mark := _MARKUP.search(page, at, last):
        add(page[at : mark.start()])
        at = mark.end()
        tag, rest, inner = (mark["tag"] or "").lower(), mark["rest"] or "", open_tags[-1]
        if tag in _RAW:
            if not mark["end"] and not (rest.endswith("/") and opened["svg"]):
                end = _RAW[tag].search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            parts.append((" ", False))
        elif tag in _HIDDEN:
            if not mark["end"]:
                if not (tag == "svg" and rest.endswith("/")):
                    enter(replace(inner, tag=tag, parts=len(parts), in_link=in_link))
            elif closed := leave(tag):
                del parts[closed.parts :]
                in_link = closed.in_link
        elif tag and tag not in _INLINE:
            parts.append(inner)
            in_link = False
            if tag in _CONTAINERS:
                if not mark["end"]:
                    now = replace(inner, tag=tag)
                    if tag in ("article", "main"):
                        if not now.article:
                            articles += 1
                            now = _Open(tag, article=articles, framed=now.furniture)
                    elif tag == "form":
                        now.form = True
                    elif tag != "body":
                        now.furniture |= tag in _FURNITURE or tag == "header" and not now.article or _named_furniture(rest, now.article)
                    enter(now)
                else:
                    leave(tag)
    add(page[at:].partition("<!--")[0])
    parts.append(open_tags[-1])

    out: list[Block] = []
    text: list[str] = []
    linked = 0
    for part in parts:
        if isinstance(part, tuple):
            text.append(part[0])
            linked += len(part[0].strip()) if part[1] else 0
        else:
            if joined := " ".join("".join(text).split()):
                out.append(Block(joined, linked, part.furniture, part.form, part.article, part.framed))
            text, linked = [], 0
    return out


def _clear(block: Block) -> bool:
    return not block.furniture and block.linked <= LINKED * len(block.text)


def _density(block: Block) -> float:
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def longest_run(blocks: list[Block]) -> range:
    """The stretch with the most text for its links and furniture; a single link or advert between paragraphs does not end it."""
    best, total, first, run = 0, 0, 0, range(0)
    for i, block in enumerate(blocks):
        if total <= 0:
            total, first = 0, i
        total += len(block.text) if _clear(block) else -SHORT
        if total > best:
            best, run = total, range(first, i + 1)
    return run


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for text, False for furniture, None for blocks that their neighbours decide.

    In an article only furniture goes.  Elsewhere the longest run of blocks with few links is text, and few stop words
    speak against a block only where most of that run has them, as in the languages of the list.
    """
    run = longest_run(blocks)
    body = [b for b in blocks[run.start : run.stop] if not b.article and _clear(b)]
    listed = 2 * sum(len(b.text) for b in body if _density(b) >= SPARSE) >= sum(len(b.text) for b in body)

    def label(i: int, block: Block) -> bool | None:
        if block.article or not _clear(block):
            return bool(block.article) and not block.furniture
        dense = _density(block) if len(block.text) >= SHORT else SPARSE
        if dense < SPARSE and listed:
            return False
        return True if i in run or dense >= DENSE and len(block.text) >= LONG else None

    return [label(i, block) for i, block in enumerate(blocks)]


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Unclear blocks take the label of the nearest decided block, furniture winning a tie."""
    def nearest(order: range) -> list[tuple[int, bool]]:
        seen, found = (len(labels) + 1, False), [(0, False)] * len(labels)
        for i in order:
            seen = (seen[0] + 1, seen[1]) if labels[i] is None else (0, bool(labels[i]))
            found[i] = seen
        return found

    ahead, behind = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    return [label if label is not None else (a[1] and b[1]) if a[0] == b[0] else min(a, b)[1] for label, a, b in zip(labels, ahead, behind)]


def settle_marks(blocks: list[Block]) -> None:
    """Decide the marks that need the whole page.

    A form is furniture unless it holds most of the page's text, as one around the whole page does.  An article in
    furniture, such as a teaser or a comment, is furniture too unless no other article and not all text outside is longer.
    """
    in_forms = sum(b.running for b in blocks if b.form)
    if 2 * in_forms <= sum(b.running for b in blocks):
        for b in blocks:
            b.furniture |= b.form
    sizes: dict[tuple[int, bool], int] = {}
    for b in blocks:
        if not b.furniture:
            sizes[b.article, b.framed] = sizes.get((b.article, b.framed), 0) + b.running
    longest = max((size for (_, framed), size in sizes.items() if not framed), default=0)
    for b in blocks:
        b.furniture |= b.framed and sizes.get((b.article, True), 0) < longest


def main_text(page: str | None) -> str:
    """The text blocks of a page in order, a line each; of a page that marks an article, only what stands in it."""
    blocks = blocks_of(page or "")
    settle_marks(blocks)
    if any(b.article and not b.furniture for b in blocks):
        blocks = [b for b in blocks if b.article]
    return "\n".join(b.text for b, kept in zip(blocks, second_pass(first_pass(blocks))) if kept)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extracted_text(page: Column | str) -> Column:
    """Main text of an html column; null and empty pages give an empty text."""
    return _main_text(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", extracted_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
