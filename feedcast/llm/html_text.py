"""Main text of web pages by two passes of block rules.

The first pass decides blocks from their own features: text made mostly of links is out; longer text is in if it has the
share of stop words that running prose has or, as its language may have other stop words, few links. Short or unclear
blocks stay open. In the second pass each open block takes the verdict of its nearest decided neighbour in the same part of the
page. If no block is text by itself, the open ones are judged together.

Elements and names on the page count as evidence. An ``article`` or ``main`` element that holds most of the text puts what lies
outside of it out, and opens what rules would drop within. A name such as "sidebar" puts an element out, unless so
much prose with few links lies in it that the name must mean something else.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.llm.words import slices

# Frequent words of English, German, French and Spanish prose.
STOP_WORDS = frozenset("""
the of and to in that is was for it with as on be by this are from or an at which not
der die und das von mit den ist im zu nicht ein eine für auf sich des dem auch als
de la le les et des en du un une que dans est pour qui par sur pas avec au
el los las del y se por con para una su al lo como más
""".split())

# Elements whose text never belongs to an article, and those that hold no text at all.
FURNITURE = frozenset("nav footer aside menu dialog button select label".split())
RAW = frozenset("script style template noscript textarea title svg math iframe object canvas audio video".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike
strong sub sup time tt u var wbr img""".split())
# Names in class, id or role that mark menus, notices, adverts, reader comments and the like.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup
promo related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words around such a name: "comment-list" is about comments, "has-sidebar" about something beside a sidebar.
HOLDERS = frozenset("""area bar block body box buttons container content form group icons inner item items left links list
outer panel posts right section text top wrap wrapper""".split())
BESIDE = frozenset("has no with without".split())
READER_NAMES = frozenset("comment comments disqus respond".split())
# Elements that the next block ends if their own end tag is missing.
SELF_ENDING = frozenset("p li dt dd td th tr option".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """Text between two block borders.

    ``part`` numbers the stretch of page it lies in, ``named`` the element around it whose name speaks against it.
    """

    part: int
    in_article: bool
    furniture: bool
    named: int | None = None
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Inside:
    """Whether the text read lies in an element of some kind; the outermost one counts."""

    def __init__(self):
        self.name, self.depth = "", 0

    def step(self, name: str, ends: bool, starts: bool) -> bool:
        """Go past a tag; whether it begins such an element."""
        if self.name in SELF_ENDING and not ends:
            self.name = ""
        if self.name:
            if name == self.name:
                self.depth += -1 if ends else 1
                self.name = self.name if self.depth else ""
        elif not ends and starts:
            self.name, self.depth = name, 1
            return True
        return False


def furniture_name(attributes: str) -> str:
    """The word in an element's class, id or role that marks page furniture; empty if there is none."""
    for match in _NAMES.finditer(attributes):
        for value in next(filter(None, match.groups()), "").lower().split():
            parts = [part for part in re.split(r"[^a-z]+", value) if part]
            while len(parts) > 1 and parts[-1] in HOLDERS:
                parts.pop()
            if parts and parts[-1] in FURNITURE_NAMES and parts[0] not in BESIDE:
                return parts[-1]
    return ""


def blocks(page: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page in order, and the names of the elements that their ``named`` numbers.

    Scripts, styles and comments have no blocks.
    """
    done, names, part, article, links, at = [], [], 0, 0, 0, 0
    furniture, named = _Inside(), _Inside()
    block = Block(0, False, False)

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            if links:
                block.linked += len(text)

    while match := _TAG.search(page, at):
        add(page[at: match.start()])
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        ends, attributes = bool(match[1] or match[4]), match[3] or match[6] or ""
        if name in RAW:
            if not ends and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if ends else 1
        if name in INLINE:
            continue
        done.append(block)
        furniture.step(name, ends, name in FURNITURE or (name == "header" and not article))
        frame = name in ("html", "body", "main", "article") and not article
        against = "" if ends or frame else name if name in ("form", "fieldset") else furniture_name(attributes)
        if named.step(name, ends, bool(against)):
            names.append(against)
        if name in ("article", "main") and not furniture.name:
            article, part = max(0, article + (-1 if ends else 1)), part + 1
        block = Block(part, article > 0, bool(furniture.name), len(names) - 1 if named.name else None)
    add(page[at:])
    done.append(block)
    for block in done:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [block for block in done if block.text], names


def _is_long(text: str, least: int = 70) -> bool:
    """Whether a text has ``least`` bytes of letters: scripts that say more with a letter use more bytes for it."""
    return len("".join(filter(str.isalpha, text)).encode()) >= least


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def _link_share(found: list[Block]) -> float:
    return sum(block.linked for block in found) / max(1, sum(len(piece) for block in found for piece in block.pieces))


def verdict(block: Block, framed: bool = False, min_chars: int = 70, min_stop_share: float = 0.2, max_link_share: float = 0.5,
            max_prose_link_share: float = 0.2) -> bool | None:
    """Whether a block is main text by its own features; None if they don't tell.

    Within the frame of an article links alone put nothing out.
    """
    links = _link_share([block])
    if links > max_link_share:
        return None if framed else False
    if len(block.text) >= min_chars and _stop_share(block.text) >= min_stop_share:
        return True
    return True if links <= max_prose_link_share and _is_long(block.text, min_chars) else None


def _is_misnamed(found: list[Block], name: str, min_chars: int = 600) -> bool:
    """Whether an element holds too much prose for its name. Reader comments can be as long as they like."""
    text = " ".join(block.text for block in found)
    return name not in READER_NAMES and len(text) >= min_chars and _stop_share(text) >= 0.2 and _link_share(found) <= 0.2


def _spread(found: list[Block], first: list[bool | None], otherwise: bool) -> list[bool]:
    """The second pass: open blocks take the verdict of the nearest decided one in their part.

    Of two equally near ones the following one counts, as for headings; a part without any gets ``otherwise``.
    """
    after, last, verdicts = [None] * len(found), None, []
    for i in range(len(found) - 1, -1, -1):
        if first[i] is not None:
            after[i] = i
        elif i + 1 < len(found) and found[i + 1].part == found[i].part:
            after[i] = after[i + 1]
    for i, block in enumerate(found):
        last = last if last is not None and found[last].part == block.part else None
        near = [j for j in (after[i], last) if j is not None]
        last = i if first[i] is not None else last
        verdicts.append(first[i] if first[i] is not None else first[min(near, key=lambda j: abs(j - i))] if near else otherwise)
    return verdicts


def _judged(found: list[Block]) -> str:
    """Both passes over the blocks that may be main text."""
    inside, outside = [b for b in found if b.in_article], [b for b in found if not b.in_article]
    framed = bool(inside) and sum(len(b.text) for b in inside) >= sum(len(b.text) for b in outside if verdict(b))
    found = inside if framed else found
    first = [verdict(block, framed) for block in found]
    if not framed and True not in first:
        together = " ".join(block.text for block, good in zip(found, first) if good is None)
        return together if _is_long(together) else ""
    return " ".join(block.text for block, good in zip(found, _spread(found, first, framed)) if good)


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by one space; empty if there is none."""
    found, names = blocks(page or "")
    found = [block for block in found if not block.furniture]
    held: dict[int, list[Block]] = {}
    for block in found:
        if block.named is not None:
            held.setdefault(block.named, []).append(block)
    against = {i for i, own in held.items() if not _is_misnamed(own, names[i])}
    text = _judged([block for block in found if block.named not in against])
    # Some pages lie in a form as a whole.
    return text or _judged([block for block in found if block.named not in against or names[block.named] in ("form", "fieldset")])


def _extractor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        names = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in names), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            [*names, "text", "n_chars"])


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Replace each page's HTML by its main text, ``text``, and that text's length, ``n_chars``.

    Other columns stay, except ones of these two names. A null or empty page gives an empty text.
    """
    rest = [name for name in pages.columns if name not in (page, "html", "text", "n_chars")]
    rows = pages.select(*[F.col(f"`{name}`") for name in rest], F.col(f"`{page}`").alias("html"))
    schema = rows.drop("html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return rows.mapInArrow(_extractor, schema)
